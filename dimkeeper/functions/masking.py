"""Mask named entities by replacing tagged tokens with placeholders."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    lit,
    map_from_arrays,
    transform,
    when,
)

PERSON = "PERSON"

# Placeholder for each masked entity type. Downstream consumers match these exact strings,
# including the misspelled ORG placeholder.
PLACEHOLDERS = {
    "PERSON": "<Name>",
    "ORG": "<Orginazation>",
    "NORP": "<Nationalities>",
    "GPE": "<Location>",
    "LANGUAGE": "<LANGUAGE>",
}


@dataclass(frozen=True)
class Masking:
    """The entity types to mask and their placeholders.

    A placeholder is padded with one space on each side and replaces a token and its trailing space.
    ``collapsed`` types produce one placeholder per entity, at the B token; others produce one per token.
    """

    placeholders: Mapping[str, str]
    collapsed: Collection[str] = (PERSON,)

    @property
    def types(self) -> list[str]:
        return list(self.placeholders)

    def only(self, *types: str) -> Masking:
        return replace(
            self,
            placeholders={ent_type: self.placeholders[ent_type] for ent_type in types},
        )

    def without(self, *types: str) -> Masking:
        return self.only(
            *[ent_type for ent_type in self.types if ent_type not in types]
        )

    def tokens(self, tagged_tokens: Column) -> Column:
        """Map each token to a placeholder, '' inside a collapsed entity, or its original text."""
        padded_placeholders = [
            f" {placeholder} " for placeholder in self.placeholders.values()
        ]
        placeholder_map = map_from_arrays(lit(self.types), lit(padded_placeholders))
        return transform(
            tagged_tokens,
            lambda token: when(
                self._is_masked(token),
                when(self._is_swallowed(token), "").otherwise(
                    placeholder_map[token["ent_type"]]
                ),
            ).otherwise(token["token_text"]),
        )

    def text(self, tagged_tokens: Column) -> Column:
        """Return the masked text. Null tokens are skipped, and a null array returns null."""
        return array_join(self.tokens(tagged_tokens), "")

    def count(self, tagged_tokens: Column) -> Column:
        """Count the placeholders that masking produces."""
        placeholder_tokens = F.filter(
            tagged_tokens,
            lambda token: self._is_masked(token) & ~self._is_swallowed(token),
        )
        return coalesce(array_size(placeholder_tokens), lit(0))

    def _is_masked(self, token: Column) -> Column:
        return token["ent_type"].isin(self.types)

    def _is_swallowed(self, token: Column) -> Column:
        return token["ent_type"].isin(list(self.collapsed)) & ~token[
            "ent_iob"
        ].eqNullSafe("B")


DEFAULT_MASKING = Masking(PLACEHOLDERS)
