"""Create pseudonymized copies of tables that still support loads and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, when

from dimkeeper.dimension import KEY_HASH_COL, RECORD_HASH_COL, Dimension
from dimkeeper.errors import ColumnMismatchError
from dimkeeper.functions.columns import quoted_col
from dimkeeper.functions.digests import digest, hmac_sha256
from dimkeeper.sources.publish import finish_pending, overwrite_table
from dimkeeper.sources.tables import Table


@dataclass(frozen=True)
class PseudonymizedCopy:
    """The ``rows`` to pseudonymize and the ``target`` table to write them to.

    ``kinds`` maps each PII column to the kind of identifier it holds. Equal values of the same kind
    get the same pseudonym in every table, regardless of column name. Rows with digests require a
    ``dimension`` to recompute them, since the original digests could leak the original values.
    """

    rows: DataFrame
    kinds: Mapping[str, str]
    target: Table
    dimension: Dimension | None = None

    def with_pseudonyms(self, secret: str) -> DataFrame:
        df = self.rows.withColumns(
            {
                name: pseudonymize(quoted_col(name), kind, secret)
                for name, kind in self.kinds.items()
            }
        )
        if self.dimension:
            hash_inputs = {
                KEY_HASH_COL: self.dimension.keys,
                RECORD_HASH_COL: self.dimension.payload,
            }
            return df.withColumns(
                {
                    name: digest(df, input_cols)
                    for name, input_cols in hash_inputs.items()
                }
            )
        if {KEY_HASH_COL, RECORD_HASH_COL} & set(df.columns):
            raise ColumnMismatchError(
                f"the rows for {self.target.name} have digests but no dimension"
            )
        return df


def pseudonymize(value: Column, kind: str, secret: str) -> Column:
    """Return the HMAC-SHA256 of ``<kind>:<value>``. Null and empty values are left unchanged."""
    text = value.cast("string")
    return when(
        text != "", hmac_sha256(concat(lit(f"{kind}:"), text), secret)
    ).otherwise(text)


def publish_pseudonymized(copies: Iterable[PseudonymizedCopy], secret: str) -> None:
    """Overwrite each target with its pseudonymized copy, without shuffling rows or storing the secret."""
    for target, df in [(copy.target, copy.with_pseudonyms(secret)) for copy in copies]:
        finish_pending(target.create(df.schema))
        overwrite_table(target, df)
