"""Entity tagging with a user-supplied pretrained model, such as a spaCy English model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dimkeeper.functions.columns import quoted_col
from dimkeeper.functions.tokens import TAGGED_TOKENS_SCHEMA
from dimkeeper.operators.tagging import TAGGED, Tagger

# Maps each input text to its tokens, as (text with trailing space, entity type, IOB tag).
EntityModel = Callable[[list[str]], Iterable[Iterable[tuple[str, str, str]]]]


def model_tagger(load_model: Callable[[], EntityModel]) -> Tagger:
    """Build a tagger that loads the model once per task and tags whole texts in Arrow batches.

    The model uses its own tokenizer. If its tokens do not reconstruct the text, for example because
    the model truncates long input, the job fails instead of storing partial text.
    """

    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [(name, pa.string()) for name in ("token_text", "ent_type", "ent_iob")]
        model = load_model()
        for batch in batches:
            texts = batch.to_pylist()
            distinct_texts = list(dict.fromkeys(text for text in texts if text))
            tokens_by_text = {"": [], None: None}
            for text, tokens in zip(distinct_texts, model(distinct_texts), strict=True):
                tokens_by_text[text] = [tuple(token) for token in tokens]
                if "".join(token[0] for token in tokens_by_text[text]) != text:
                    raise ValueError(
                        "the entity model's tokens do not restore their text"
                    )
            yield pa.array(
                [tokens_by_text[text] for text in texts], pa.list_(pa.struct(fields))
            )

    def tag(rows: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
        return rows.withColumn(
            TAGGED, arrow_udf(tag_batches, TAGGED_TOKENS_SCHEMA)(quoted_col(text))
        )

    return tag


def spacy_model(model_name: str = "en_core_web_lg") -> Callable[[], EntityModel]:
    """Return a loader for :func:`model_tagger`. Executors must have spaCy and the model installed."""

    def load() -> EntityModel:
        try:
            import spacy
        except ImportError as error:
            raise ImportError(
                f"install spaCy and its model {model_name} to tag with it"
            ) from error
        nlp = spacy.load(model_name)

        def tag(texts: list[str]) -> Iterator[list[tuple[str, str, str]]]:
            nlp.max_length = max([nlp.max_length, *map(len, texts)])
            for doc in nlp.pipe(texts):
                yield [
                    (token.text_with_ws, token.ent_type_, token.ent_iob_)
                    for token in doc
                ]

        return tag

    return load
