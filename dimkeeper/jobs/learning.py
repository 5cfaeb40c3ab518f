"""Jobs that train an entity tagger on labelled texts and use it to anonymize notes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, explode, inline, transform

from dimkeeper.functions.masking import DEFAULT_MASKING
from dimkeeper.functions.tokens import tokenize
from dimkeeper.jobs.insurer import SCHEMA, read
from dimkeeper.jobs.texts import read_notes
from dimkeeper.operators.keyed import null_safe_join, repartition_small_input
from dimkeeper.operators.learned import (
    LearnedTagger,
    accuracy_by_type,
    label_of,
    check_tag_plausibility,
)
from dimkeeper.operators.tagging import TAGGED
from dimkeeper.sources.tables import Table
from dimkeeper.sources.warehouse import Workspace

logger = logging.getLogger(__name__)


def train_entity_tagger(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    folds: int = 5,
) -> DataFrame:
    """Train on all but one fold, save the model, and predict tags for the held-out fold.

    The model is saved in the workspace as ``entity_tagger``. Precision and recall per entity type
    are written to the ``held_out_tag__quality`` table.
    """
    workspace = workspace or Workspace(spark)
    texts = repartition_small_input(read(spark, data_dir, "tagged_texts"))
    is_held_out = col("text_id") % folds == 0
    model_path = workspace.path("entity_tagger")
    LearnedTagger.train(texts.filter(~is_held_out), "tokens").save(model_path)

    held_out = texts.filter(is_held_out)
    tags = LearnedTagger.load(model_path).predict(
        held_out, ["text_id"], col("tokens.token_text")
    )
    table = workspace.table(SCHEMA, "held_out_tag").store(tags)
    _report_metrics(
        table, accuracy_by_type(table.read(), held_out, ["text_id"], "tokens")
    )
    return table.read()


def anonymize_with_learned_tagger(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write each note's predicted ``tags`` and masked text, using a tagger trained on all texts.

    The gazetteer is used only for evaluation. Metrics go to the ``masked_note__quality`` table.
    """
    workspace = workspace or Workspace(spark)
    texts = repartition_small_input(read(spark, data_dir, "tagged_texts"))
    notes = read_notes(spark, data_dir)
    tagged = LearnedTagger.train(texts, "tokens")(notes, ["note_id"], "note_text")
    table = workspace.table(SCHEMA, "masked_note").store(
        tagged.select(
            "note_id",
            transform(TAGGED, label_of).alias("tags"),
            DEFAULT_MASKING.text(col(TAGGED)).alias("masked_text"),
        )
    )

    token_tag_pairs = arrays_zip(tokenize(col("note_text")), "tags")
    predicted = null_safe_join(notes, table.read(), ["note_id"], "inner").select(
        inline(token_tag_pairs)
    )
    training_tokens = texts.select(explode("tokens").alias("token")).select(
        "token.token_text", label_of(col("token")).alias("label")
    )
    gazetteer = read(spark, data_dir, "gazetteer")
    _report_metrics(
        table,
        check_tag_plausibility(
            predicted.toDF("token_text", "label"), training_tokens, gazetteer
        ),
    )
    return table.read()


def _report_metrics(result_table: Table, metrics: DataFrame) -> None:
    """Write a small set of quality metrics to a side table of ``result_table`` and log them."""
    quality_table = result_table.beside("quality").store(metrics)
    for row in quality_table.read().collect():
        logger.info("%s: %s", quality_table.name, row.asDict())
