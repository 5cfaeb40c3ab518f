"""Load delimited files into dimension tables, watch a landing folder, or anonymise a text column."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dimkeeper.operators.learned import LearnedTagger
from dimkeeper.operators.phrases import Gazetteer
from dimkeeper.operators.pretrained import model_tagger, spacy_model
from dimkeeper.operators.tagging import gazetteer_tagger
from dimkeeper.plans.anonymizing import anonymize_table
from dimkeeper.plans.configured import ConfiguredLoad
from dimkeeper.session import get_session
from dimkeeper.sources.readers import read_source
from dimkeeper.sources.tables import Table
from dimkeeper.sources.warehouse import Warehouse
from dimkeeper.streaming.landing import load_landed_files
from dimkeeper.streaming.running import run_available_now


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimkeeper").setLevel(logging.INFO)
    spark = spark or get_session({"spark.sql.catalogImplementation": arguments.catalog})
    try:
        arguments.run(spark, arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loader = ConfiguredLoad(arguments.config, Warehouse(spark, arguments.warehouse))
    if arguments.dry_run:
        routed_files = loader.plan_paths(arguments.files)
    else:
        routed_files = loader.load_paths(arguments.files, arguments.load_date)
    for file in routed_files:
        print(file.status, file.target or "-", file.delivery.path, sep="\t")


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loader = ConfiguredLoad(arguments.config, Warehouse(spark, arguments.warehouse))
    writer = load_landed_files(arguments.inbox, loader)
    if arguments.every is None:
        run_available_now(writer, arguments.checkpoint)
    else:
        writer = writer.option("checkpointLocation", arguments.checkpoint)
        writer.trigger(
            processingTime=f"{arguments.every} seconds"
        ).start().awaitTermination()


def _run_anonymize(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.gazetteer:
        tagger = gazetteer_tagger(Gazetteer(read_source(spark, *arguments.gazetteer)))
    elif arguments.learned_model:
        tagger = LearnedTagger.load(arguments.learned_model)
    else:
        tagger = model_tagger(spacy_model(arguments.spacy_model))
    source_df = read_source(spark, *arguments.source)
    target = Table(spark, arguments.target)
    anonymize_table(source_df, arguments.ids, arguments.text, tagger, target)
    print(target.name, target.location, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimkeeper", description=__doc__)
    parser.add_argument(
        "--catalog",
        choices=["hive", "in-memory"],
        default="hive",
        help="'in-memory' forgets its tables when the command ends and is meant for trying out",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", required=True, help="the load config, a CSV file"
    )
    config_parser.add_argument(
        "--warehouse", help="the folder for schemas that have to be created"
    )

    load_parser = subparsers.add_parser(
        "load", parents=[config_parser], help="load files in the order given"
    )
    load_parser.add_argument("files", nargs="+")
    load_parser.add_argument(
        "--load-date", type=date.fromisoformat, help="by default today"
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="only tell where each file would go"
    )
    load_parser.set_defaults(run=_run_load)

    watch_parser = subparsers.add_parser(
        "watch", parents=[config_parser], help="load files as they arrive"
    )
    watch_parser.add_argument("inbox")
    watch_parser.add_argument(
        "--checkpoint", required=True, help="the folder in which progress is kept"
    )
    watch_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="go on instead of looking once"
    )
    watch_parser.set_defaults(run=_run_watch)

    source_options = {"nargs": 2, "metavar": ("file|table", "NAME")}
    anonymize_parser = subparsers.add_parser(
        "anonymize", help="store a text column in masked form"
    )
    anonymize_parser.add_argument("--source", required=True, **source_options)
    anonymize_parser.add_argument(
        "--ids", required=True, nargs="+", help="columns that identify a row"
    )
    anonymize_parser.add_argument("--text", required=True, help="the column to mask")
    anonymize_parser.add_argument(
        "--target", required=True, help="the table to fill, as schema.table"
    )
    tagger_group = anonymize_parser.add_mutually_exclusive_group(required=True)
    tagger_group.add_argument(
        "--gazetteer", help="rows of phrase and ent_type", **source_options
    )
    tagger_group.add_argument(
        "--learned-model", metavar="FOLDER", help="a saved LearnedTagger"
    )
    tagger_group.add_argument(
        "--spacy-model", metavar="NAME", help="such as en_core_web_lg"
    )
    anonymize_parser.set_defaults(run=_run_anonymize)
    return parser
