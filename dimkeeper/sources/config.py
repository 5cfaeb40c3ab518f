"""Read and write the load config, a hand-edited CSV file that maps file names to target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, replace

from dimkeeper.errors import LoadRefused
from dimkeeper.sources import files

# Maps CSV header names to DataFrame column names. ``delimiter`` is optional.
CONFIG_COLUMNS = {
    "file_name": "file_name",
    "scd_type": "scd_type",
    "schema": "target_schema",
    "target_table": "target_table",
    "primary_key": "primary_key",
    "partition_column": "partition_column",
    "delimiter": "delimiter",
}

_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_load_config(spark: SparkSession, path: str) -> DataFrame:
    r"""Read the config and add a ``config_line`` number, counting the header as line 1.

    A non-integer ``scd_type`` is read as null, and a literal ``\t`` delimiter as a tab.
    """
    raw_df = spark.read.csv(files.escape_glob(path), multiLine=True, **_CSV_OPTIONS)
    if "delimiter" not in raw_df.columns:
        raw_df = raw_df.withColumn("delimiter", lit(None).cast("string"))
    if missing_cols := [name for name in CONFIG_COLUMNS if name not in raw_df.columns]:
        raise LoadRefused(f"the load config {path} lacks the columns {missing_cols}")
    config_df = (
        raw_df.withColumn("scd_type", col("scd_type").try_cast("int"))
        .withColumn("delimiter", replace("delimiter", lit(r"\t"), lit("\t")))
        .select(*CONFIG_COLUMNS)
        .toDF(*CONFIG_COLUMNS.values())
    )
    # A multiline CSV file is not splittable, so a single task reads it in order.
    return config_df.coalesce(1).select(
        (monotonically_increasing_id() + 2).alias("config_line"), "*"
    )


def write_load_config(config_df: DataFrame, path: str) -> str:
    """Export a config stored in a table to CSV, ordered by ``config_line``."""
    output_cols = [
        col(name).alias(csv_name)
        for csv_name, name in CONFIG_COLUMNS.items()
        if name in config_df.columns
    ]
    sorted_df = (
        config_df.coalesce(1).sortWithinPartitions("config_line").select(*output_cols)
    )
    sorted_df.write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return path
