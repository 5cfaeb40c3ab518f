"""Create, read, append to and overwrite Parquet tables in the session catalog."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress
from functools import cached_property
from typing import Any

from pyspark.errors import NumberFormatException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, nullif, to_json
from pyspark.sql.types import StringType, StructField, StructType

from dimkeeper.errors import LoadRefused
from dimkeeper.functions.columns import quoted_col, columns
from dimkeeper.operators.projections import align_to_target
from dimkeeper.session import temporary_setting
from dimkeeper.sources import files
from dimkeeper.sources.partitions import (
    WHOLE_TABLE,
    validate_partition_value,
    partition_id_from_folder,
    is_among,
    refusing_unfit_values,
    sql_literal,
    partition_spec_sql,
)

# A row-wise transform that increases row size, and is therefore deferred until after the pre-write shuffle.
Finish = Callable[[DataFrame], DataFrame]

_PARALLEL_MOVES = 8
_OVERWRITE_OPTION = "partitionOverwriteMode"
_OVERWRITE_SETTING = f"spark.sql.sources.{_OVERWRITE_OPTION}"


class Table:
    """A handle to the table ``schema.table``, which may not exist yet.

    Columns are resolved by name on write. ``schema_location`` is used if the schema has to be
    created; by default the catalog chooses the location.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema_location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._schema_location = schema_location
        self._name_parts = columns(name.split("."))
        self._identifier = ".".join(self._name_parts)

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def beside(self, suffix: str) -> Table:
        """Return a companion table in the same schema, such as the quarantine table."""
        return Table(self.spark, f"{self.name}__{suffix}", self._schema_location)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @property
    def partition_by(self) -> list[str]:
        return self._layout.get("partition_columns", [])

    @property
    def location(self) -> str:
        return self._layout["location"]

    def note(self, key: str) -> Any:
        """Return the table property stored under ``key`` by :meth:`set_note`, or None."""
        encoded = self._describe().get("table_properties", {}).get(f"dimkeeper.{key}")
        return encoded and json.loads(bytes.fromhex(encoded))

    def set_note(self, key: str, value: object) -> None:
        """Store a small JSON value as a table property, or unset the property if ``value`` is None."""
        if value is None:
            clause = f"UNSET TBLPROPERTIES IF EXISTS ('dimkeeper.{key}')"
        else:
            clause = f"SET TBLPROPERTIES ({_format_property_assignments({key: value})})"
        self.spark.sql(f"ALTER TABLE {self._identifier} {clause}")

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        *,
        location: str | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Table:
        """Create the table and its parent schema if they do not exist. Partition columns come last.

        Passing ``location`` creates an external table: it picks up existing files and partition
        directories, and dropping it leaves them in place.
        """
        if self.exists():
            return self
        if namespace := ".".join(self._name_parts[:-1]):
            location_clause = (
                f"LOCATION {sql_literal(self._schema_location)}"
                if self._schema_location
                else ""
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} {location_clause}")
        clauses = [f"({schema.toNullable().toDDL()}) USING parquet"]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(columns(partition_by))})")
            clauses.append(f"OPTIONS ({_OVERWRITE_OPTION} 'dynamic')")
        if location:
            clauses.append(f"LOCATION {sql_literal(location)}")
        if assignments := _format_property_assignments(notes or {}):
            clauses.append(f"TBLPROPERTIES ({assignments})")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier} {' '.join(clauses)}"
        )
        vars(self).pop("_layout", None)
        if location:
            self.recover_partitions()
        return self

    def recover_partitions(self) -> None:
        """Register partition directories that are missing from the catalog."""
        if self.partition_by and files.exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self._identifier)

    def add_column(self, field: StructField) -> None:
        """Add a column if it is missing. Existing rows read it as null."""
        if field.name not in self.schema.names:
            column_ddl = StructType([field]).toNullable().toDDL()
            self.spark.sql(f"ALTER TABLE {self._identifier} ADD COLUMNS ({column_ddl})")

    def rename(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier} RENAME TO {target._identifier}")
        for table in (self, target):
            vars(table).pop("_layout", None)

    def detach(self) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if not self._is_external:
            raise ValueError(
                f"{self.name} is a managed table: dropping it would delete its files"
            )
        self.spark.sql(f"DROP TABLE {self._identifier}")

    def read(self, partition_ids: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed."""
        df = self.spark.table(self._identifier)
        return (
            df
            if partition_ids is None
            else df.filter(self.in_partitions(partition_ids))
        )

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def partition_id(self) -> Column:
        """Return an expression that computes each row's partition id."""
        values = [
            nullif(quoted_col(name).cast("string"), lit(""))
            for name in self.partition_by
        ]
        return to_json(array(*values)) if values else lit(WHOLE_TABLE)

    def in_partitions(self, partition_ids: Collection[str]) -> Column:
        """Return a predicate matching stored rows in the given partitions. It never evaluates to null."""
        schema = self.schema
        return is_among([schema[name] for name in self.partition_by], partition_ids)

    def partitions(self) -> set[str]:
        """Return the ids of the partitions registered in the catalog."""
        if not self.partition_by:
            return {WHOLE_TABLE}
        return {
            partition_id_from_folder(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self._identifier}").collect()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition ids in ``df``. The result is no larger than a catalog partition listing."""
        if not self.partition_by:
            return set() if df.isEmpty() else {WHOLE_TABLE}
        partition_values_df = df.select(*columns(self.partition_by)).distinct()
        return {
            row[0] for row in partition_values_df.select(self.partition_id()).collect()
        }

    def arrange(self, df: DataFrame, post_shuffle: Finish | None = None) -> DataFrame:
        """Align ``df`` to the table schema and cluster it to produce a few evenly sized files.

        Unlike repartitioning, rebalancing splits a skewed partition across many tasks. Partition
        values that are invalid in a directory name are rejected before any file is written.
        ``post_shuffle`` is applied last and must not modify the partition columns.
        """
        aligned_df = align_to_target(df, self.schema)
        if not self.partition_by:
            return post_shuffle(aligned_df) if post_shuffle else aligned_df
        string_cols = [
            name
            for name in self.partition_by
            if isinstance(aligned_df.schema[name].dataType, StringType)
        ]
        validated_df = aligned_df.withColumns(
            {name: validate_partition_value(name) for name in string_cols}
        )
        partition_cols = [quoted_col(name) for name in self.partition_by]
        clustered_df = validated_df.hint("rebalance", *partition_cols)
        return (
            post_shuffle(clustered_df.sortWithinPartitions(*partition_cols))
            if post_shuffle
            else clustered_df
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating partitions as needed and leaving existing files untouched."""
        self.insert(self.arrange(df), overwrite=False)

    def overwrite_partitions(
        self, df: DataFrame, post_shuffle: Finish | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self.insert(self.arrange(df, post_shuffle), overwrite=True)

    def store(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        post_shuffle: Finish | None = None,
    ) -> Table:
        """Write ``df`` idempotently by overwriting its partitions, creating the table if needed."""
        self.create(df.schema, partition_by).overwrite_partitions(df, post_shuffle)
        return self

    def insert(self, prepared_df: DataFrame, *, overwrite: bool) -> None:
        """Write a DataFrame prepared by :meth:`arrange`."""
        with refusing_unfit_values(), (
            self._dynamic_overwrite() if overwrite else nullcontext()
        ):
            prepared_df.write.insertInto(self._identifier, overwrite=overwrite)
        self.spark.catalog.refreshTable(self._identifier)

    def write_beside(
        self, df: DataFrame, staging_dir: str, post_shuffle: Finish | None = None
    ) -> None:
        """Write ``df`` to a new staging directory in this table's layout, ready for :meth:`adopt`."""
        storage_format = (
            f"{self._layout.get('provider')} {self._layout.get('serde_library')}"
        )
        if "parquet" not in storage_format.lower() or self._layout.get("num_buckets"):
            raise LoadRefused(f"{self.name} is not a plain Parquet table")
        with refusing_unfit_values():
            self.arrange(df, post_shuffle).write.partitionBy(
                *self.partition_by
            ).parquet(staging_dir)

    def adopt(self, staging_dir: str) -> None:
        """Move files staged by :meth:`write_beside` into the table, without listing its existing files."""
        depth = len(self.partition_by)
        staged_files = files.expand_glob(
            self.spark, f"{files.escape_glob(staging_dir)}/{'*=*/' * depth}*.parquet"
        )
        partition_dirs = {
            path: "/".join(path.split("/")[-depth - 1 : -1]) for path in staged_files
        }
        locations = self._partition_folders(set(partition_dirs.values()))

        def move_file(path: str) -> None:
            files.move(
                self.spark,
                path,
                f"{locations[partition_dirs[path]]}/{path.rpartition('/')[2]}",
            )

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_file, staged_files))
        self.spark.catalog.refreshTable(self._identifier)

    def clear(self, partition_ids: Collection[str]) -> None:
        """Delete the data in the given partitions and drop them from the catalog."""
        if not partition_ids:
            return
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        empty_query = f"SELECT {', '.join('NULL' for _ in data_fields)} WHERE false"
        if not self.partition_by:
            # Overwriting leaves an empty file, but an external table cannot be truncated.
            overwrite_sql = f"INSERT OVERWRITE {self._identifier} {empty_query}"
            self.spark.sql(
                overwrite_sql
                if self._is_external
                else f"TRUNCATE TABLE {self._identifier}"
            )
            return
        specs = [
            partition_spec_sql(self.partition_by, partition_id)
            for partition_id in sorted(partition_ids)
        ]
        if self._is_external:
            # Dropping an external partition keeps its files, which partition recovery would re-register.
            for spec in specs:
                # For a null numeric partition, Spark fails on the name only after deleting the data.
                with suppress(NumberFormatException):
                    self.spark.sql(
                        f"INSERT OVERWRITE {self._identifier} {spec} {empty_query}"
                    )
        self.spark.sql(
            f"ALTER TABLE {self._identifier} DROP IF EXISTS {', '.join(specs)}"
        )

    def _partition_folders(self, relative_paths: Collection[str]) -> dict[str, str]:
        """Register any missing partitions and map each default relative path to its actual location."""
        specs = {
            path: partition_spec_sql(self.partition_by, partition_id_from_folder(path))
            for path in relative_paths
            if path
        }
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {' '.join(specs.values())}"
            )
        locations = {"": self.location}
        for path, spec in specs.items():
            default_dir = f"{self.location}/{path}"
            locations[path] = (
                default_dir
                if files.exists(self.spark, default_dir)
                else self._partition_location(spec)
            )
        return locations

    def _partition_location(self, spec: str) -> str:
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self._identifier} {spec}"
        ).collect()
        return [row.data_type for row in details if row.col_name == "Location"][-2]

    @contextmanager
    def _dynamic_overwrite(self) -> Iterator[None]:
        """Enable dynamic partition overwrite through the session config if needed.

        Tables created elsewhere lack the table option, and Spark ignores it as a writer option.
        """
        options = self._layout.get("storage_properties", {})
        mode = {key.lower(): value for key, value in options.items()}.get(
            _OVERWRITE_OPTION.lower()
        )
        if not self.partition_by or (mode or "").lower() == "dynamic":
            yield
            return
        if mode:
            raise ValueError(
                f"{self.name} is set to lose all its partitions on any overwrite"
            )
        with temporary_setting(self.spark, _OVERWRITE_SETTING, "dynamic"):
            yield

    @property
    def _is_external(self) -> bool:
        return self._layout["type"] == "EXTERNAL"

    @cached_property
    def _layout(self) -> dict:
        return self._describe()

    def _describe(self) -> dict:
        metadata_df = self.spark.sql(f"DESCRIBE EXTENDED {self._identifier} AS JSON")
        return json.loads(metadata_df.collect()[0][0])


def _format_property_assignments(notes: Mapping[str, object]) -> str:
    """Format table properties, hex-encoded because Spark redacts values containing words like "url" or "token"."""
    json_by_key = {
        key: json.dumps(value, separators=(",", ":"))
        for key, value in notes.items()
        if value is not None
    }
    return ", ".join(
        f"'dimkeeper.{key}' = '{text.encode().hex()}'"
        for key, text in json_by_key.items()
    )
