"""Store the settings of a table's initial load as metadata and validate later loads against them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from dimkeeper.dimension import Dimension, get_scd_metadata_columns
from dimkeeper.errors import ColumnMismatchError, SettingsMismatchError
from dimkeeper.operators.projections import partition_columns_last
from dimkeeper.sources.buckets import KeyBuckets
from dimkeeper.sources.tables import Table

_SETTINGS = "settings"


@dataclass(frozen=True)
class Settings:
    """A table's load settings. ``source_names`` maps renamed columns to their names in the source file."""

    scd_type: int
    dimension: Dimension
    source_names: Mapping[str, str] = field(default_factory=dict)

    def as_in_source(self, column_names: tuple[str, ...]) -> list[str]:
        return [self.source_names.get(name, name) for name in column_names]


def create_dimension_table(
    table: Table, df: DataFrame, settings: Settings, key_buckets: int | None = None
) -> Table:
    """Create an empty table from the schema of ``df`` and record its settings."""
    dimension = settings.dimension
    template_df = partition_columns_last(df, dimension.partition_by)
    metadata = {_SETTINGS: _serialize_settings(settings, template_df.columns)}
    return KeyBuckets(dimension.keys, key_buckets).create(
        table, template_df, dimension.partition_by, metadata
    )


def record_settings(table: Table, settings: Settings) -> None:
    table.set_note(_SETTINGS, _serialize_settings(settings, _layout(table)[0]))


def read_settings(table: Table) -> Settings | None:
    """Return a table's SCD type, key, payload order and partitioning, or None if created externally."""
    if (recorded := table.note(_SETTINGS)) is None:
        return None
    column_names, partition_by = _layout(table)
    keys, payload = (
        [column_names[index] for index in recorded[role]]
        for role in ("keys", "payload")
    )
    return Settings(
        recorded["type"],
        Dimension(keys, payload, partition_by),
        recorded.get("source", {}),
    )


def reconcile_with_table(table: Table, requested: Settings) -> Dimension:
    """Validate settings against an existing table and return the dimension in the table's payload order.

    Digests depend on that order. It cannot be inferred from the schema, where partition columns
    come last.
    """
    dimension = requested.dimension
    recorded = read_settings(table) or requested
    column_names, partition_by = _layout(table)
    table_spec = (recorded.scd_type, recorded.dimension.keys, tuple(partition_by))
    requested_spec = (requested.scd_type, dimension.keys, dimension.partition_by)
    if table_spec != requested_spec:
        raise SettingsMismatchError(
            f"{table.name} has type, key and partitioning {table_spec}, not {requested_spec}"
        )
    metadata_cols = get_scd_metadata_columns(requested.scd_type, dimension.flag)
    requested_cols = {*dimension.columns, *metadata_cols}
    for expected_cols in (
        set(column_names),
        {*recorded.dimension.columns, *metadata_cols},
    ):
        if requested_cols != expected_cols:
            raise ColumnMismatchError(
                f"{table.name}: extra columns {sorted(requested_cols - expected_cols)}; "
                f"missing columns {sorted(expected_cols - requested_cols)}"
            )
    return replace(dimension, payload=recorded.dimension.payload)


def _layout(table: Table) -> tuple[list[str], list[str]]:
    """Return the table's columns and partition columns, both excluding the key bucket column."""
    end = -1 if KeyBuckets.of(table, ()).count else None
    return table.schema.names[:end], table.partition_by[:end]


def _serialize_settings(settings: Settings, names: list[str]) -> dict:
    """Serialize settings, storing columns by position to keep the metadata small for wide tables.

    Partition columns use negative indexes, which remain valid when a column is added.
    """
    dimension = settings.dimension
    positions = {
        name: index - len(names) * (name in dimension.partition_by)
        for index, name in enumerate(names)
    }
    return {
        "type": settings.scd_type,
        "keys": [positions[name] for name in dimension.keys],
        "payload": [positions[name] for name in dimension.payload],
        "source": dict(settings.source_names),
    }
