"""Track the lineage of a dimension's data so that an erasure covers every table holding a copy."""

from __future__ import annotations

from dimkeeper.sources.tables import Table

_COPIES = "copies"
# Companion tables that contain source data and are discovered by name suffix.
_COMPANION_SUFFIXES = ("superseded", "sightings", "originals", "version_keys")


def record_copy(
    table: Table, *copies: Table, inherit_from: Table | None = None
) -> None:
    """Add ``copies``, and any recorded on ``inherit_from``, to the lineage metadata of ``table``."""
    recorded_names = [
        name
        for source in (table, inherit_from)
        if source
        for name in source.note(_COPIES) or []
    ]
    table.set_note(_COPIES, sorted({*recorded_names, *(copy.name for copy in copies)}))


def get_lineage_tables(table: Table) -> list[Table]:
    """Return the table and every existing direct or transitive copy of its data."""
    visited, stack = {table.name: table}, [table]
    while stack:
        current = stack.pop()
        recorded_copies = [
            Table(table.spark, name) for name in current.note(_COPIES) or []
        ]
        for copy in (*map(current.beside, _COMPANION_SUFFIXES), *recorded_copies):
            if copy.name not in visited and copy.exists():
                visited[copy.name] = copy
                stack.append(copy)
    return list(visited.values())
