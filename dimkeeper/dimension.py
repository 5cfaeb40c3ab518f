"""Dimension definitions: business key, payload and SCD metadata columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from dimkeeper.errors import ColumnMismatchError

# Metadata columns added by a load, and the sentinel end date for current versions.
KEY_HASH_COL = "primarykey"
RECORD_HASH_COL = "recordhash"
START_DATE_COL = "start_date"
END_DATE_COL = "end_date"
OPEN_END = date(9999, 12, 31)

# Prefix reserved for temporary columns; source columns must not use it.
TEMP_COLUMN_PREFIX = "__"


@dataclass(frozen=True)
class Flag:
    """The current-version flag column and its values for open and closed versions."""

    name: str
    open: int | bool
    closed: int | bool


ACTIVE_FLAG = Flag("activeflag", 1, 0)
IS_CURRENT = Flag("is_current", True, False)


def get_scd_metadata_columns(
    scd_type: int, flag: Flag = ACTIVE_FLAG
) -> tuple[str, ...]:
    """Return the metadata columns added by a Type 1 or Type 2 load, in table order."""
    validity_cols = (START_DATE_COL, END_DATE_COL, flag.name) if scd_type == 2 else ()
    return (KEY_HASH_COL, RECORD_HASH_COL, *validity_cols)


def _is_reserved(name: str, metadata_cols: Iterable[str]) -> bool:
    """Return whether a source column name would collide with a metadata or temporary column."""
    return name.startswith(TEMP_COLUMN_PREFIX) or name.lower() in {
        col_name.lower() for col_name in metadata_cols
    }


def sanitize_column_names(names: Sequence[str], scd_type: int) -> dict[str, str]:
    """Map a file's column names to valid table column names.

    Names that are empty, reserved, or case-insensitive duplicates of a name that sorts earlier are
    prefixed with ``source_`` until unique. The result does not depend on the order of ``names``.
    """
    mapping, used_names = {}, set()
    for name in sorted(set(names)):
        if (
            name
            and not _is_reserved(name, get_scd_metadata_columns(scd_type))
            and name.lower() not in used_names
        ):
            mapping[name] = name
            used_names.add(name.lower())
    for name in sorted(set(names) - mapping.keys()):
        mapping[name] = f"source_{name}"
        while mapping[name].lower() in used_names:
            mapping[name] = f"source_{mapping[name]}"
        used_names.add(mapping[name].lower())
    return mapping


@dataclass(frozen=True)
class Dimension:
    """The column layout of a dimension table.

    ``keys`` is the business key and ``payload`` lists the attributes. Each is hashed in the order
    given. ``partition_by`` may include source and metadata columns; putting the flag first
    keeps closed versions out of the partitions that a Type 2 load rewrites.
    """

    keys: Sequence[str]
    payload: Sequence[str]
    partition_by: Sequence[str] = ()
    flag: Flag = ACTIVE_FLAG

    def __post_init__(self) -> None:
        for field in ("keys", "payload", "partition_by"):
            names = getattr(self, field)
            if isinstance(names, str):
                raise TypeError(f"{field} takes a list of column names, not one string")
            object.__setattr__(self, field, tuple(dict.fromkeys(names)))
        if not self.keys:
            raise ValueError("a dimension needs at least one key column")
        if overlapping_cols := set(self.keys) & set(self.payload):
            raise ValueError(
                f"columns are both key and payload: {sorted(overlapping_cols)}"
            )

    @classmethod
    def of(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        flag: Flag = ACTIVE_FLAG,
    ) -> Dimension:
        """Create a dimension with all non-key columns as its payload, in source order."""
        return cls(
            keys, [name for name in columns if name not in keys], partition_by, flag
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns: keys followed by payload."""
        return (*self.keys, *self.payload)

    def check_source(self, columns: Sequence[str], scd_type: int) -> None:
        """Raise ``ColumnMismatchError`` for reserved, extra or missing columns. Order is ignored."""
        metadata_cols = get_scd_metadata_columns(scd_type, self.flag)
        mismatches = {
            "reserved": [name for name in columns if _is_reserved(name, metadata_cols)],
            "extra": [name for name in columns if name not in self.columns],
            "missing": [
                name
                for name in dict.fromkeys((*self.columns, *self.partition_by))
                if name not in columns and name not in metadata_cols
            ],
        }
        if any(mismatches.values()):
            raise ColumnMismatchError(
                "; ".join(
                    f"{reason} columns {names}"
                    for reason, names in mismatches.items()
                    if names
                )
            )
