"""Resolve a job's table names to catalog tables and storage locations."""

from __future__ import annotations

import hashlib
import re
from uuid import uuid4

from pyspark.sql import SparkSession

from dimkeeper.errors import LoadRefused
from dimkeeper.sources.scratch import shared_folder
from dimkeeper.sources.tables import Table


class Warehouse:
    """The session catalog. Missing schemas are created under ``folder``, if one is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, schema: str, name: str) -> Table:
        """Return the table ``schema.name``. Catalog names are case-insensitive and allow only word characters."""
        if not re.fullmatch(r"\w+\.\w+", f"{schema}.{name}", re.ASCII):
            raise LoadRefused(f"{schema!r}.{name!r} is not a valid table name")
        location = f"{self.folder}/{schema.lower()}.db" if self.folder else None
        return Table(self.spark, f"{schema}.{name}".lower(), location)


class Workspace(Warehouse):
    """A new, empty warehouse under the checkpoint directory, isolated from other runs by a schema prefix."""

    def __init__(self, spark: SparkSession) -> None:
        self._prefix = f"run_{uuid4().hex[:12]}"
        super().__init__(spark, f"{shared_folder(spark)}/{self._prefix}")

    def table(self, schema: str, name: str) -> Table:
        """Return a table in this workspace. Distinct names map to distinct tables."""
        return super().table(
            f"{self._prefix}_{_sanitize_name(schema)}", _sanitize_name(name)
        )

    def path(self, name: str) -> str:
        """Return a path for files that belong to the run but not to a managed table."""
        return f"{self.folder}/{name}"


def _sanitize_name(name: str) -> str:
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower())
    return (
        name
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )
