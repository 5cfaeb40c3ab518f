"""Errors raised before a job has written anything to its target."""


class LoadRefused(ValueError):
    """The input failed validation; the target table is unchanged."""


class ColumnMismatchError(LoadRefused):
    """The input has extra, missing or reserved columns."""


class SettingsMismatchError(LoadRefused):
    """The table was created with a different SCD type, key, flag or partitioning."""


class DuplicateKeyError(LoadRefused):
    """A batch contains duplicate keys with no ordering to identify the latest row."""


class BackdatedLoadError(LoadRefused):
    """A load predates the data already in the table."""
