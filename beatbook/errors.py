"""Exceptions raised when a job's input fails validation."""

from pyspark.sql import DataFrame


class DataError(ValueError):
    """The input is invalid. No data visible to readers has been modified."""


class LayoutError(DataError):
    """A download has the wrong number of columns, or header names that collide."""


class EmptyDownloadError(DataError):
    """An empty download would overwrite existing data."""


class RejectedDownloadsError(DataError):
    """Some downloads are empty or largely unparseable. `verdicts` has a row per input download."""

    def __init__(self, message: str, verdicts: DataFrame) -> None:
        super().__init__(message)
        self.verdicts = verdicts


class KeyViolationError(DataError):
    """A key column contains nulls or duplicates."""


class CurationError(DataError):
    """A load has more invalid rows than it is allowed to quarantine."""


class AuditError(DataError):
    """At least one audit rule of severity 'error' failed."""
