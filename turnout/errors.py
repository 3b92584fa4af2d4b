"""Exceptions raised to abort a job."""


class TurnoutError(Exception):
    """Base class for this library's exceptions."""


class SourceSchemaError(TurnoutError):
    """Raised when a source is missing a required column."""


class ReconciliationError(TurnoutError):
    """Raised when row counts do not reconcile between two layers."""


class StorageError(TurnoutError):
    """A folder or table cannot be read or written safely."""
