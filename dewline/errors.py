"""Exceptions that let schedulers and on-call operators distinguish between failure modes."""


class NoDataError(ValueError):
    """Raised when a job has no input data, usually because an upstream stage has stopped."""


class SchemaMismatchError(ValueError):
    """Raised when incoming rows do not match the target table's column names and types."""


class DoubleCountError(RuntimeError):
    """Raised when a job would count rows that another job already aggregated into the same table."""
