"""Errors caused by bad data. Retrying cannot fix them, so a batch reports them and stops."""


class DataError(Exception):
    """The input data is invalid for the step that received it."""


class SourceContractError(DataError):
    """A source is missing required columns."""


class QualityGateError(DataError):
    """A critical quality check failed."""


class ConstraintError(DataError):
    """A warehouse table violates a unique key, not-null or foreign key constraint."""


class ReconciliationError(DataError):
    """Stored data does not reconcile with its source."""
