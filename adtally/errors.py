"""Exceptions that abort a job. A job that raises one has made no changes."""


class JobError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SchemaError(JobError):
    """The data's columns or types don't match the table schema."""


class ConstraintError(JobError):
    """The data would violate a table's primary key or fails a validation check."""


class IntervalError(JobError, ValueError):
    """An interval or schedule is empty, misaligned or otherwise invalid."""


class NotDueError(JobError):
    """An interval was requested before its grace period for late-arriving logs elapsed."""


class ConflictError(JobError):
    """A concurrent run holds the same lock or modified the same rows first. Retry later."""


class SettingError(JobError):
    """A job file, connection or session setting is missing or invalid."""
