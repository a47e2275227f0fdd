"""Exceptions for expected job failures. The CLI maps them to exit status 1."""


class JobError(Exception):
    """Base class for job failures that the user can fix."""


class EmptyInputError(JobError):
    """The input contains no usable data."""


class ChecksFailedError(JobError):
    """A data quality check failed. The report is written before this is raised."""


class NullKeyError(JobError):
    """A row being written to a table has a null in its primary key."""


class NotStoredError(JobError):
    """A table, feed or model was not found at the specified location."""


class ConcurrentWriteError(JobError):
    """A concurrent writer modified the store. Nothing was committed, so retry the job."""
