"""Exceptions raised for problems with job inputs and outputs."""


class TermweaveError(Exception):
    """Base class for all termweave exceptions."""


class MissingInputError(TermweaveError):
    """An input directory, index or table is missing or contains no usable data."""


class DamagedIndexError(TermweaveError):
    """An index is incomplete or contains entries that fail strict validation."""


class ConcurrentWriteError(TermweaveError):
    """A concurrent job committed to the same path first."""


class ConfigurationError(TermweaveError):
    """The Spark session is missing a setting required by the job."""


class ConvergenceError(TermweaveError):
    """An iterative job did not converge within its iteration limit."""


class RowTooLargeError(TermweaveError):
    """A list that must be returned in a single row exceeds the row size limit."""
