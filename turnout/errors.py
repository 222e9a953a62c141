"""Exceptions for expected job failures."""


class TurnoutError(Exception):
    """Base class of every error raised by the library."""


class SettingsError(TurnoutError, ValueError):
    """A parameter or a Spark setting is invalid."""


class SchemaError(TurnoutError):
    """A declared column is missing from a table or has the wrong data type."""


class MissingTableError(TurnoutError):
    """A required table has not been published by an upstream job."""


class NoSessionsError(TurnoutError):
    """No sessions remain after cleaning, so there is no report to publish."""


class ResamplingError(TurnoutError):
    """Too few resamples contained every factor level."""


class ConvergenceError(TurnoutError):
    """A model fit did not converge within the maximum number of iterations."""


class ConcurrentWriteError(TurnoutError):
    """Another job changed a table between this job's read and its commit."""
