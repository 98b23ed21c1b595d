"""Non-retryable errors caused by invalid input or configuration."""


class WardcastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SchemaError(WardcastError):
    """A required column is missing from a table or is duplicated."""


class SourceError(WardcastError):
    """No usable data was found at the given locations."""


class TrainingDataError(WardcastError):
    """The training data cannot be used to fit a model."""


class SetupError(WardcastError):
    """A setting or option is missing or does not apply to the job."""
