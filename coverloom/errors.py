"""Custom exceptions that let callers distinguish invalid input from unexpected job failures."""


class CoverloomError(Exception):
    """Base class for all errors raised by this package."""


class MissingInputError(CoverloomError, FileNotFoundError):
    """An input table, published output or saved model does not exist."""


class SchemaMismatchError(CoverloomError, ValueError):
    """A required column is missing or has the wrong data type."""


class UnsupportedCrsError(CoverloomError, ValueError):
    """An EPSG code has no supported projection."""


class ImageTooLargeError(CoverloomError, ValueError):
    """An image exceeds the pixel limit for an export."""


class TooFewSamplesError(CoverloomError, ValueError):
    """There are not enough labelled samples to train or validate a model."""


class ResumeConflictError(CoverloomError, ValueError):
    """A partially completed job was resumed with different parameters."""
