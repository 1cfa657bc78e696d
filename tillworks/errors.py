"""Exceptions for job failures that an on-call engineer can act on."""


class JobError(Exception):
    """Base class for expected failures, which the CLI maps to exit status 1."""


class MissingInputError(JobError):
    """A required landing file, snapshot, table or saved model was not found."""


class DataQualityError(JobError):
    """Data failed a quality check required by a downstream stage."""


class RejectedFileError(DataQualityError):
    """A landing file failed validation, so none of its rows were loaded."""


class TrainingError(JobError):
    """There is not enough history to label customers or fit a model."""
