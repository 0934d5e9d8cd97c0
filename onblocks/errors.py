"""Exceptions that users can resolve by changing a job's input or arguments."""


class JobError(Exception):
    """Base class for errors that prevent a job from running."""


class BadInputError(JobError):
    """The input is missing or contains a line that cannot be loaded. Nothing was written."""


class OutputExistsError(JobError):
    """The output directory already exists. Reports are never overwritten."""
