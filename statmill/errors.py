"""Custom exceptions raised by the jobs."""


class MissingInputError(LookupError):
    """Raised when a required job input, such as a table or a feed snapshot, is missing."""
