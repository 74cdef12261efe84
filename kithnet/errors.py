"""Exceptions that callers can handle."""


class KithnetError(Exception):
    """Base class for errors raised explicitly by this library."""


class OutputExistsError(KithnetError):
    """A job's output path already exists."""


class IncompleteOutputError(KithnetError):
    """A stored result is missing, or the run that wrote it did not finish."""


class RejectedLinesError(KithnetError):
    """Input lines with malformed ids were found in strict mode."""


class MissingSharedDirectoryError(KithnetError):
    """A cluster session has no shared directory configured for intermediate tables."""


class NotConvergedError(KithnetError):
    """An iterative algorithm stopped making progress before it converged."""


class ErasureError(KithnetError):
    """Rewritten files still reference an erased account, so they were not published."""


class UnsafeReleaseError(KithnetError):
    """A release would allow users to be re-identified, so it was not published."""
