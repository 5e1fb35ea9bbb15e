"""User-facing exceptions with actionable messages."""


class SunledgerError(Exception):
    """Base exception for a job that cannot run as requested."""


class MissingInputError(SunledgerError):
    """Raised when a required feed, table, export or model is missing or incomplete."""


class NotEnoughDataError(SunledgerError):
    """Raised when a model's training or test set is empty."""


class ConfigurationError(SunledgerError):
    """Raised when a required session setting or argument is missing or invalid."""


class MalformedInputError(SunledgerError):
    """Raised in strict mode for input that would otherwise be only partially read."""
