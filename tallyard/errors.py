"""Exceptions raised by jobs."""

from collections.abc import Sequence


class TallyardError(Exception):
    """Base class for all library-specific exceptions."""


class ConfigurationError(TallyardError):
    """A required session setting is missing."""


class SourceError(TallyardError):
    """An input is missing or malformed."""


class WriteRefused(TallyardError):
    """A write would have left the target incorrect or incomplete, so nothing was written."""


class ProductLookupError(TallyardError):
    """A product looked up by name is unknown, ambiguous or has no sales."""


class DataQualityError(TallyardError):
    """Data quality checks failed; ``failures`` lists them."""

    def __init__(self, failures: Sequence[str]):
        self.failures = tuple(failures)
        super().__init__(
            f"{len(self.failures)} check(s) failed: " + "; ".join(self.failures)
        )
