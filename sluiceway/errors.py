"""Exceptions raised when a job cannot start, resume or continue."""

from collections.abc import Collection


class SluicewayError(Exception):
    """Base class for all exceptions raised by this package."""


class ConfigurationError(SluicewayError, ValueError):
    """The job configuration is incomplete or has conflicting options."""


class CheckpointError(SluicewayError):
    """A saved checkpoint cannot be used to resume this source."""


class WriteRefused(SluicewayError):
    """The write was rejected and the target is unchanged."""


class DatabaseError(SluicewayError):
    """A database statement failed with `sqlstate` and its transaction was rolled back."""

    def __init__(self, message: str, sqlstate: str | None):
        super().__init__(message)
        self.sqlstate = sqlstate


class RecordFailure(SluicewayError):
    """A fail-closed policy stopped the job at a bad record.

    `record` describes the failed record and `checkpoint` is the position a restart resumes from.
    """

    def __init__(self, record: dict, checkpoint: dict | None):
        super().__init__(f"stopped at {record}; a restart resumes from {checkpoint}")
        self.record = record
        self.checkpoint = checkpoint


def require_one_of(option: str, value: object, allowed: Collection[str]) -> None:
    """Raise `ConfigurationError` if the option's value is not in `allowed`."""
    if value not in allowed:
        raise ConfigurationError(
            f"{option} must be one of {sorted(allowed)}, not {value!r}"
        )
