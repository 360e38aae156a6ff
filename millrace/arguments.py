"""Argument validation helpers that fail fast, before any job starts."""

from collections.abc import Collection
from datetime import UTC, datetime


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is below ``minimum``."""
    for name, value in values.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


def require_one_of(choices: Collection[str], **values: str) -> None:
    """Raise ``ValueError`` if any keyword argument is not in ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(
                f"{name} must be one of {', '.join(choices)}, not {value!r}"
            )


def parse_instant(**value: str) -> datetime:
    """Parse a single keyword argument as an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    ((name, text),) = value.items()
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise ValueError(
            f"{name} must be a time such as 2024-03-01T00:00:00Z, not {text!r}"
        ) from None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
