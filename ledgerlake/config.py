"""Defaults shared by every job."""

from __future__ import annotations

import datetime as _dt

# Fixed instant used by every job that would otherwise read the wall clock.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def as_timestamp(value) -> _dt.datetime:
    """Normalise a str / date / datetime into an aware UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)
