"""Event-time helpers: interval arithmetic in microseconds and window bounds."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedside.functions.numeric import col_of

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(duration: str | int | float | _dt.timedelta) -> int:
    """Length of a duration such as ``"2 minutes"`` or ``"6 hours"`` in microseconds.

    Numbers are taken as seconds.
    """
    if isinstance(duration, _dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    total = 0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+)", duration.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {duration!r}")
    for number, unit in parts:
        unit = unit.rstrip("s")
        if unit not in _UNITS:
            raise ValueError(f"unknown unit in duration {duration!r}")
        total += int(round(float(number) * _UNITS[unit]))
    return total


def spark_interval(duration: str | int | float | _dt.timedelta) -> str:
    """The duration as text that ``window`` and ``withWatermark`` accept."""
    return f"{duration_micros(duration)} microseconds"


def micros_interval(micros: int) -> str:
    """A length in microseconds as interval text."""
    return f"{int(micros)} microseconds"


def epoch_micros(ts: _dt.datetime) -> int:
    """Microseconds since the epoch; a naive time is taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    delta = ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def shift(ts: str | Column, micros: int | Column) -> Column:
    """``ts + micros`` microseconds, exact."""
    m = micros if isinstance(micros, Column) else F.lit(int(micros))
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + m)


def window_start(ts: str | Column, window_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    w = F.lit(int(window_micros))
    u = F.unix_micros(col_of(ts))
    return F.timestamp_micros(u - F.pmod(u, w))


def window_end(ts: str | Column, window_micros: int) -> Column:
    """End of the epoch-aligned tumbling window holding ``ts``."""
    return shift(window_start(ts, window_micros), window_micros)


def as_utc_timestamp(ts: str | Column) -> Column:
    """A zone-less timestamp read as UTC (the session zone must be UTC)."""
    return col_of(ts).cast("timestamp")
