"""Evaluation timestamps and UTC dates, computed from epoch time to be independent of the session time zone.

Evaluation timestamps are aligned to multiples of the step since the epoch. A window of ``w`` seconds
evaluated at ``t`` covers ``[t - w, t)``. All durations are in seconds.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

STEP = 5 * MINUTE
# Lower bound on the evaluation step derived from a rule's hold duration.
MIN_STEP = 30
LOOKBACK = 5 * MINUTE

_SECONDS_PER_UNIT = {"s": 1, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_duration(duration: str) -> int:
    """Parse a duration such as ``30s``, ``5m``, ``6h`` or ``3d`` into seconds."""
    return int(duration[:-1]) * _SECONDS_PER_UNIT[duration[-1]]


def epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def floor_to(seconds: Column, step: int | Column) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - pmod(seconds, lit(step))


def ceil_to(seconds: Column, step: int | Column) -> Column:
    """Round ``seconds`` up to a multiple of ``step``."""
    return seconds + pmod(-seconds, lit(step))


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour, in epoch seconds."""
    return floor_to(unix_seconds(ts), HOUR)


def first_instant(ts: Column | str, step: int | Column) -> Column:
    """Return the first evaluation time whose window contains ``ts`` (strictly after it), in epoch seconds."""
    return floor_to(unix_seconds(ts), step) + step


def last_instant(ts: Column | str, window: int | Column, step: int | Column) -> Column:
    """Return the last evaluation time whose window contains ``ts``, in epoch seconds."""
    return floor_to(unix_seconds(ts) + window, step)


def instants_between(start: Column, end: Column, step: int | Column) -> Column:
    """Return the array ``start, start + step, ...`` up to ``end`` inclusive, or null if ``end < start``."""
    return when(start <= end, sequence(start, end, lit(step).cast("long")))


def hours_between(start: Column, end: Column) -> Column:
    """Return an array with the start of each hour that overlaps ``[start, end]``, all in epoch seconds."""
    return instants_between(floor_to(start, HOUR), end, HOUR)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end_ts) - unix_micros(start_ts)) / 1e6


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def utc_period_start(ts: Column | str, period_seconds: int | Column) -> Column:
    """Truncate ``ts`` to the start of its UTC hour, day or other period of ``period_seconds``."""
    return timestamp_seconds(floor_to(unix_seconds(ts), period_seconds))
