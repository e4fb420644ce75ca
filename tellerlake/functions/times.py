"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

END_OF_TIME = datetime(2999, 12, 31, tzinfo=UTC)
"""Sentinel ``valid_to`` value for the current version of a record."""

# Supported range in epoch seconds, covering years 1 through 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_ISO_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"


def period_number(epoch_second: Column, length: int) -> Column:
    """Return the index of the epoch-aligned ``length``-second period containing the given time."""
    return F.floor(epoch_second / length)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hour = period_number(F.unix_seconds(timestamp), SECONDS_PER_HOUR)
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(F.unix_seconds(timestamp), SECONDS_PER_HOUR), F.lit(24))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day = period_number(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp in ``yyyyMM`` format, e.g. ``202512``."""
    day = utc_date(timestamp)
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset. Return null for other input."""
    return (
        F.when(
            text.rlike(rf"{_ISO_MINUTE_PATTERN}:\d\d(\.\d+)?{_ISO_ZONE_PATTERN}"), text
        )
        .when(
            text.rlike(_ISO_MINUTE_PATTERN + _ISO_ZONE_PATTERN),
            F.regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00"),
        )
        .try_cast("timestamp")
    )


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the supported range."""
    is_in_range = millis.between(MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999)
    return F.when(is_in_range, F.timestamp_millis(millis))


def is_in_epoch_range(
    column: str, min_second: int, max_second: int = MAX_EPOCH_SECOND
) -> Column:
    """Check whether a timestamp is in an inclusive epoch-second range. Allows filter pushdown."""
    start = F.timestamp_seconds(F.lit(_clamp_epoch_second(min_second)))
    end = F.timestamp_seconds(F.lit(_clamp_epoch_second(max_second) + 1))
    return (F.col(column) >= start) & (F.col(column) < end)


def merge_periods(
    periods: Iterable[tuple[int, int]], max_periods: int
) -> list[tuple[int, int]]:
    """Merge overlapping periods, then the closest ones until at most ``max_periods`` remain."""
    ordered = sorted(periods)
    if not ordered:
        return []
    starts, ends = zip(*ordered)
    max_ends = list(accumulate(ends, max))
    overlaps = sorted((max_ends[i - 1] - starts[i], i) for i in range(1, len(ordered)))
    splits = sorted(i for overlap, i in overlaps[: max_periods - 1] if overlap < 0)
    return [
        (starts[lo], max_ends[hi - 1])
        for lo, hi in pairwise([0, *splits, len(ordered)])
    ]


def epoch_second_to_date(epoch_second: int) -> date:
    """Convert an epoch second to a UTC date, clamped to the supported range."""
    return date(1970, 1, 1) + timedelta(
        days=_clamp_epoch_second(epoch_second) // SECONDS_PER_DAY
    )


def _clamp_epoch_second(epoch_second: int) -> int:
    return min(max(epoch_second, MIN_EPOCH_SECOND), MAX_EPOCH_SECOND)
