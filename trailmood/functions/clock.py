"""Date and time arithmetic that is independent of the session time zone and locale.

Timestamps are ``timestamp_ntz``. Functions such as ``date_format``, ``date_trunc`` and
``unix_timestamp`` convert them through the session time zone and shift values that fall in a
daylight-saving gap, so these helpers use interval and integer arithmetic instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    get,
    lit,
    make_dt_interval,
    pmod,
    substring_index,
    try_add,
    weekday,
    when,
    year,
)

from trailmood.functions.columns import ColumnOrName, as_column

# Weekday names used in reports.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_EPOCH = date(1970, 1, 1)
_FIRST_DAY = (date.min - _EPOCH).days
_LAST_DAY = (date.max - _EPOCH).days


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def local_time(
    utc_time: ColumnOrName = "utc_time", offset_min: ColumnOrName = "tz_offset_min"
) -> Column:
    """Add an offset in minutes to a UTC timestamp; null outside years 1 to 9999."""
    shifted = as_column(utc_time) + make_dt_interval(mins=as_column(offset_min))
    return when(year(shifted).between(date.min.year, date.max.year), shifted)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the sequential index of the fixed-width bucket containing ``timestamp``."""
    return floor(whole_seconds_between(midnight(date.min), timestamp) / bucket_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return midnight(date.min) + seconds_interval(HOUR_SECONDS) * time_bucket(
        timestamp, HOUR_SECONDS
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before a date or timestamp."""
    day = as_column(timestamp).cast("date")
    return date_sub(day, weekday(day))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to whole seconds since the Unix epoch."""
    return (
        whole_seconds_between(midnight(date.min), timestamp) + _FIRST_DAY * DAY_SECONDS
    )


def epoch_to_timestamp(epoch_s: ColumnOrName = "utc_epoch_s") -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside years 1 to 9999."""
    seconds = as_column(epoch_s)
    in_range = seconds.between(
        _FIRST_DAY * DAY_SECONDS, (_LAST_DAY + 1) * DAY_SECONDS - 1
    )
    return midnight(_EPOCH) + seconds_interval(1) * when(in_range, seconds)


def epoch_to_local_date(
    epoch_s: ColumnOrName = "utc_epoch_s", offset_min: ColumnOrName = "tz_offset_min"
) -> Column:
    """Convert epoch seconds and a minute offset to a local date; null outside years 1 to 9999."""
    seconds = as_column(epoch_s)
    # Adding in minutes keeps the sum exact for any two 64-bit values that yield a valid date.
    minutes = call_function("div", seconds, lit(60)) - (seconds % 60 < 0).cast("int")
    day = floor(try_add(minutes, as_column(offset_min)) / (DAY_SECONDS // 60))
    return date_from_unix_date(
        when(day.between(_FIRST_DAY, _LAST_DAY), day).cast("int")
    )


def weekday_name(timestamp: ColumnOrName, *, legacy: bool = False) -> Column:
    """Return the English weekday name. ``legacy`` gives the next day's, to match older reports."""
    return _day_name(weekday(as_column(timestamp).cast("date")), legacy)


def epoch_weekday_name(
    epoch_s: ColumnOrName = "utc_epoch_s",
    offset_min: ColumnOrName = "tz_offset_min",
    *,
    legacy: bool = False,
) -> Column:
    """Return the local weekday name for epoch seconds, computed modulo a week to avoid overflow."""
    seconds = pmod(epoch_s, WEEK_SECONDS) + 60 * pmod(offset_min, WEEK_SECONDS // 60)
    return _day_name(floor(seconds / DAY_SECONDS) + _EPOCH.weekday(), legacy)


def _day_name(days_after_monday: Column, legacy: bool) -> Column:
    index = (days_after_monday + int(legacy)) % len(WEEKDAY_NAMES)
    return get(lit(list(WEEKDAY_NAMES)), index.cast("int"))
