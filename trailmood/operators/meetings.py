"""Detect meetings: two users checking in at identical coordinates within a time window.

Time is bucketed into slots the size of the meeting window, and check-ins are aggregated into one
stay per user, place and slot. Stays in the same slot always meet; stays in adjacent slots meet if
the gap between them is within the window. A terminal that checks in continuously therefore
contributes only one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from trailmood.functions.clock import seconds_interval, time_bucket
from trailmood.operators.checkins import located

MEETING_WINDOW_SECONDS = 600

PLACE_KEYS = ["lat", "lon"]
SLOT_KEYS = [*PLACE_KEYS, "slot"]


def find_stays(
    checkins: DataFrame, window_seconds: int, **aggregates: Column
) -> DataFrame:
    """Return ``start_time``, ``end_time`` and the given aggregates per user, place and ``slot``."""
    slot = time_bucket("utc_time", window_seconds).alias("slot")
    return (
        located(checkins, "user_id", "utc_time")
        .groupBy("user_id", *PLACE_KEYS, slot)
        .agg(
            F.min("utc_time").alias("start_time"),
            F.max("utc_time").alias("end_time"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )


def explode_slot_shifts(
    stays: DataFrame, shifts: Sequence[int] = (-1, 0, 1)
) -> DataFrame:
    """Replicate each row once per ``shift``, adding that offset to its ``slot``."""
    shifted = stays.withColumn("shift", explode(lit(list(shifts))))
    return shifted.withColumn("slot", col("slot") + col("shift"))


def with_other_prefix(stays: DataFrame, window_seconds: int) -> DataFrame:
    """Prepare stays for a self-join: add window bounds and prefix non-key columns with ``other_``."""
    # Interval arithmetic is slow, so compute the bounds once per stay rather than once per pair.
    window = seconds_interval(window_seconds)
    df = stays.withColumns(
        {"since": col("start_time") - window, "until": col("end_time") + window}
    )
    return df.withColumnsRenamed(
        {c: f"other_{c}" for c in df.columns if c not in SLOT_KEYS}
    )


def is_meeting() -> Column:
    """Return whether a stay meets the ``with_other_prefix`` stay joined to it at the same place."""
    return (
        (col("start_time") <= col("other_until"))
        & (col("end_time") >= col("other_since"))
        & (col("user_id") != col("other_user_id"))
    )
