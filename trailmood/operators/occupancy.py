"""Visit duration and peak concurrent users per place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from trailmood.functions.clock import HOUR_SECONDS, midnight, seconds_interval
from trailmood.operators.checkins import located
from trailmood.operators.meetings import PLACE_KEYS
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize


def compute_place_occupancy(
    checkins: DataFrame, max_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """Return ``n_visits``, ``mean_visit_seconds``, ``peak_users`` and first ``peak_time`` per place.

    A user is present from a check-in until their next one, capped at ``max_seconds``. Contiguous
    presence intervals count as one visit. Occupancy is a running sum of arrivals and departures,
    which avoids comparing visits pairwise.
    """
    seconds = (col("until") - col("utc_time")).cast("decimal(18, 6)")
    events = array(
        struct(
            col("utc_time").alias("at"),
            lit(1).alias("change"),
            seconds.alias("seconds"),
        ),
        struct(
            col("until").alias("at"), lit(-1).alias("change"), lit(0).alias("seconds")
        ),
    )
    sums = [F.sum(name).alias(name) for name in ("change", "seconds")]
    # For a user's contiguous intervals, the departure and the next arrival cancel out.
    user_events = _build_presence_intervals(checkins, max_seconds).select(
        "user_id", *PLACE_KEYS, inline(events)
    )
    user_events = user_events.groupBy("user_id", *PLACE_KEYS, "at").agg(*sums)
    n_arrivals = count_if(col("change") > 0).alias("n_new")
    place_events = user_events.groupBy(*PLACE_KEYS, "at").agg(n_arrivals, *sums)
    occupancy = Sequences.of(
        materialize(place_events, "comings-and-goings"), PLACE_KEYS, ["at"]
    )
    occupancy = occupancy.with_running_sum(n_present=col("change")).rows
    return occupancy.groupBy(*PLACE_KEYS).agg(
        F.sum("n_new").alias("n_visits"),
        (F.sum("seconds").cast("double") / F.sum("n_new")).alias("mean_visit_seconds"),
        F.max("n_present").alias("peak_users"),
        F.min(struct(-col("n_present"), "at"))["at"].alias("peak_time"),
    )


def _build_presence_intervals(checkins: DataFrame, max_seconds: int) -> DataFrame:
    """Add each check-in's presence end time as ``until`` and drop zero-length intervals."""
    descending_keys = {
        "ago": midnight(date.max) - col("utc_time"),
        "behind": bitwise_not("row_ord"),
    }
    df = located(checkins, "user_id", "utc_time").withColumns(descending_keys)
    latest_first = (
        Sequences.of(df, ["user_id"], list(descending_keys))
        .with_previous("utc_time")
        .rows
    )
    end_time = least("prev_utc_time", col("utc_time") + seconds_interval(max_seconds))
    return latest_first.withColumn("until", end_time).filter(
        col("until") > col("utc_time")
    )
