"""Track each place's holder, its most frequent recent visitor, over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    desc,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from trailmood.operators.checkins import located
from trailmood.operators.meetings import PLACE_KEYS
from trailmood.primitives.joins import with_group_aggregates
from trailmood.primitives.ranking import get_first_per_group
from trailmood.scratch import materialize

_VISITOR_KEYS = [*PLACE_KEYS, "user_id"]
_PERIOD_TYPE = "struct<day: int, last_day: int, user_id: string, peak_score: int>"


def compute_holder_periods(
    checkins: DataFrame, window_days: int = 30, min_score: int = 2
) -> DataFrame:
    """Return the periods (``from_date`` to ``to_date``) in which a ``user_id`` held each place.

    A user's score is their number of distinct UTC visit dates in the trailing ``window_days``. The
    top scorer is the holder, provided they reach ``min_score``. Ties go to the current holder, then
    to the lowest user id. ``to_date`` is null for periods still open on the latest date in the
    data, and ``peak_score`` is the holder's highest score during the period.

    A period lasts exactly as long as the holder has or shares the top score, which can be computed
    for all users in parallel. Only one candidate per date then needs sequential processing,
    regardless of how busy the place is.
    """
    day = unix_date(col("utc_time").cast("date")).alias("day")
    visits = (
        located(checkins, "user_id", "utc_time").select(*_VISITOR_KEYS, day).distinct()
    )
    visits = materialize(visits, "visit-days")
    latest_day = lit(visits.agg(F.max("day")).first()[0]).cast("int")
    scores = materialize(
        _compute_daily_scores(visits, latest_day, window_days, min_score), "scores"
    )

    sorted_candidates = sort_array(
        collect_list(struct("day", "last_day", "user_id", "peak_score"))
    )
    periods = (
        _build_candidate_periods(scores)
        .groupBy(*PLACE_KEYS)
        .agg(_select_non_overlapping_periods(sorted_candidates).alias("periods"))
    )
    return periods.select(*PLACE_KEYS, inline("periods")).select(
        *PLACE_KEYS,
        date_from_unix_date("day").alias("from_date"),
        date_from_unix_date(nullif("last_day", latest_day)).alias("to_date"),
        "user_id",
        "peak_score",
    )


def get_holders_as_of(periods: DataFrame, day: Column) -> DataFrame:
    """Return the ``compute_holder_periods`` rows covering ``day``; open periods never expire."""
    return periods.filter(day.between(col("from_date"), coalesce("to_date", day)))


def _compute_daily_scores(
    visits: DataFrame, latest_day: Column, window_days: int, min_score: int
) -> DataFrame:
    """Return each visitor's ``score`` for every ``day`` on which it is at least ``min_score``."""
    visitor_window = Window.partitionBy(*_VISITOR_KEYS).orderBy("day")
    day = col("day")
    oldest_required_day = lag("day", min_score - 1).over(visitor_window)
    end_day = least(
        oldest_required_day + window_days - 1,
        lead("day").over(visitor_window) - 1,
        latest_day,
    )
    intervals = visits.select(
        "*",
        when(oldest_required_day.isNotNull(), end_day).alias("until"),
        collect_list("day")
        .over(visitor_window.rangeBetween(1 - window_days, 0))
        .alias("recent"),
    )
    days = intervals.filter("day <= until").withColumn(
        "day", explode(sequence("day", "until"))
    )
    score = size(F.filter("recent", lambda visit_day: visit_day > day - window_days))
    return days.select(*_VISITOR_KEYS, "day", score.alias("score"))


def _build_candidate_periods(scores: DataFrame) -> DataFrame:
    """Return, per place and ``day``, the period that would start if there were no current holder."""
    leaders = with_group_aggregates(
        scores, [*PLACE_KEYS, "day"], best=F.max("score")
    ).filter("score = best")
    streak_id = col("day") - row_number().over(
        Window.partitionBy(*_VISITOR_KEYS).orderBy("day")
    )
    remaining_streak_window = Window.partitionBy(*_VISITOR_KEYS, "streak").orderBy(
        desc("day")
    )
    candidates = leaders.withColumn("streak", streak_id).select(
        *_VISITOR_KEYS,
        "day",
        F.max("day").over(remaining_streak_window).alias("last_day"),
        F.max("score").over(remaining_streak_window).alias("peak_score"),
    )
    return get_first_per_group(candidates, [*PLACE_KEYS, "day"], ["user_id"])


def _select_non_overlapping_periods(candidates: Column) -> Column:
    """Greedily select non-overlapping periods from candidates sorted by start day."""

    def append_if_disjoint(periods: Column, candidate: Column) -> Column:
        overlaps = candidate.day <= try_element_at(periods, lit(-1)).last_day
        return when(overlaps, periods).otherwise(concat(periods, array(candidate)))

    return aggregate(
        candidates, array().cast(f"array<{_PERIOD_TYPE}>"), append_if_disjoint
    )
