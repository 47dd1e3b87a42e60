"""User residency, mobility, retention and sessionization. Null ``user_id`` rows are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    lead,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)

from trailmood.functions.clock import (
    HOUR_SECONDS,
    seconds_interval,
    time_bucket,
    week_start,
)
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import direction, haversine_km, mean_vector
from trailmood.operators.checkins import located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import get_first_per_group
from trailmood.scratch import materialize

SESSION_GAP_SECONDS = 6 * HOUR_SECONDS


def place_visits(checkins: DataFrame) -> DataFrame:
    """Materialize the visit count (``n_visits``) and ``first_row_ord`` per user and place."""
    visits = located(checkins, "user_id").groupBy("user_id", "lat", "lon")
    return materialize(
        visits.agg(
            count("*").alias("n_visits"), F.min("row_ord").alias("first_row_ord")
        ),
        "place-visits",
    )


def visitor_share(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count residents and visitors per city and compute the visitors' share of check-ins.

    A user's home city is the one where they have the most check-ins.
    """
    city_checkins = gazetteer.assign(checkins.filter(all_not_null("user_id")))
    visits = materialize(
        city_checkins.groupBy("user_id", "city_ord").count(), "city-visits"
    )
    home_cities = get_first_per_group(visits, ["user_id"], [desc("count"), "city_ord"])
    city_totals = visits.groupBy("city_ord").agg(
        count("*").alias("n_users"), F.sum("count").alias("n_checkins")
    )
    resident_totals = home_cities.groupBy("city_ord").agg(
        count("*").alias("n_residents"), F.sum("count").alias("n_at_home")
    )
    return (
        city_totals.join(resident_totals, "city_ord", "left")
        .fillna(0)
        .select(
            "city_ord",
            "n_residents",
            (col("n_users") - col("n_residents")).alias("n_visitors"),
            "n_checkins",
            ((col("n_checkins") - col("n_at_home")) / col("n_checkins")).alias(
                "visitor_share"
            ),
        )
    )


def count_active_users(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return exact daily and rolling seven-day distinct user counts per country and UTC date."""
    city_checkins = gazetteer.assign(
        checkins.filter(all_not_null("user_id", "utc_time"))
    )
    active_days = (
        gazetteer.describe(city_checkins, "country")
        .select("country", "user_id", col("utc_time").cast("date").alias("day"))
        .distinct()
    )
    # Each active day starts a span that lasts until the user's next active day, capped at a week.
    # Spans never overlap, so distinct counts become sums and only aggregated rows are exploded.
    next_day = lead("day").over(Window.partitionBy("country", "user_id").orderBy("day"))
    spans = active_days.withColumn("span", least(date_diff(next_day, "day"), lit(7)))
    counts = materialize(
        spans.groupBy("country", "day", "span").count(), "active-spans"
    )
    return (
        counts.filter(all_not_null("country"))
        .withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy("country", date_add("day", "age").alias("utc_date"))
        .agg(
            F.sum(when(col("age") == 0, col("count"))).alias("users_1d"),
            F.sum("count").alias("users_7d"),
        )
        .filter(all_not_null("users_1d"))
    )


def weekly_retention(checkins: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first check-in week."""
    valid_checkins = checkins.filter(all_not_null("user_id", "utc_time"))
    user_weeks = valid_checkins.select(
        "user_id", week_start("utc_time").alias("week")
    ).distinct()
    # Partitions of both windows hold at most one row per calendar week.
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    counts = cohorts.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("n_users")
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", col("n_users") / cohort_size)


def build_mobility_profiles(checkins: DataFrame) -> DataFrame:
    """Compute each user's distinct place count, location entropy and radius of gyration."""
    visits = place_visits(checkins)
    centroid_lat, centroid_lon = direction()
    centroids = (
        visits.groupBy("user_id")
        .agg(F.sum("n_visits").alias("total"), *mean_vector("n_visits"))
        .select(
            "user_id",
            "total",
            centroid_lat.alias("centre_lat"),
            centroid_lon.alias("centre_lon"),
        )
    )
    visit_share = col("n_visits") / col("total")
    centroid_distance_km = haversine_km("lat", "lon", "centre_lat", "centre_lon")
    gyration_km = sqrt(F.sum(visit_share * F.pow(centroid_distance_km, 2.0)))
    return (
        join_lookup(visits, materialize(centroids, "user-centres"), ["user_id"])
        .groupBy("user_id")
        .agg(
            F.sum("n_visits").alias("n_checkins"),
            count("*").alias("n_places"),
            F.sum(visit_share * log2(1 / visit_share)).alias("entropy_bits"),
            when(gyration_km < 0.001, 0.0).otherwise(gyration_km).alias("gyration_km"),
        )
    )


def build_activity_spans(
    checkins: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each user's check-ins into time spans too short to contain a session gap.

    This yields only a few spans per user per day, regardless of check-in volume.
    """
    return (
        checkins.filter(all_not_null("user_id", "utc_time"))
        .groupBy("user_id", time_bucket("utc_time", max_gap_seconds).alias("bucket"))
        .agg(
            F.min("utc_time").alias("start_time"),
            F.max("utc_time").alias("end_time"),
            count("*").alias("n_checkins"),
        )
        .drop("bucket")
    )


def merge_spans(
    spans: DataFrame,
    max_gap_seconds: int = SESSION_GAP_SECONDS,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Merge each key's possibly overlapping spans into sessions.

    A gap longer than ``max_gap_seconds`` starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start_time") > prev_max_end + seconds_interval(
        max_gap_seconds
    )
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_checkins").alias("n_checkins"),
        )
        .drop("session_no")
    )
