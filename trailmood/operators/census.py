"""Exact counts of distinct users, check-ins, sessions and visited places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, grouping, lit, when

from trailmood.functions.geo import has_valid_coordinates
from trailmood.operators.gazetteer import Gazetteer
from trailmood.scratch import materialize

# Maps each metric to the columns whose distinct non-null values it counts.
COUNTED_COLUMNS = {
    "n_users": ("user_id",),
    "n_checkins": ("checkin_id",),
    "n_sessions": ("session_id",),
    "n_countries": ("country",),
    "n_cities": ("city", "country"),
}


def distinct_counts(checkins: DataFrame, *metrics: str) -> DataFrame:
    """Return one row with the requested counts (all five by default), computed in a single pass.

    ``n_countries`` and ``n_cities`` require check-ins enriched with their nearest city.
    """
    selected = metrics or COUNTED_COLUMNS
    return checkins.agg(
        *[count_distinct(*COUNTED_COLUMNS[name]).alias(name) for name in selected]
    )


def census(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row with all five counts. Positions are deduplicated before the city lookup."""
    positions = checkins.filter(has_valid_coordinates()).select("lat", "lon").distinct()
    cities = gazetteer.describe(gazetteer.assign(positions), "city", "country")
    counts = distinct_counts(
        checkins, "n_users", "n_checkins", "n_sessions"
    ).unionByName(
        distinct_counts(cities, "n_countries", "n_cities"), allowMissingColumns=True
    )
    return counts.agg(*[F.max(name).alias(name) for name in COUNTED_COLUMNS])


def activity_rollup(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count check-ins, distinct users and distinct sessions by city name, country and overall."""
    # Each grouping set and distinct count multiplies the input rows, so pre-aggregate to visits.
    visits = (
        gazetteer.assign(checkins).groupBy("city_ord", "user_id", "session_id").count()
    )
    visits = materialize(visits, "session-visits")
    measures = [
        coalesce(F.sum("count"), lit(0)).alias("n_checkins"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("session_id").alias("n_sessions"),
    ]
    level = when(grouping("city") == 0, "city").otherwise("country").alias("level")
    by_place = (
        gazetteer.describe(visits, "country", "city")
        .groupingSets([["country", "city"], ["country"]], "country", "city")
        .agg(level, *measures)
    )
    overall = visits.agg(lit("all").alias("level"), *measures)
    return by_place.unionByName(overall, allowMissingColumns=True).select(
        "level", "country", "city", "n_checkins", "n_users", "n_sessions"
    )
