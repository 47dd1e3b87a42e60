"""Data quality checks for well-formed check-ins that distort distances, local times and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    least,
    min_by,
    struct,
    when,
)

from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import haversine_km
from trailmood.operators.checkins import located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.sessions import PATH_COLUMNS
from trailmood.primitives.joins import with_group_aggregates
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize
from trailmood.sources.layouts import CHECKIN


def find_position_outliers(
    checkins: DataFrame, min_km: float = 500.0, ratio: float = 10.0
) -> DataFrame:
    """Return isolated check-ins far from their session's path, with the distance each one adds.

    An outlier is at least ``min_km`` from the previous and next valid positions, and at least
    ``ratio`` times as far from them as they are from each other. Swapped or zeroed coordinates
    produce this pattern, and a single outlier is enough to classify a session as long.
    """
    points = located(checkins, "session_id").select(*PATH_COLUMNS)
    lagged = Sequences.of(points, ["session_id"], ["row_ord"]).with_previous(
        "row_ord", "lat", "lon"
    )
    legs = lagged.rows.withColumn(
        "leg_km", haversine_km("prev_lat", "prev_lon", "lat", "lon")
    )
    long_legs = materialize(legs.filter(col("leg_km") >= min_km), "jumps")
    next_legs = long_legs.select("prev_row_ord", "lat", "lon", "leg_km")
    leg_pairs = long_legs.join(
        next_legs.toDF("row_ord", "next_lat", "next_lon", "next_km"), "row_ord"
    )
    direct_km = haversine_km("prev_lat", "prev_lon", "next_lat", "next_lon")
    added_km = (col("leg_km") + col("next_km") - direct_km).alias("added_km")
    outliers = leg_pairs.filter(least("leg_km", "next_km") >= ratio * direct_km)
    return outliers.select("row_ord", "session_id", "lat", "lon", added_km)


def find_tz_offset_outliers(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return time zone offsets that differ from the most common one for their city and UTC date.

    Check-ins with these offsets have an unreliable local time. Offsets are ranked by distinct
    users rather than rows, so one high-volume device cannot dominate. Ties go to the lowest offset.
    """
    with_city = gazetteer.assign(
        checkins.filter(all_not_null("utc_time", "tz_offset_min"))
    )
    offset_counts = (
        with_city.withColumn("utc_date", col("utc_time").cast("date"))
        .groupBy("city_ord", "utc_date", "tz_offset_min")
        .agg(count("*").alias("n_checkins"), count_distinct("user_id").alias("n_users"))
    )
    most_common_offset = min_by(
        "tz_offset_min", struct(-col("n_users"), "tz_offset_min")
    )
    with_usual_offset = with_group_aggregates(
        materialize(offset_counts, "offset-votes"),
        ["city_ord", "utc_date"],
        usual_offset_min=most_common_offset,
    )
    return with_usual_offset.filter(col("tz_offset_min") != col("usual_offset_min"))


def find_duplicate_checkins(checkins: DataFrame) -> DataFrame:
    """Return rows that repeat a ``checkin_id``, with the fields changed since the prior version."""
    fields = [name for name in CHECKIN.names if name != "checkin_id"]
    versions = Sequences.of(checkins, ["checkin_id"], ["row_ord"]).with_previous(
        "row_ord", *fields
    )
    changed_fields = [when(~equal_null(name, f"prev_{name}"), name) for name in fields]
    return versions.rows.filter(all_not_null("prev_row_ord")).select(
        "row_ord",
        "checkin_id",
        "prev_row_ord",
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )
