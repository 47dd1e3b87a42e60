"""Row-level check-in transformations shared by the other analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trailmood.functions.clock import local_time
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import haversine_km, has_valid_coordinates
from trailmood.operators.gazetteer import Gazetteer
from trailmood.primitives.ranking import get_first_per_group

# Timestamps are not unique, so input order breaks ties.
TIME_ORDER = ("utc_time", "row_ord")


def located(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the rows with valid coordinates and no nulls in ``required_columns``."""
    return df.filter(has_valid_coordinates() & all_not_null(*required_columns))


def with_local_time(checkins: DataFrame) -> DataFrame:
    """Add ``local_time`` and ``local_date`` using each row's time zone offset."""
    localized = checkins.withColumn("local_time", local_time())
    return localized.withColumn("local_date", col("local_time").cast("date"))


def with_nearest_city(df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add ``city_ord``, ``city``, ``country`` and ``city_km``; null for invalid coordinates."""
    with_city = gazetteer.describe(
        gazetteer.tag(df), "city", "country", "city_lat", "city_lon"
    )
    distance = haversine_km("lat", "lon", "city_lat", "city_lon").alias("city_km")
    return with_city.select(*df.columns, "city_ord", "city", "country", distance)


def deduplicate_keep_first(checkins: DataFrame) -> DataFrame:
    """Deduplicate by ``checkin_id``, keeping the first row in input order."""
    return get_first_per_group(checkins, ["checkin_id"], ["row_ord"])


def deduplicate_keep_last(checkins: DataFrame) -> DataFrame:
    """Deduplicate by ``checkin_id``, keeping the last row in input order."""
    return get_first_per_group(checkins, ["checkin_id"], [desc("row_ord")])
