"""Queries on the location and time of archived check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in, read_tweet_archive
from trailmood.operators import census, occupancy, places
from trailmood.operators.checkins import with_local_time, with_nearest_city
from trailmood.sources.archive import read_table


def checkin_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in with its local time."""
    local_time_df = with_local_time(read_checkin_archive(spark, data_dir))
    return local_time_df.select(
        "row_ord", "checkin_id", "utc_time", "tz_offset_min", "local_time"
    )


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in with its nearest city and that city's country."""
    enriched_df = with_nearest_city(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )
    return enriched_df.select("row_ord", "checkin_id", "city_ord", "city", "country")


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users."""
    return census.distinct_counts(read_checkin_archive(spark, data_dir), "n_users")


def count_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct check-in IDs."""
    return census.distinct_counts(read_checkin_archive(spark, data_dir), "n_checkins")


def count_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions."""
    return census.distinct_counts(read_checkin_archive(spark, data_dir), "n_sessions")


def count_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct countries with at least one check-in."""
    return census.distinct_counts(nearest_city(spark, data_dir), "n_countries")


def count_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct (city, country) pairs with at least one check-in."""
    return census.distinct_counts(nearest_city(spark, data_dir), "n_cities")


def place_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins, users and sessions per city, per country and overall."""
    return census.activity_rollup(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def category_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue category's check-in distribution by local weekday and hour."""
    return places.category_hour_profile(read_checkin_archive(spark, data_dir))


def top_places_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places in each city by distinct visitors."""
    return places.top_places(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def nearest_city_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest cities per check-in location, to reveal ambiguous assignments."""
    return places.find_nearest_cities(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def city_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins and users within 50 km of each city."""
    cities_df = read_table(spark, data_dir, "cities")
    return places.city_catchment(read_checkin_archive(spark, data_dir), cities_df)


def checkin_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins and users per grid cell at three zoom levels, for a heat map."""
    return places.density_grid(read_checkin_archive(spark, data_dir))


def checkin_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as connected components of grid cells visited by several users."""
    return places.find_hotspots(read_checkin_archive(spark, data_dir))


def city_centre_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively move each gazetteer city centre to the centroid of its check-ins."""
    cities_df = read_table(spark, data_dir, "cities")
    return places.refine_city_centres(read_checkin_archive(spark, data_dir), cities_df)


def place_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration and peak concurrent users for each place."""
    return occupancy.compute_place_occupancy(read_checkin_archive(spark, data_dir))


def tweet_place_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tweet's stated city with the city nearest its coordinates."""
    return places.check_tweet_places(
        read_tweet_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )
