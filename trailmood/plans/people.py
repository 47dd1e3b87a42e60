"""User-level queries on the archive: home locations, activity, mobility and co-location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.operators import (
    anchors,
    companions,
    encounters,
    exposure,
    similarity,
    users,
)


def city_visitor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's activity by residents and visitors."""
    return users.visitor_share(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and rolling seven-day distinct users per country."""
    return users.count_active_users(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first check-in week."""
    return users.weekly_retention(read_checkin_archive(spark, data_dir))


def user_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distinct place count, location entropy and radius of gyration."""
    return users.build_mobility_profiles(read_checkin_archive(spark, data_dir))


def user_anchor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's geometric median location, which is robust to trips and outliers."""
    return anchors.compute_geometric_medians(read_checkin_archive(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs whose sets of visited places have a high Jaccard similarity."""
    return similarity.find_similar_users(read_checkin_archive(spark, data_dir))


def companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who checked in together at three or more places."""
    return companions.find_companion_pairs(read_checkin_archive(spark, data_dir))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the companion-pair graph."""
    return companions.find_companion_groups(companion_pairs(spark, data_dir))


def encounter_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance from the highest-degree user in the encounter graph."""
    return encounters.compute_encounter_hops(read_checkin_archive(spark, data_dir))


def user_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's minimum anonymity set size at three grid resolutions.

    An anonymity set holds all users who share a given one or two of the user's grid cells.
    """
    return exposure.compute_reidentification_risk(read_checkin_archive(spark, data_dir))
