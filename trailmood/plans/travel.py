"""Queries on user movement between cities, places and venue categories in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.models.gravity import fit_gravity
from trailmood.operators import path_matching, patterns, regions, travel


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination table of user moves between cities."""
    return travel.city_flows(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive check-ins in the same city into stays."""
    return travel.city_stays(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def cross_border_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that span more than one country."""
    return travel.find_cross_border_sessions(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-to-city routes shared by multiple sessions."""
    return travel.find_popular_routes(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def matching_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of sessions that follow nearly the same path in the same direction."""
    return path_matching.find_matching_paths(read_checkin_archive(spark, data_dir))


def travel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into regions by the volume of travel between them."""
    return regions.detect_travel_regions(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-ins that imply an impossible speed since the user's previous check-in."""
    return travel.detect_impossible_travel(read_checkin_archive(spark, data_dir))


def place_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's PageRank in the graph of moves within sessions."""
    return travel.place_pagerank(read_checkin_archive(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and probabilities between venue categories within sessions."""
    return travel.category_transitions(read_checkin_archive(spark, data_dir))


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequential patterns of venue categories that occur in at least 2% of sessions."""
    return patterns.mine_frequent_category_sequences(
        read_checkin_archive(spark, data_dir)
    )


def city_gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model and return the observed and predicted flows for each city pair."""
    return fit_gravity(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )
