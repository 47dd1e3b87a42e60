"""Queries on the sizes, paths and ranks of archived sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from trailmood.jobs.inputs import read_checkin_archive
from trailmood.operators import sessions
from trailmood.scratch import new_scratch_path
from trailmood.sinks.files import write_parquet


def session_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per session."""
    return sessions.session_sizes(read_checkin_archive(spark, data_dir))


def sessions_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with at least four check-ins."""
    return sessions.session_sizes(
        read_checkin_archive(spark, data_dir), sessions.MIN_CHECKINS
    )


def session_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by number of check-ins."""
    return sessions.size_histogram(read_checkin_archive(spark, data_dir))


def session_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled in each session with at least four check-ins."""
    return sessions.session_distances(read_checkin_archive(spark, data_dir))


def sessions_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with at least four check-ins that cover at least 50 km."""
    return sessions.session_distances(
        read_checkin_archive(spark, data_dir), min_km=sessions.MIN_DISTANCE_KM
    )


def long_sessions_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions with at least four check-ins and 50 km by check-in count."""
    return sessions.rank_long_sessions(read_checkin_archive(spark, data_dir))


def top_session_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check-ins from the top 100 long sessions."""
    checkins_df = read_checkin_archive(spark, data_dir)
    top_sessions_df = sessions.rank_long_sessions(
        checkins_df, top=sessions.TOP_SESSIONS
    )
    return sessions.get_session_rows(checkins_df, top_sessions_df).select(
        "session_rank", "seq", *checkins_df.columns
    )


def session_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between consecutive check-ins and its running total per session."""
    return sessions.session_legs(read_checkin_archive(spark, data_dir))


def great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between each session's start and end."""
    return sessions.session_displacements(read_checkin_archive(spark, data_dir))


def session_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions as segments of up to 1000 full check-in records and list their check-in IDs."""
    segments_df = sessions.session_segments(read_checkin_archive(spark, data_dir))
    stored_df = write_parquet(segments_df, new_scratch_path(spark, "trajectories"))
    checkin_ids = array_join("checkins.checkin_id", ",")
    return stored_df.withColumn("checkin_ids", checkin_ids).drop("checkins")


def session_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order sessions and compare their distances in input and event-time order."""
    return sessions.audit_session_order(read_checkin_archive(spark, data_dir))
