"""Data quality queries that find archived check-ins that would distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.operators import audits


def stray_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated position outliers and the distance each adds to its session's path."""
    return audits.find_position_outliers(read_checkin_archive(spark, data_dir))


def unusual_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time zone offsets that differ from the one most users report for that city and date."""
    return audits.find_tz_offset_outliers(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )


def resent_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate check-in ID and list the fields that changed in each."""
    return audits.find_duplicate_checkins(read_checkin_archive(spark, data_dir))
