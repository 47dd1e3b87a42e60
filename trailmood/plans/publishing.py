"""Publishing jobs that write datasets derived from the archive to scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs import publishing
from trailmood.scratch import new_scratch_path


def checkin_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in's group in a k-anonymous release (at least five users per group)."""
    return publishing.release_checkins(
        spark, data_dir, new_scratch_path(spark, "release")
    )


def session_map_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export simplified session paths (1 km tolerance) as a map layer and return the retained rows."""
    return publishing.export_session_map(
        spark, data_dir, new_scratch_path(spark, "map")
    )


def venue_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place to its canonical venue."""
    return publishing.catalog_venues(
        spark, data_dir, new_scratch_path(spark, "catalog")
    )


def checkin_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repairable check-in fields with swapped coordinates fixed and missing values imputed."""
    repaired_df = publishing.repair_archive(
        spark, data_dir, new_scratch_path(spark, "repair")
    )
    repairable_cols = ["user_id", "tz_offset_min", "lat", "lon", "category"]
    return repaired_df.select("row_ord", *repairable_cols, "n_repairs")


def place_regular_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each place's most frequent visitor over a rolling 30-day window."""
    return publishing.record_regulars(
        spark, data_dir, new_scratch_path(spark, "regulars")
    )
