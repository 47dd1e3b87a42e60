"""Jobs that publish datasets derived from the check-in archive. Reruns overwrite the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from trailmood.functions.columns import all_not_null
from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.operators.anonymity import GRID_COLUMNS, anonymize_checkins
from trailmood.operators.map_lines import build_geojson_features, simplify_paths
from trailmood.operators.meetings import PLACE_KEYS
from trailmood.operators.regulars import compute_holder_periods
from trailmood.operators.repairs import repair_checkins
from trailmood.operators.venues import assign_places_to_venues
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.sinks.files import require_no_input_overlap, write_lines, write_parquet


def release_checkins(
    spark: SparkSession, data_dir: str, output: str, *, min_users: int = 5
) -> DataFrame:
    """Write check-ins without IDs, generalized until each group has at least ``min_users`` users.

    The output is sorted so that it does not leak the input order. The returned rows map each
    check-in to its group and are not part of the release.
    """
    require_no_input_overlap(spark, output, f"{data_dir}/checkins.parquet")
    anonymized = materialize(
        anonymize_checkins(read_checkin_archive(spark, data_dir), min_users), "blurred"
    )
    public_cols = ["level", *GRID_COLUMNS, "category"]
    write_parquet(
        anonymized.filter(all_not_null("level"))
        .select(*public_cols)
        .orderBy(*public_cols),
        output,
    )
    return anonymized.drop("category")


def export_session_map(
    spark: SparkSession, data_dir: str, output: str, *, max_km: float = 1.0
) -> DataFrame:
    """Write simplified session paths as a GeoJSON layer, with one feature per line."""
    require_no_input_overlap(spark, output, f"{data_dir}/checkins.parquet")
    points = simplify_paths(read_checkin_archive(spark, data_dir), max_km)
    write_lines(build_geojson_features(points), output, order_by=["session_id", "part"])
    return points


def catalog_venues(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write a venues table and a table of all check-ins enriched with venue coordinates."""
    checkins = read_checkin_archive(spark, data_dir)
    places = materialize(assign_places_to_venues(checkins), "venue-catalog")
    venues = places.filter("lat = venue_lat AND lon = venue_lon")
    venues = venues.select(
        *PLACE_KEYS, "subcategory", places.venue_checkins.alias("n_checkins")
    )
    write_parquet(venues, f"{output}/venues")
    enriched = join_lookup(
        checkins,
        places.select(*PLACE_KEYS, "venue_lat", "venue_lon"),
        PLACE_KEYS,
        "left",
    )
    write_parquet(
        enriched.select(*checkins.columns, "venue_lat", "venue_lon"),
        f"{output}/checkins",
    )
    return places


def repair_archive(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Fix swapped and missing values, then write all check-ins and a field-level change log."""
    output_paths = {name: f"{output}/{name}" for name in ("log", "checkins")}
    for path in output_paths.values():
        require_no_input_overlap(spark, path, f"{data_dir}/checkins.parquet")
    repaired = repair_checkins(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )
    repaired = materialize(repaired, "repaired")
    write_parquet(repaired.select("row_ord", inline("changes")), output_paths["log"])
    return write_parquet(repaired.drop("changes"), output_paths["checkins"])


def record_regulars(
    spark: SparkSession, data_dir: str, output: str, *, window_days: int = 30
) -> DataFrame:
    """Write the validity periods of each place's most regular visitor for point-in-time lookups."""
    require_no_input_overlap(spark, output, f"{data_dir}/checkins.parquet")
    return write_parquet(
        compute_holder_periods(read_checkin_archive(spark, data_dir), window_days),
        output,
    )
