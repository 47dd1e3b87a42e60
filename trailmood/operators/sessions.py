"""Compute session sizes, paths and rankings.

A session consists of all rows with the same non-null ``session_id``, regardless of user and
including duplicates. Its path connects the rows with valid coordinates in input order
(``row_ord``); other rows count towards the session size but do not extend or split the path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import haversine_km, has_valid_coordinates
from trailmood.operators.checkins import TIME_ORDER, located
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import get_first_per_group, get_top_n_rows
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize
from trailmood.settings import MIN_PIECE_ROWS

# Long-session thresholds and the number of top sessions to export.
MIN_CHECKINS = 4
MIN_DISTANCE_KM = 50.0
TOP_SESSIONS = 100

PATH_COLUMNS = ("session_id", "row_ord", "lat", "lon")


def session_sizes(checkins: DataFrame, min_checkins: int = 1) -> DataFrame:
    """Return ``n_checkins`` for each session with at least ``min_checkins`` rows."""
    sessions = checkins.filter(all_not_null("session_id")).groupBy("session_id")
    return sessions.agg(count("*").alias("n_checkins")).filter(
        col("n_checkins") >= min_checkins
    )


def size_histogram(checkins: DataFrame) -> DataFrame:
    """Return ``n_sessions`` for each observed session size (``n_checkins``)."""
    return (
        session_sizes(checkins)
        .groupBy("n_checkins")
        .agg(count("*").alias("n_sessions"))
    )


def with_legs(checkins: DataFrame, order_by: Sequence[str] = ("row_ord",)) -> DataFrame:
    """Return all session rows with ``leg_km``, the distance from the previous row on the path.

    ``leg_km`` is 0 where there is no leg. Rows with invalid coordinates or a null sort key are
    excluded from the path, and their coordinates are set to null.
    """
    rows = checkins.filter(all_not_null("session_id")).withColumns(
        {
            name: when(has_valid_coordinates() & all_not_null(*order_by), col(name))
            for name in ("lat", "lon")
        }
    )
    # Sort off-path rows first so a single window can skip them while keeping them for counts.
    flagged = rows.withColumn("_on_path", col("lat").isNotNull())
    paths = Sequences.of(
        flagged, ["session_id"], ["_on_path", *order_by]
    ).with_previous("lat", "lon")
    return paths.rows.select(*checkins.columns, _leg_km().alias("leg_km"))


def summarize_sessions(checkins: DataFrame) -> DataFrame:
    """Compute ``n_checkins``, ``distance_km`` and the path endpoints for each session."""
    return (
        with_legs(checkins.select(*PATH_COLUMNS))
        .groupBy("session_id")
        .agg(
            count("*").alias("n_checkins"),
            F.sum("leg_km").alias("distance_km"),
            *path_endpoint_aggregates(),
        )
    )


def session_distances(
    checkins: DataFrame,
    min_checkins: int = MIN_CHECKINS,
    min_km: float = 0.0,
    *,
    in_time_order: bool = False,
) -> DataFrame:
    """Return ``n_checkins`` and ``distance_km`` for sessions that meet both thresholds."""
    return (
        with_legs(checkins, TIME_ORDER if in_time_order else ["row_ord"])
        .groupBy("session_id")
        .agg(count("*").alias("n_checkins"), F.sum("leg_km").alias("distance_km"))
        .filter(is_long_session(min_checkins, min_km))
    )


def is_long_session(
    min_checkins: int = MIN_CHECKINS, min_km: float = MIN_DISTANCE_KM
) -> Column:
    """Check whether ``n_checkins`` and ``distance_km`` both meet their thresholds."""
    return (col("n_checkins") >= min_checkins) & (col("distance_km") >= min_km)


def rank_long_sessions(
    checkins: DataFrame,
    *,
    min_checkins: int = MIN_CHECKINS,
    min_km: float = MIN_DISTANCE_KM,
    top: int | None = None,
) -> DataFrame:
    """Rank long sessions by descending check-in count (not distance), breaking ties by ID."""
    sessions = session_distances(checkins, min_checkins, min_km)
    order_by = [desc("n_checkins"), asc("session_id")]
    ranked = get_top_n_rows(sessions, order_by, top or 0, "session_rank")
    return ranked.select("session_id", "session_rank", "n_checkins", "distance_km")


def get_session_rows(checkins: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join check-ins to the given sessions and add a 1-based ``seq`` in input order.

    The joined rows are materialized only if the sessions' ``n_checkins`` indicates a hot key.
    """
    joined = join_lookup(checkins, sessions, ["session_id"])
    max_session_size = sessions.agg(F.max("n_checkins")).first()[0] or 0
    if max_session_size < 2 * MIN_PIECE_ROWS.of(checkins.sparkSession):
        ordered = Sequences.uncut(joined, ["session_id"], ["row_ord"])
    else:
        ordered = Sequences.of(
            materialize(joined, "session-rows"), ["session_id"], ["row_ord"]
        )
    return ordered.with_position("seq").rows


def session_legs(checkins: DataFrame) -> DataFrame:
    """Return each row on a path with its predecessor, leg distance and cumulative distance."""
    return (
        Sequences.of(located(checkins, "session_id"), ["session_id"], ["row_ord"])
        .with_previous("row_ord", "lat", "lon")
        .with_columns(leg_km=_leg_km())
        .with_running_sum(total_km=col("leg_km"))
        .rows.select("row_ord", "session_id", "prev_row_ord", "leg_km", "total_km")
    )


def session_displacements(checkins: DataFrame) -> DataFrame:
    """Compute the start-to-end distance of each session with at least two geolocated rows."""
    endpoints = (
        located(checkins, "session_id")
        .groupBy("session_id")
        .agg(count("*").alias("n_located"), *path_endpoint_aggregates("from", "to"))
        .filter(col("n_located") >= 2)
        .drop("n_located")
    )
    return endpoints.withColumn(
        "distance_km", haversine_km("from_lat", "from_lon", "to_lat", "to_lon")
    )


def session_segments(checkins: DataFrame, segment_rows: int = 1000) -> DataFrame:
    """Split each session into ordered ``checkins`` arrays of at most ``segment_rows`` full rows."""
    rows = checkins.filter(all_not_null("session_id"))
    numbered = (
        Sequences.of(rows, ["session_id"], ["row_ord"]).with_position("_seq").rows
    )
    row_struct = struct("row_ord", *checkins.drop("row_ord").columns)
    segment_no = ceil(col("_seq") / segment_rows).alias("segment_no")
    return numbered.groupBy("session_id", segment_no).agg(
        count("*").cast("int").alias("n_checkins"),
        F.min("row_ord").alias("first_row_ord"),
        sort_array(collect_list(row_struct)).alias("checkins"),
    )


def audit_session_order(checkins: DataFrame) -> DataFrame:
    """Find sessions with out-of-order rows and report their distance in input and time order."""
    rows = located(checkins, "session_id", "utc_time").select(*PATH_COLUMNS, "utc_time")
    input_order_stats = (
        Sequences.of(rows, ["session_id"], ["row_ord"])
        .with_previous("lat", "lon")
        .with_running_max(latest=col("utc_time"))
        .rows.groupBy("session_id")
        .agg(
            count("*").alias("n_checkins"),
            count_if(col("utc_time") < col("latest")).alias("n_late"),
            F.sum(_leg_km()).alias("input_order_km"),
        )
    )
    time_order_stats = (
        Sequences.of(rows, ["session_id"], TIME_ORDER)
        .with_previous("lat", "lon")
        .rows.groupBy("session_id")
        .agg(F.sum(_leg_km()).alias("time_order_km"))
    )
    return input_order_stats.filter(col("n_late") > 0).join(
        time_order_stats, "session_id"
    )


def extend_summaries(
    stored_summaries: DataFrame, new_summaries: DataFrame
) -> DataFrame:
    """Merge stored summaries with the ``summarize_sessions`` output for subsequent rows.

    Returns one row per session in ``new_summaries``, including the leg connecting the two parts.
    ``n_new`` counts the new rows, and ``earlier_km`` is the previously stored distance.
    """
    previous = stored_summaries.select(
        "session_id",
        col("n_checkins").alias("n_earlier"),
        col("distance_km").alias("earlier_km"),
        col("last_lat").alias("prev_lat"),
        col("last_lon").alias("prev_lon"),
    )
    joined = new_summaries.join(previous, "session_id", "left").fillna(
        {"n_earlier": 0, "earlier_km": 0.0}
    )
    connecting_leg_km = _leg_km("first_lat", "first_lon")
    return joined.select(
        "session_id",
        (col("n_earlier") + col("n_checkins")).alias("n_checkins"),
        col("n_checkins").alias("n_new"),
        (col("earlier_km") + connecting_leg_km + col("distance_km")).alias(
            "distance_km"
        ),
        "earlier_km",
        coalesce("last_lat", "prev_lat").alias("last_lat"),
        coalesce("last_lon", "prev_lon").alias("last_lon"),
    )


def find_first_long_session_rows(
    stored_summaries: DataFrame,
    new_checkins: DataFrame,
    min_checkins: int = MIN_CHECKINS,
    min_km: float = MIN_DISTANCE_KM,
) -> DataFrame:
    """Return the first new row at which each session qualifies as long, with its running totals.

    ``stored_summaries`` covers the rows before ``new_checkins``. Both should be materialized.
    """
    # Each summary becomes a seed row at the last known position that carries the prior totals.
    seed_rows = stored_summaries.select(
        "session_id",
        lit(0).cast("bigint").alias("row_ord"),
        col("last_lat").alias("lat"),
        col("last_lon").alias("lon"),
        lit(False).alias("is_new"),
        col("n_checkins").alias("weight"),
        col("distance_km").alias("covered_km"),
    )
    new_rows = new_checkins.select(*PATH_COLUMNS).withColumns(
        {"is_new": lit(True), "weight": lit(1), "covered_km": lit(0.0)}
    )
    order_by = ["is_new", "row_ord"]
    legs = materialize(with_legs(seed_rows.unionByName(new_rows), order_by), "legs")
    running_totals = Sequences.of(legs, ["session_id"], order_by).with_running_sum(
        n_checkins=col("weight"), distance_km=col("covered_km") + col("leg_km")
    )
    qualifying = running_totals.rows.filter(
        col("is_new") & is_long_session(min_checkins, min_km)
    )
    first_rows = get_first_per_group(qualifying, ["session_id"], ["row_ord"])
    return first_rows.select("session_id", "row_ord", "n_checkins", "distance_km")


def _leg_km(lat: str = "lat", lon: str = "lon") -> Column:
    return coalesce(haversine_km("prev_lat", "prev_lon", lat, lon), lit(0.0))


def path_endpoint_aggregates(
    start_prefix: str = "first", end_prefix: str = "last"
) -> list[Column]:
    """Build ``<prefix>_lat`` and ``<prefix>_lon`` aggregates for a group's path endpoints."""
    path_order = when(col("lat").isNotNull(), col("row_ord"))
    return [
        agg_func(name, path_order).alias(f"{prefix}_{name}")
        for prefix, agg_func in ((start_prefix, min_by), (end_prefix, max_by))
        for name in ("lat", "lon")
    ]
