"""Count check-ins within a given distance and time window of each tweet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, xxhash64

from trailmood.functions.boxes import KDTree
from trailmood.functions.clock import epoch_to_timestamp, seconds_interval, time_bucket
from trailmood.functions.geo import AXES, chord_length, unit_vector
from trailmood.functions.polylines import unit_vectors
from trailmood.operators.checkins import located
from trailmood.primitives.neighbourhoods import apply_to_nearby_blocks
from trailmood.primitives.proximity import MIN_CELL_SIZE, get_cell_size

NEAR_KM = 0.5
NEAR_SECONDS = 1800

EVENT_KEYS = ["lat", "lon", "utc_time"]

# A zone is a spatiotemporal grid cell, eight times as wide as an event's search range on each axis.
ZONE_KEYS = ["zone_space", "zone_time"]
_ZONE_SIDE = 8 * get_cell_size(NEAR_KM)
_ZONE_SECONDS = 16 * NEAR_SECONDS


def select_tweet_events(tweets: DataFrame) -> DataFrame:
    """Select ``row_ord`` and ``EVENT_KEYS`` for tweets with valid coordinates and an epoch."""
    timestamped = located(tweets, "utc_epoch_s").withColumn(
        "utc_time", epoch_to_timestamp()
    )
    return timestamped.select("row_ord", *EVENT_KEYS)


def aggregate_checkin_events(checkins: DataFrame) -> DataFrame:
    """Compute ``n_checkins`` per position and ``utc_time``."""
    return (
        located(checkins, "utc_time")
        .groupBy(*EVENT_KEYS)
        .agg(count("*").alias("n_checkins"))
    )


def with_zone(events: DataFrame) -> DataFrame:
    """Add the ``ZONE_KEYS`` columns identifying the zone that contains each event."""
    cell_hash = xxhash64(
        *[floor(coord / _ZONE_SIDE) for coord in unit_vector().values()]
    )
    return events.withColumns(
        dict(zip(ZONE_KEYS, [cell_hash, time_bucket("utc_time", _ZONE_SECONDS)]))
    )


def explode_nearby_zones(events: DataFrame) -> DataFrame:
    """Return ``ZONE_KEYS`` for every zone in each event's search range (under two on average)."""
    window = seconds_interval(NEAR_SECONDS)
    radius = get_cell_size(NEAR_KM) / 2
    time_bounds = col("utc_time") - window, col("utc_time") + window
    bucket_ranges = {
        axis: sequence(
            *[floor((coord + offset) / _ZONE_SIDE) for offset in (-radius, radius)]
        )
        for axis, coord in unit_vector().items()
    }
    bucket_ranges["period"] = sequence(
        *[time_bucket(time, _ZONE_SECONDS) for time in time_bounds]
    )
    for name, bucket_range in bucket_ranges.items():
        events = events.withColumn(name, explode(bucket_range))
    return events.select(xxhash64(*AXES), "period").toDF(*ZONE_KEYS)


def count_nearby(
    tweets: DataFrame,
    checkins: DataFrame,
    max_km: float = NEAR_KM,
    max_seconds: int = NEAR_SECONDS,
) -> DataFrame:
    """Return ``row_ord`` and ``n_checkins`` for each tweet with nearby check-ins.

    The inputs come from ``select_tweet_events`` and ``aggregate_checkin_events``. Both are
    partitioned into coarse spatiotemporal tiles, where check-ins are indexed in a k-d tree. A node
    entirely within a tweet's search range contributes its total, so duplicates cause no fan-out and
    only check-ins near the range boundary are compared. Returns at most one row per ``row_ord``.
    """
    chord = chord_length(max_km)
    radius = get_cell_size(max_km) / 2
    axes = [coord / radius for coord in unit_vector().values()]
    axes.append(time_bucket("utc_time", max(max_seconds, 1)))

    def count_block(probes: pa.Table, sites: pa.Table) -> pa.Table:
        probes = probes.group_by(["row_ord", *EVENT_KEYS], use_threads=False).aggregate(
            []
        )
        counts = _count_within(probes, sites, chord, max_seconds * 1_000_000)
        return pa.table({"row_ord": probes["row_ord"], "n_checkins": counts}).filter(
            counts > 0
        )

    probes = tweets.select("row_ord", *EVENT_KEYS)
    sites = checkins.select(*EVENT_KEYS, "n_checkins")
    partial_counts = apply_to_nearby_blocks(
        probes, sites, axes, count_block, "row_ord bigint, n_checkins bigint"
    )
    return partial_counts.groupBy("row_ord").agg(
        F.sum("n_checkins").alias("n_checkins")
    )


def _count_within(
    probes: pa.Table, sites: pa.Table, chord: float, max_micros: int
) -> np.ndarray:
    """Sum ``n_checkins`` over the sites within ``chord`` and ``max_micros`` of each probe."""
    counts = np.zeros(len(probes), np.int64)
    if not (len(probes) and len(sites)):
        return counts
    (vectors, times), (site_vectors, site_times) = _extract_coordinates(
        probes
    ), _extract_coordinates(sites)

    # Doubles cannot represent every timestamp exactly, so compare by rank. Scale the ranks so the
    # average time window matches the search diameter, which keeps the bounding boxes compact.
    unique_times, ranks = np.unique(site_times, return_inverse=True)
    starts = np.searchsorted(unique_times, times - max_micros)
    ends = np.searchsorted(unique_times, times + max_micros, side="right")
    scale = 2 * max(chord, MIN_CELL_SIZE) / max(np.mean(ends - starts), 1)
    starts, ends = starts * scale, ends * scale
    tree = KDTree(np.column_stack([site_vectors, ranks * scale]))
    totals = tree.totals(sites["n_checkins"].to_numpy())

    def visit_nodes(probe_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        low = tree.low.take(node_ids, axis=0).T
        high = tree.high.take(node_ids, axis=0).T
        min_dist_sq = max_dist_sq = 0.0
        for coord, axis_min, axis_max in zip(
            vectors.take(probe_ids, axis=0).T, low, high
        ):
            below, above = axis_min - coord, coord - axis_max
            min_dist_sq += np.maximum(np.maximum(below, above), 0) ** 2
            max_dist_sq += np.minimum(below, above) ** 2
        start, end = starts[probe_ids], ends[probe_ids]
        is_inside = (max_dist_sq <= chord**2) & (low[3] >= start) & (high[3] < end)
        np.add.at(counts, probe_ids[is_inside], totals[node_ids[is_inside]])
        return (
            ~is_inside & (min_dist_sq <= chord**2) & (high[3] >= start) & (low[3] < end)
        )

    # A single-site node is either fully in or out of range, so the traversal counts every match.
    list(tree.search(len(probes), visit_nodes))
    return counts


def _extract_coordinates(events: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = unit_vectors(events["lat"].to_numpy(), events["lon"].to_numpy())
    return vectors, events["utc_time"].cast(pa.int64()).to_numpy()
