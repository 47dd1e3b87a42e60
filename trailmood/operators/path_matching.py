"""Find pairs of sessions with similar paths using the discrete Fréchet distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    equal_null,
    explode,
    expr,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from trailmood.functions.boxes import KDTree
from trailmood.functions.geo import AXES, EARTH_RADIUS_KM, chord_length, unit_vector
from trailmood.functions.polylines import (
    Paths,
    angular_distances,
    frechet_distances,
    frechet_tile_boundary,
    unit_vectors,
)
from trailmood.operators.checkins import located
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.neighbourhoods import apply_to_nearby_blocks
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_SESSION_PAIR_COLUMNS = ["session_a", "session_b", "n_points_a", "n_points_b"]
_MATCH_SCHEMA = "session_a string, session_b string, n_points_a bigint, n_points_b bigint, frechet_km double"
_CELL_ARRAY_TYPE = "array<struct<row: bigint, column: bigint, km: double>>"
_SHORT_PATH_POINTS = 64
_POINTS_PER_BATCH = 1 << 19

# Projection directions: the axes and their diagonals. Matching paths have similar extents on each.
_DIAGONALS = [(1, 1, 0), (1, -1, 0), (1, 0, 1), (1, 0, -1), (0, 1, 1), (0, 1, -1)]
_DIRECTIONS = np.vstack([np.eye(3), np.array(_DIAGONALS) / np.sqrt(2)])
# Rounding margin on the unit sphere, needed because the candidate search uses single precision.
_TOLERANCE = 3e-7


def find_matching_paths(
    checkins: DataFrame,
    max_km: float = 0.5,
    min_places: int = 4,
    tile_points: int = 1024,
) -> DataFrame:
    """Return ``session_a``, ``session_b`` and ``frechet_km`` for all pairs within ``max_km``.

    The distance is the minimum, over all monotone alignments of two paths, of the maximum distance
    between aligned points. Sessions need at least ``min_places`` distinct positions. Paths with
    nearby start and end points are sent to the same task, which prunes pairs by directional extents
    and by distance to each other's sampled points. Short paths are compared within that task, which
    emits only their matches; candidates with a long path are then compared tile by tile.
    """
    path_tiles = materialize(
        _split_paths_into_tiles(checkins, tile_points), "path-parts"
    )
    summaries = _summarize_paths(path_tiles, min_places, tile_points)
    max_chord = chord_length(max_km) + _TOLERANCE
    endpoints = [element_at("points", index) for index in (1, -1)]
    axes = [
        coord / max_chord
        for point in endpoints
        for coord in unit_vector(point.lat, point.lon).values()
    ]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compare_blocks(left, right, max_km)

    pairs = apply_to_nearby_blocks(
        summaries, summaries, axes, compare, _MATCH_SCHEMA, weight=size("points")
    )
    pairs = materialize(pairs, "path-pairs")
    short_matches = pairs.filter("frechet_km IS NOT NULL").select(
        *_SESSION_PAIR_COLUMNS[:2], "frechet_km"
    )
    long_candidates = pairs.filter("frechet_km IS NULL").select(*_SESSION_PAIR_COLUMNS)
    if long_candidates.isEmpty():
        return short_matches
    candidate_sessions = long_candidates.select(
        explode(array("session_a", "session_b")).alias("session_id")
    )
    path_tiles = join_lookup(
        path_tiles,
        materialize(candidate_sessions.distinct(), "sessions"),
        ["session_id"],
    )
    return short_matches.union(
        _compute_tiled_frechet(
            long_candidates, materialize(path_tiles, "long-parts"), max_km, tile_points
        )
    )


def _split_paths_into_tiles(checkins: DataFrame, tile_points: int) -> DataFrame:
    """Return the ``points`` per session and ``tile``, dropping consecutive duplicate positions."""
    rows = Sequences.of(located(checkins, "session_id"), ["session_id"], ["row_ord"])
    has_moved = ~(equal_null("lat", "prev_lat") & equal_null("lon", "prev_lon"))
    rows = (
        rows.with_previous("lat", "lon")
        .with_running_sum(seq=has_moved.cast("int"))
        .rows
    )
    tiles = rows.filter(has_moved).groupBy(
        "session_id", floor((col("seq") - 1) / tile_points)
    )
    sorted_points = sort_array(
        collect_list(struct("seq", struct("lat", "lon").alias("point")))
    )
    return tiles.agg(sorted_points["point"]).toDF("session_id", "tile", "points")


def _summarize_paths(
    path_tiles: DataFrame, min_places: int, tile_points: int
) -> DataFrame:
    """Return one row per path with at least ``min_places`` distinct positions.

    Paths of ``tile_points`` or more points are reduced to their endpoints and directional extremes.
    """
    is_whole = (col("tile") == 0) & (size("points") < tile_points)
    places = array_distinct("points")
    whole_paths = path_tiles.filter(is_whole & (size(places) >= min_places))
    whole_paths = whole_paths.select(
        "session_id", size("points").cast("bigint"), "points", lit(True)
    )

    long_path_tiles = path_tiles.filter(~is_whole)
    sampled_places = long_path_tiles.select(
        "session_id", inline(F.slice(places, 1, max(min_places, 1)))
    )
    eligible_sessions = sampled_places.distinct().groupBy("session_id").count()
    eligible_sessions = eligible_sessions.filter(col("count") >= min_places)
    points = long_path_tiles.select(
        "session_id", "tile", posexplode("points").alias("nth", "point")
    )
    points = points.withColumns(unit_vector("point.lat", "point.lon"))
    sort_keys = [
        " + ".join(f"{k}D * {axis}" for k, axis in zip(direction, AXES))
        for direction in _DIRECTIONS.tolist()
    ]
    sort_keys.insert(0, f"tile * {tile_points} + nth")
    extreme_points = [min_by("point", expr(key)) for key in sort_keys]
    extreme_points += [max_by("point", expr(key)) for key in reversed(sort_keys)]
    outlines = points.groupBy("session_id").agg(
        count("*"), array(*extreme_points), lit(False)
    )
    summaries = whole_paths.union(
        outlines.join(eligible_sessions, "session_id", "left_semi")
    )
    return materialize(
        summaries.toDF("session", "n_points", "points", "is_whole"), "path-shapes"
    )


def _compare_blocks(left: pa.Table, right: pa.Table, max_km: float) -> pa.Table:
    """Return short-path matches, plus long-path candidate pairs with a null distance."""
    empty_batch = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    batches = _iter_matches(left, right, max_km) if len(left) and len(right) else []
    idx_a, idx_b, km = map(np.concatenate, zip(empty_batch, *batches))
    sides = (left, idx_a), (right, idx_b)
    columns = [
        table[name].take(indices)
        for name in ("session", "n_points")
        for table, indices in sides
    ]
    return pa.table(
        [*columns, pa.array(km, mask=np.isnan(km))],
        [*_SESSION_PAIR_COLUMNS, "frechet_km"],
    )


def _iter_matches(
    left: pa.Table, right: pa.Table, max_km: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``left`` indices, ``right`` indices and distances (NaN if not yet known)."""
    max_chord = chord_length(max_km) + _TOLERANCE
    paths_a, paths_b = (
        _to_paths(table["points"].combine_chunks()) for table in (left, right)
    )
    is_whole_a, is_whole_b = (table["is_whole"].to_numpy() for table in (left, right))
    session_ids = pa.chunked_array(left["session"].chunks + right["session"].chunks)
    rank_a, rank_b = np.split(
        pc.rank(session_ids, tiebreaker="dense").to_numpy(), [len(left)]
    )

    for idx_a, idx_b in _iter_candidates_by_extent(paths_a, paths_b, max_chord):
        keep_mask = rank_a[idx_a] < rank_b[idx_b]
        for fraction in (0.5, 0.25, 0.75):
            idx_a, idx_b = idx_a[keep_mask], idx_b[keep_mask]
            batch_a = paths_a.take(idx_a)
            batch_b = paths_b.take(idx_b)
            keep_mask = (
                batch_a.chords_to(batch_b.stops(fraction)) <= max_chord
            ) | ~is_whole_a[idx_a]
            keep_mask &= (
                batch_b.chords_to(batch_a.stops(fraction)) <= max_chord
            ) | ~is_whole_b[idx_b]
        idx_a, idx_b = idx_a[keep_mask], idx_b[keep_mask]
        is_short = (
            np.maximum(paths_a.lengths[idx_a], paths_b.lengths[idx_b])
            <= _SHORT_PATH_POINTS
        )
        is_short &= is_whole_a[idx_a] & is_whole_b[idx_b]
        km = np.full(len(idx_a), np.nan)
        batch_a = paths_a.take(idx_a[is_short])
        batch_b = paths_b.take(idx_b[is_short])
        km[is_short] = EARTH_RADIUS_KM * frechet_distances(batch_a, batch_b)
        keep_mask = ~is_short | (km <= max_km)
        yield idx_a[keep_mask], idx_b[keep_mask], km[keep_mask]


def _iter_candidates_by_extent(
    left: Paths, right: Paths, max_chord: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs whose extents all agree within ``max_chord``, batched by point count."""
    extents = left.extents(_DIRECTIONS)
    lower_bounds = (extents - max_chord).astype(np.float32)
    upper_bounds = (extents + max_chord).astype(np.float32)
    tree = KDTree(right.extents(_DIRECTIONS).astype(np.float32))

    def overlaps(path_idx: np.ndarray, box_idx: np.ndarray) -> np.ndarray:
        in_bounds = tree.low.take(box_idx, axis=0) <= upper_bounds.take(
            path_idx, axis=0
        )
        in_bounds &= tree.high.take(box_idx, axis=0) >= lower_bounds.take(
            path_idx, axis=0
        )
        return in_bounds.all(axis=1)

    for idx_a, idx_b in tree.search(len(extents), overlaps):
        batch_ids = (
            np.cumsum(left.lengths[idx_a] + right.lengths[idx_b]) // _POINTS_PER_BATCH
        )
        split_indices = np.flatnonzero(np.diff(batch_ids)) + 1
        yield from zip(np.split(idx_a, split_indices), np.split(idx_b, split_indices))


def _compute_tiled_frechet(
    pairs: DataFrame, path_tiles: DataFrame, max_km: float, tile_points: int
) -> DataFrame:
    """Compute Fréchet distances one anti-diagonal of tiles at a time, skipping unreachable tiles."""

    @arrow_udf(_CELL_ARRAY_TYPE)
    def compute_tile_boundary(
        points_a: pa.Array, points_b: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        boundaries = []
        for a, b, seed_cells in zip(
            _to_paths(points_a).each(), _to_paths(points_b).each(), seeds.to_pylist()
        ):
            distances_km = EARTH_RADIUS_KM * angular_distances(a[:, None], b)
            boundaries.append(
                frechet_tile_boundary(
                    distances_km, [cell.values() for cell in seed_cells], max_km
                )
            )
        return pa.array(boundaries, seeds.type)

    origin = array(struct(lit(-1), lit(-1), lit(0.0))).cast(_CELL_ARRAY_TYPE)
    tiles = pairs.withColumns({"tile_a": lit(0), "tile_b": lit(0), "seeds": origin})
    results = []
    cell_idx = {"a": col("row"), "b": col("column")}
    tile_idx = {side: col(f"tile_{side}") for side in cell_idx}
    while True:
        for side in "ab":
            join_keys = [f"session_{side}", f"tile_{side}"]
            tiles = join_lookup(
                tiles, path_tiles.toDF(*join_keys, f"points_{side}"), join_keys
            )
        boundary_cells = inline(compute_tile_boundary("points_a", "points_b", "seeds"))
        boundaries = tiles.select(
            *_SESSION_PAIR_COLUMNS, "tile_a", "tile_b", boundary_cells
        )
        is_last = {
            s: tile_idx[s] * tile_points + cell_idx[s] + 1 == col(f"n_points_{s}")
            for s in cell_idx
        }
        exits_tile = {
            side: (cell_idx[side] == tile_points - 1) & ~is_last[side]
            for side in cell_idx
        }
        is_complete = is_last["a"] & is_last["b"]
        has_next_tile = exits_tile["a"] | exits_tile["b"]
        boundaries = materialize(
            boundaries.filter(is_complete | has_next_tile), "tile-edges"
        )
        results.append(
            boundaries.filter(is_complete).select(
                *_SESSION_PAIR_COLUMNS[:2], boundaries.km.alias("frechet_km")
            )
        )
        if boundaries.filter(has_next_tile).isEmpty():
            return reduce(DataFrame.union, results)

        for side in "ab":
            steps = sequence(lit(0), exits_tile[side].cast("int"))
            boundaries = boundaries.withColumn(f"step_{side}", explode(steps))
        next_tile_keys = [
            (tile_idx[side] + col(f"step_{side}")).alias(f"tile_{side}")
            for side in cell_idx
        ]
        seed = struct(
            *[cell_idx[side] - tile_points * col(f"step_{side}") for side in cell_idx],
            "km",
        )
        tiles = boundaries.filter("step_a + step_b = 1").groupBy(
            *_SESSION_PAIR_COLUMNS, *next_tile_keys
        )
        tiles = tiles.agg(collect_list(seed).cast(_CELL_ARRAY_TYPE).alias("seeds"))


def _to_paths(points: pa.Array) -> Paths:
    lat, lon = (field.to_numpy() for field in points.flatten().flatten())
    return Paths(unit_vectors(lat, lon), points.value_lengths().to_numpy())
