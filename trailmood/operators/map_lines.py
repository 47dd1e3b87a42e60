"""Simplify session paths for map display and export them as GeoJSON."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    atan2,
    coalesce,
    col,
    collect_list,
    concat,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from trailmood.functions.geo import EARTH_RADIUS_KM, unit_vector
from trailmood.functions.polylines import (
    angular_distances_to_arcs,
    simplify_polylines,
    unit_vectors,
)
from trailmood.operators.checkins import located
from trailmood.operators.sessions import MIN_CHECKINS, PATH_COLUMNS, session_sizes
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import discard, materialize

_POINT_COLUMNS = ("seq", "row_ord", "lat", "lon")


def simplify_paths(
    checkins: DataFrame,
    max_km: float = 1.0,
    min_checkins: int = MIN_CHECKINS,
    chunk_legs: int = 16_384,
) -> DataFrame:
    """Return ``row_ord``, ``session_id``, ``lat`` and ``lon`` for each simplified path's points.

    Only sessions with at least ``min_checkins`` rows, two or more with valid coordinates, are
    included. Endpoints are always retained, and each dropped point is within ``max_km`` of the arc
    between its retained neighbours. Long paths are simplified in chunks of ``chunk_legs`` legs,
    after which redundant chunk boundary points are removed.
    """
    max_angle = max_km / EARTH_RADIUS_KM
    sessions = materialize(
        session_sizes(checkins, min_checkins).select("session_id"), "sessions"
    )
    rows = located(checkins, "session_id").select(*PATH_COLUMNS)
    rows = join_lookup(rows, sessions, ["session_id"])
    rows = Sequences.of(rows, ["session_id"], ["row_ord"]).with_position("seq").rows
    # A boundary point belongs to both adjacent chunks.
    chunk_ids = [
        floor(greatest(col("seq") - offset, lit(0)) / chunk_legs) for offset in (2, 1)
    ]
    rows = materialize(
        rows.withColumn("chunk", explode(sequence(*chunk_ids))), "path-chunks"
    )

    @arrow_udf("array<struct<seq: bigint, row_ord: bigint, lat: double, lon: double>>")
    def simplify_chunks(paths: pa.Array) -> pa.Array:
        path_ids = pc.list_parent_indices(paths).to_numpy()
        is_endpoint = (np.diff(path_ids, prepend=-1) != 0) | (
            np.diff(path_ids, append=-1) != 0
        )
        keep_mask = simplify_polylines(
            _to_unit_vectors(paths.flatten()), is_endpoint, max_angle
        )
        offsets = np.searchsorted(path_ids[keep_mask], np.arange(len(paths) + 1))
        return pa.ListArray.from_arrays(offsets, paths.flatten().filter(keep_mask))

    points = sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("points")
    paths = rows.groupBy("session_id", "chunk").agg(points).filter(size("points") > 1)
    simplified = materialize(
        paths.select("session_id", "chunk", inline(simplify_chunks("points"))), "kept"
    )
    for level in range((simplified.agg(F.max("chunk")).first()[0] or 0).bit_length()):
        redundant = _find_redundant_boundary_points(
            simplified, rows, level, chunk_legs, max_angle
        )
        previous = simplified
        simplified = materialize(
            simplified.join(redundant, redundant.columns, "anti"), "kept"
        )
        discard(previous)
    return simplified.filter(col("chunk") == chunk_ids[0]).select(
        "row_ord", "session_id", "lat", "lon"
    )


def build_geojson_features(points: DataFrame, feature_legs: int = 1000) -> DataFrame:
    """Return a ``line`` column with one GeoJSON LineString feature per part of a session's path.

    Paths are split at the antimeridian and into parts of at most ``feature_legs`` legs. Each
    feature's properties are ``session_id`` and a ``part`` number that increases along the path.
    """
    crosses_antimeridian = coalesce(
        F.abs(col("lon") - col("prev_lon")) > 180, lit(False)
    )
    legs = (
        Sequences.of(points, ["session_id"], ["row_ord"])
        .with_previous("lat", "lon")
        .with_running_sum(seq=lit(1), n_cuts=crosses_antimeridian.cast("int"))
        .rows.filter("seq > 1")
    )
    vector = unit_vector()
    prev_vector = unit_vector("prev_lat", "prev_lon")
    x, z = (
        vector[axis] * F.abs(prev_vector["y"]) + prev_vector[axis] * F.abs(vector["y"])
        for axis in "xz"
    )
    crossing_lat = degrees(atan2(z, F.abs(x)))
    crossing_lon = 180 * signum("lon")
    start = array("prev_lon", "prev_lat")
    end = array("lon", "lat")
    part = col("n_cuts") + floor((col("seq") - 2) / feature_legs)

    def make_segment(part: Column, start: Column, end: Column) -> Column:
        return struct(part.alias("part"), start.alias("start"), end.alias("end"))

    exit_point = array(-crossing_lon, crossing_lat)
    entry_point = array(crossing_lon, crossing_lat)
    split_segments = make_segment(part - 1, start, exit_point), make_segment(
        part, entry_point, end
    )
    segments = when(crosses_antimeridian, array(*split_segments)).otherwise(
        array(make_segment(part, start, end))
    )
    end_points = sort_array(collect_list(struct("seq", "end")))["end"]
    geometry = struct(
        lit("LineString").alias("type"),
        concat(array(min_by("start", "seq")), end_points).alias("coordinates"),
    )
    properties = struct("session_id", "part").alias("properties")
    feature = struct(
        lit("Feature").alias("type"), properties, geometry.alias("geometry")
    )
    segments_by_part = legs.select("session_id", "seq", inline(segments)).groupBy(
        "session_id", "part"
    )
    return segments_by_part.agg(to_json(feature).alias("line"))


def _find_redundant_boundary_points(
    simplified: DataFrame,
    original_points: DataFrame,
    level: int,
    chunk_legs: int,
    max_angle: float,
) -> DataFrame:
    """Return ``session_id`` and ``seq`` of removable points between groups of 2^level chunks."""

    @arrow_udf("double")
    def angle_to_arc(points: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            angular_distances_to_arcs(*map(_to_unit_vectors, (points, starts, ends)))
        )

    seq = col("seq")
    point = struct(*_POINT_COLUMNS)
    boundary_seq = (
        shiftleft(shiftright("chunk", level).bitwiseOR(1), level) * chunk_legs + 1
    )
    arcs = simplified.withColumn("joint", boundary_seq).groupBy("session_id", "joint")
    arcs = arcs.agg(
        F.max(when(seq < col("joint"), point)).alias("start"),
        F.min(when(seq > col("joint"), point)).alias("end"),
    )
    chunk_range = [
        floor((col(f"{endpoint}.seq") - 1) / chunk_legs)
        for endpoint in ("start", "end")
    ]
    arcs = arcs.filter(col("end").isNotNull()).withColumn(
        "chunk", explode(sequence(*chunk_range))
    )
    spanned_points = arcs.join(original_points, ["session_id", "chunk"])
    spanned_points = spanned_points.filter(
        seq.between(col("start.seq"), col("end.seq"))
    )
    deviations = spanned_points.withColumn("angle", angle_to_arc(point, "start", "end"))
    max_deviations = deviations.groupBy("session_id", "joint").agg(
        F.max("angle").alias("angle")
    )
    redundant = max_deviations.filter(col("angle") <= max_angle)
    return redundant.select("session_id", col("joint").alias("seq"))


def _to_unit_vectors(points: pa.StructArray) -> np.ndarray:
    return unit_vectors(points.field("lat").to_numpy(), points.field("lon").to_numpy())
