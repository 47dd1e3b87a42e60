"""Computes each user's geometric median: the point minimizing mean distance to their check-ins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
)

from trailmood.functions import sphere_median
from trailmood.functions.geo import (
    AXES,
    direction,
    haversine_km,
    mean_vector,
    unit_vector,
)
from trailmood.operators.users import place_visits
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize

_FIRST_CELLS_PER_DISTANCE = 12
_MOST_CELLS_PER_DISTANCE = 100
_REFINEMENT_FACTOR = 1.2
_MIN_CELL_SIZE = 2e-7


def compute_geometric_medians(
    checkins: DataFrame, max_gathered_places: int = 50_000
) -> DataFrame:
    """Return each user's geometric median (``lat``, ``lon``) and the exact ``mean_km`` from it.

    The search converges when the gradient of the mean distance is within tolerance, and raises if
    no such point is found. Users with more than ``max_gathered_places`` places never have them
    collected in one task: estimates use grid cell averages, and Spark computes the full gradient.
    """
    visits = place_visits(checkins)
    heavy_users = (
        visits.groupBy("user_id")
        .agg(count("*").alias("n_places"), *mean_vector("n_visits"))
        .filter(col("n_places") > max_gathered_places)
    )
    estimates = materialize(heavy_users.select("user_id", *AXES), "estimates")
    medians = _compute_medians(join_lookup(visits, estimates, ["user_id"], "left_anti"))
    resolution = _FIRST_CELLS_PER_DISTANCE
    converged = col("slope") <= sphere_median.GRADIENT_TOLERANCE
    while not estimates.isEmpty():
        if resolution > _MOST_CELLS_PER_DISTANCE:
            raise ArithmeticError(
                f"no median found for user {estimates.first().user_id}"
            )
        cells = _aggregate_to_adaptive_grid(
            join_lookup(visits, estimates, ["user_id"]), resolution
        )
        refined = materialize(_compute_medians(cells), "estimates")
        gradients = materialize(
            _compute_gradients(join_lookup(visits, refined, ["user_id"])), "slopes"
        )
        medians = medians.unionByName(gradients.filter(converged).drop("slope"))
        estimates = gradients.filter(~converged).drop("slope")
        resolution = resolution * _REFINEMENT_FACTOR

    lat, lon = direction()
    anchors = medians.select(
        "user_id", lat.alias("anchor_lat"), lon.alias("anchor_lon")
    )
    total_km = F.sum(
        col("n_visits") * haversine_km("anchor_lat", "anchor_lon", "lat", "lon")
    )
    return (
        join_lookup(visits, materialize(anchors, "anchors"), ["user_id"])
        .groupBy("user_id")
        .agg(
            F.sum("n_visits").alias("n_checkins"),
            F.max("anchor_lat").alias("lat"),
            F.max("anchor_lon").alias("lon"),
            (total_km / F.sum("n_visits")).alias("mean_km"),
        )
    )


def _compute_gradients(visits: DataFrame) -> DataFrame:
    """Return the gradient norm (``slope``) of each user's mean distance at ``x``, ``y``, ``z``."""

    def norm(prefix: str) -> Column:
        return sqrt(sum(F.pow(f"{prefix}{axis}", 2.0) for axis in AXES))

    offsets = visits.withColumns(
        {f"to_{a}": coord - col(a) for a, coord in unit_vector().items()}
    )
    radial = sum(col(f"to_{axis}") * col(axis) for axis in AXES)
    tangent_cols = {
        f"along_{axis}": col(f"to_{axis}") - radial * col(axis) for axis in AXES
    }
    tangents = offsets.withColumns(tangent_cols)
    smoothing_factor = least(norm("to_") / sphere_median.SMOOTHING, lit(1.0))
    weight = col("n_visits") * smoothing_factor / greatest(norm("along_"), lit(1e-150))
    descent_cols = [
        (F.sum(weight * col(f"along_{axis}")) / F.sum("n_visits")).alias(f"pull_{axis}")
        for axis in AXES
    ]
    aggregated = tangents.groupBy("user_id", *AXES).agg(*descent_cols)
    return aggregated.select("user_id", *AXES, norm("pull_").alias("slope"))


def _aggregate_to_adaptive_grid(
    visits: DataFrame, cells_per_distance: float
) -> DataFrame:
    """Aggregate visits into cubic cells whose size grows with distance from ``x``, ``y``, ``z``."""
    position = unit_vector()
    distance = sqrt(sum(F.pow(position[axis] - col(axis), 2.0) for axis in AXES))
    cell_size = greatest(distance / cells_per_distance, lit(_MIN_CELL_SIZE))
    with_cell_size = visits.withColumn("side", F.pow(2.0, floor(log2(cell_size))))
    cell_keys = [
        floor(position[axis] / col("side")).alias(f"cell_{axis}") for axis in AXES
    ]
    lat, lon = direction()
    return (
        with_cell_size.groupBy("user_id", "side", *cell_keys)
        .agg(F.sum("n_visits").alias("total"), *mean_vector("n_visits"))
        .select(
            "user_id",
            lat.alias("lat"),
            lon.alias("lon"),
            col("total").alias("n_visits"),
        )
    )


def _compute_medians(visits: DataFrame) -> DataFrame:
    """Return each user's geometric median as a unit vector (``x``, ``y``, ``z``)."""

    @arrow_udf("struct<x: double, y: double, z: double>")
    def median(point_sets: pa.Array) -> pa.Array:
        *position, weights = (
            field.to_numpy() for field in point_sets.flatten().flatten()
        )
        sizes = point_sets.value_lengths().to_numpy()
        medians = sphere_median.spherical_medians(
            np.stack(position, axis=1), weights, sizes
        )
        return pa.StructArray.from_arrays(list(np.ascontiguousarray(medians.T)), AXES)

    point = struct(
        *[coord.alias(axis) for axis, coord in unit_vector().items()], "n_visits"
    )
    user_points = visits.groupBy("user_id").agg(
        sort_array(collect_list(point)).alias("members")
    )
    return user_points.select("user_id", median("members").alias("median")).select(
        "user_id", "median.*"
    )
