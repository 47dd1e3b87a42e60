"""Exact spatial joins, implemented as equi-joins on grid cells.

The grid divides the space of unit vectors into cubes, so it has no discontinuity at the
antimeridian and no distortion at the poles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    nth_value,
    shiftright,
    sqrt,
    when,
)

from trailmood.functions.geo import (
    ANTIPODE_KM,
    AXES,
    chord_length,
    haversine_km,
    unit_vector,
)
from trailmood.primitives.joins import join_in_blocks, join_lookup
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import materialize
from trailmood.settings import SITES_PER_CELL

CELL_COLUMNS = [f"_cell_{axis}" for axis in AXES]
FINE_CELL_COLUMNS = [f"_fine_{axis}" for axis in AXES]

# Lengths on the unit sphere: the floating-point tolerance and the minimum cell size (6 mm).
_EPSILON = 1e-12
MIN_CELL_SIZE = 1e-9
_REFINEMENT_BITS = 2
REFINEMENT_FACTOR = 1 << _REFINEMENT_BITS


def with_grid_cell(df: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Add ``CELL_COLUMNS`` identifying the grid cell that contains each position."""
    return df.withColumns(_compute_cell_columns(lat, lon, get_cell_size(radius_km)))


def with_nearby_cells(df: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Explode each row into the eight cells that may contain positions within ``radius_km``.

    Joining on ``CELL_COLUMNS`` to the output of ``with_grid_cell`` for the same radius matches
    every pair within that radius exactly once.
    """
    cell_size = get_cell_size(radius_km)
    for name, component in zip(CELL_COLUMNS, unit_vector(lat, lon).values()):
        lower_cell = floor(component / cell_size - 0.5)
        df = df.withColumn(name, explode(array(lower_cell, lower_cell + 1)))
    return df


def join_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    tiebreakers: Sequence[str],
    *,
    k: int = 1,
    max_km: float = ANTIPODE_KM + 1,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, adding ``distance_km`` and ``site_rank``.

    ``points`` has one row per ``lat`` and ``lon``. ``sites`` is a materialized table with
    ``site_lat`` and ``site_lon`` and at most ``k`` rows per position. Both may be of any size:
    where sites are dense, the search refines the grid and prunes cells that cannot contain a
    nearest neighbor, so each point is only compared with the sites in a few small cells.
    """
    cell_size = get_cell_size(max_km)
    candidates = with_nearby_cells(points, "lat", "lon", max_km)
    while cell_size > MIN_CELL_SIZE and _has_oversized_cell(sites, cell_size):
        cell_size /= REFINEMENT_FACTOR
        candidates = _refine_candidate_cells(
            candidates, sites, cell_size, k, chord_length(max_km)
        )

    pairs = join_lookup(
        candidates,
        sites.withColumns(_compute_cell_columns("site_lat", "site_lon", cell_size)),
        CELL_COLUMNS,
    )
    pairs_in_range = (
        pairs.drop(*CELL_COLUMNS)
        .withColumn("distance_km", haversine_km("lat", "lon", "site_lat", "site_lon"))
        .filter(col("distance_km") <= max_km)
    )
    return top_per_group(
        pairs_in_range, ["lat", "lon"], ["distance_km", *tiebreakers], k, "site_rank"
    )


def find_min_rank_within_radius(
    places: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Return each ``rank`` with the minimum ``site_rank`` within the radius, unless it is its own.

    ``places`` is a materialized table with ``lat``, ``lon`` and a unique ``rank``; only places with
    equal ``keys`` are matched. Each place is compared with just the minimum-rank site of each
    nearby cell. A cell is refined only if that site is outside the radius but others may be inside.
    """
    join_keys = [*keys, *CELL_COLUMNS]
    site_columns = ["site_rank", "site_lat", "site_lon"]
    sites = with_grid_cell(places, "lat", "lon", radius_km)
    sites = sites.withColumnsRenamed(
        {name: f"site_{name}" for name in ("rank", "lat", "lon")}
    )
    probes = with_nearby_cells(places, "lat", "lon", radius_km)
    has_lower_rank = col("site_rank") < col("rank")
    is_within_radius = haversine_km("lat", "lon", "site_lat", "site_lon") <= radius_km
    min_rank = F.min(when(is_within_radius, col("site_rank"))).over(
        Window.partitionBy("rank")
    )

    cell_size = get_cell_size(radius_km)
    match_dfs = []
    while cell_size > MIN_CELL_SIZE and not probes.isEmpty():
        cell_size /= REFINEMENT_FACTOR
        sites = with_fine_cell(sites, cell_size)
        min_rank_aggs = [min_by(name, "site_rank").alias(name) for name in site_columns]
        boxes = materialize(
            sites.groupBy(*join_keys, *FINE_CELL_COLUMNS).agg(
                *min_rank_aggs, *bounding_box()
            ),
            "boxes",
        )
        joined = join_lookup(probes, boxes, join_keys)
        joined = joined.filter(
            has_lower_rank & (get_box_distance_bounds()[0] <= chord_length(radius_km))
        )
        joined = materialize(
            joined.withColumn("_best", coalesce(min_rank, "rank")), "boxes-met"
        )
        match_dfs.append(joined.filter(col("site_rank") == col("_best")))
        unresolved = joined.filter(col("site_rank") < col("_best"))
        probes = descend_to_fine_cell(unresolved).select(*probes.columns)
        probe_cells = materialize(
            probes.select(*join_keys).distinct(), "searched-cells"
        )
        sites = materialize(
            join_lookup(
                descend_to_fine_cell(sites), probe_cells, join_keys, "left_semi"
            ),
            "sites",
        )
    match_dfs.append(
        join_in_blocks(probes, sites, join_keys).filter(
            has_lower_rank & is_within_radius
        )
    )
    candidates = reduce(
        DataFrame.union, [df.select("rank", "site_rank") for df in match_dfs]
    )
    return candidates.groupBy("rank").agg(F.min("site_rank").alias("site_rank"))


def get_cell_size(radius_km: float) -> float:
    """Return the initial cell edge length for a search within ``radius_km``."""
    return 2 * (chord_length(radius_km) + _EPSILON)


def with_fine_cell(sites: DataFrame, cell_size: float) -> DataFrame:
    """Add ``FINE_CELL_COLUMNS`` for ``site_lat`` and ``site_lon`` at the given cell size."""
    return sites.withColumns(
        dict(
            zip(
                FINE_CELL_COLUMNS,
                _compute_cell_columns("site_lat", "site_lon", cell_size).values(),
            )
        )
    )


def descend_to_fine_cell(df: DataFrame) -> DataFrame:
    """Move down one grid level by replacing ``CELL_COLUMNS`` with ``FINE_CELL_COLUMNS``."""
    return df.drop(*CELL_COLUMNS).withColumnsRenamed(
        dict(zip(FINE_CELL_COLUMNS, CELL_COLUMNS))
    )


def bounding_box() -> list[Column]:
    """Return aggregates for the bounding box of a group's ``site_lat`` and ``site_lon``."""
    components = unit_vector("site_lat", "site_lon").items()
    return [
        *[
            ((F.max(component) + F.min(component)) / 2).alias(f"_mid_{axis}")
            for axis, component in components
        ],
        *[
            ((F.max(component) - F.min(component)) / 2).alias(f"_half_{axis}")
            for axis, component in components
        ],
    ]


def get_box_distance_bounds() -> tuple[Column, Column]:
    """Return lower and upper bounds on the chord from ``lat`` and ``lon`` to a ``bounding_box``.

    The bounds hold for every point in the box and allow for floating-point error.
    """

    def compute_bound(sign: int) -> Column:
        deltas = [
            F.abs(component - col(f"_mid_{axis}")) + sign * col(f"_half_{axis}")
            for axis, component in unit_vector().items()
        ]
        return (
            sqrt(sum(F.pow(greatest(delta, lit(0.0)), 2.0) for delta in deltas))
            + sign * _EPSILON
        )

    return compute_bound(-1), compute_bound(1)


def _compute_cell_columns(lat: str, lon: str, cell_size: float) -> dict[str, Column]:
    return {
        name: floor(component / cell_size)
        for name, component in zip(CELL_COLUMNS, unit_vector(lat, lon).values())
    }


def _has_oversized_cell(sites: DataFrame, cell_size: float) -> bool:
    cell_counts = sites.groupBy(
        *_compute_cell_columns("site_lat", "site_lon", cell_size).values()
    ).count()
    return not cell_counts.filter(
        col("count") > SITES_PER_CELL.of(sites.sparkSession)
    ).isEmpty()


def _refine_candidate_cells(
    candidates: DataFrame, sites: DataFrame, cell_size: float, k: int, max_chord: float
) -> DataFrame:
    """Replace each point's cells with the child cells that may contain its ``k`` nearest sites."""
    parent_cell_columns = {
        name: shiftright(fine_name, _REFINEMENT_BITS)
        for name, fine_name in zip(CELL_COLUMNS, FINE_CELL_COLUMNS)
    }
    boxes = (
        with_fine_cell(sites, cell_size)
        .groupBy(*FINE_CELL_COLUMNS)
        .agg(*bounding_box())
    )
    boxes = boxes.withColumns(parent_cell_columns)
    upper_bound_window = (
        Window.partitionBy("lat", "lon")
        .orderBy("_at_most")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # At least k sites lie within the k-th smallest upper bound, so cells beyond it can be pruned.
    prune_distance = least(
        nth_value("_at_most", k).over(upper_bound_window), lit(max_chord)
    )
    refined_candidates = (
        join_lookup(candidates, materialize(boxes, "site-boxes"), CELL_COLUMNS)
        .withColumns(dict(zip(["_at_least", "_at_most"], get_box_distance_bounds())))
        .filter(col("_at_least") <= max_chord)
        .withColumn("_certain", prune_distance)
        .filter(col("_at_least") <= col("_certain"))
    )
    return materialize(
        descend_to_fine_cell(refined_candidates).select(*candidates.columns),
        "candidate-cells",
    )
