"""Cogroup nearby rows into bounded blocks to avoid shuffling candidate pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.settings import TASK_BLOCK_ROWS

# On each axis, one probe in eight is close enough to an edge to be replicated to the adjacent tile.
_TILE_SIDE = 16
_BUCKET_ROWS = 15_000


def apply_to_nearby_blocks(
    probes: DataFrame,
    sites: DataFrame,
    axes: Sequence[Column],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    weight: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to cogrouped blocks of probes and sites, either of which may be empty.

    A probe and a site that differ by at most 1 on all ``axes`` are cogrouped exactly once, and
    other pairs at most once. Sparse tiles share a bucket. A bucket larger than ``TASK_BLOCK_ROWS``,
    with each row counted ``weight`` times, is split into blocks on each side, and every pair of
    blocks is processed independently. Identical probes stay in the same block. Both sides are read
    more than once.
    """
    block_rows = TASK_BLOCK_ROWS.of(probes.sparkSession)
    n_buckets = 1 + max(probes.count(), sites.count()) // min(_BUCKET_ROWS, block_rows)
    site_tile = reduce(xxhash64, [floor(axis / _TILE_SIDE) for axis in axes], lit(0))
    probe_tiles = reduce(_expand_to_neighbour_tiles, axes, array(lit(0)))
    probe_buckets = array_distinct(
        transform(probe_tiles, lambda tile: pmod(tile, n_buckets))
    )
    sides = {
        "_probes": probes.withColumn("_bucket", explode(probe_buckets)),
        "_sites": sites.withColumn("_bucket", pmod(site_tile, n_buckets)),
    }

    weight = lit(1) if weight is None else weight
    probe_weights, site_weights = (
        df.select("_bucket", weight.alias(side)) for side, df in sides.items()
    )
    block_counts = probe_weights.unionByName(
        site_weights, allowMissingColumns=True
    ).groupBy("_bucket")
    block_counts = block_counts.agg(
        *[ceil(F.sum(side) / block_rows).alias(f"_n{side}") for side in sides]
    )
    hot_buckets = materialize(
        block_counts.filter("_n_probes > 1 OR _n_sites > 1"), "hot-buckets"
    )
    has_hot_buckets = not hot_buckets.isEmpty()

    def group_by_block(this_side: str, other_side: str):
        # toDF assigns fresh attribute IDs, so both sides can come from the same table.
        df = sides[this_side].toDF(*sides[this_side].columns)
        if not has_hot_buckets:
            return df.groupBy("_bucket")
        n_blocks, n_other_blocks = (
            coalesce(f"_n{side}", lit(1)) for side in (this_side, other_side)
        )
        # Salting by input partition spreads identical sites, and is stable across task retries.
        salt = spark_partition_id() if this_side == "_sites" else lit(0)
        return (
            join_lookup(df, hot_buckets, ["_bucket"], "left")
            .withColumn(this_side, pmod(xxhash64(*df.columns, salt), n_blocks))
            .withColumn(other_side, explode(sequence(lit(0), n_other_blocks - 1)))
            .drop("_n_probes", "_n_sites")
            .groupBy("_bucket", *sides)
        )

    blocks = group_by_block("_probes", "_sites").cogroup(
        group_by_block("_sites", "_probes")
    )
    return blocks.applyInArrow(func, schema)


def _expand_to_neighbour_tiles(tiles: Column, axis: Column) -> Column:
    tile_indices = sequence(
        *[floor((axis + offset) / _TILE_SIDE) for offset in (-1, 1)]
    )
    expanded_tiles = transform(
        tiles, lambda tile: transform(tile_indices, lambda index: xxhash64(tile, index))
    )
    return flatten(expanded_tiles)
