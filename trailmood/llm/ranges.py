"""Range partitioning into equal-weight key ranges, computed exactly from all rows.

Unlike Spark's sample-based range partitioning, the boundaries are deterministic.
"""

from __future__ import annotations

from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    octet_length,
    spark_partition_id,
)

from trailmood.functions.columns import partition_point, long_array
from trailmood.llm.corpus import select_texts_by_id, store
from trailmood.scratch import discard

# Boundaries are embedded in the query plan, so cap their count. Past the cap, ranges get larger.
MAX_RANGES = 65_536


class KeyWeights:
    """Total weight of each non-null key, materialised and range-partitioned by key."""

    def __init__(self, df: DataFrame, key: Column, weight: Column):
        weights = df.select(key.alias("key"), weight.alias("weight"))
        weights = weights.filter(col("key").isNotNull()).groupBy("key")
        weights = store(weights.agg(F.sum("weight").alias("weight")), "key-weights")
        partitioned_df = weights.repartitionByRange("key").withColumn(
            "block", spark_partition_id()
        )
        self._placed = store(partitioned_df, "ordered-weights")
        discard(weights)
        *self._block_starts, self.total = compute_partition_offsets(
            self._placed, "block", F.sum("weight")
        )

    def cut(self, n_ranges: int) -> dict[int, Any]:
        """Return a mapping from range ID to the range's first key, in ascending order.

        Keys are assigned by their cumulative weight midpoint, so skewed keys can leave empty ranges.
        """
        if not 1 <= n_ranges <= MAX_RANGES:
            raise ValueError(f"there can be 1 to {MAX_RANGES} ranges, not {n_ranges}")
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy("block").orderBy("key")
        )
        midpoint = (
            long_array(self._block_starts)[col("block")]
            + cumulative_weight
            - col("weight") / 2
        )
        range_id = least(
            floor(midpoint * n_ranges / max(self.total, 1)), lit(n_ranges - 1)
        )
        lower_bounds = (
            self._placed.withColumn("range", range_id)
            .groupBy("range")
            .agg(F.min("key"))
        )
        return dict(sorted(map(tuple, lower_bounds.collect())))


def repartition_by_weighted_range(
    df: DataFrame, key: str, weight: Column, target_weight: int
) -> DataFrame:
    """Repartition into ascending ranges of an integer key, each of about ``target_weight``."""
    key_weights = KeyWeights(df, col(key), weight)
    boundaries = list(
        key_weights.cut(
            min(key_weights.total // target_weight + 1, MAX_RANGES)
        ).values()
    )[1:]
    return df.repartitionById(
        len(boundaries) + 1, search_sorted_right(long_array(boundaries), col(key))
    )


def sort_texts_by_id(docs: DataFrame, partition_bytes: int) -> DataFrame:
    """Sort ``select_texts_by_id`` output by ID, with about ``partition_bytes`` of text per partition."""
    partitioned_df = repartition_by_weighted_range(
        select_texts_by_id(docs), "doc_id", octet_length("text") + 1, partition_bytes
    )
    return partitioned_df.sortWithinPartitions("doc_id")


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size_agg: Column
) -> list[int]:
    """Return the cumulative sum of ``size_agg`` before each partition, followed by the total.

    ``partition_col`` holds partition IDs, so this collects only one value per task.
    """
    sizes = dict(map(tuple, df.groupBy(partition_col).agg(size_agg).collect()))
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=-1) + 1)
    )
    return list(accumulate(ordered_sizes, initial=0))


def search_sorted_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``; 0 for a null value."""
    return partition_point(sorted_array, lambda element: element <= value)
