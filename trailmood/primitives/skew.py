"""Detect hot keys, which have too many rows for one task, from a sample of bounded size.

Sampling only affects partitioning. Results are still computed from every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array, struct

from trailmood.scratch import discard, materialize
from trailmood.settings import MIN_PIECE_ROWS, n_tasks

MAX_CHUNKS = 16_384
_SAMPLES_PER_CHUNK = 32
_CHUNKS_PER_TASK = 16
SMALL_INPUT_BYTES = 16 * 1024 * 1024


def compute_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return one row of split points per hot key, or ``None`` if there are no hot keys.

    ``_cuts`` lists the ``order`` values of the rows that end a chunk, chosen so that chunks are
    roughly equal in size. There are at most about ``MAX_CHUNKS`` split points across all keys,
    regardless of the size of ``df``, so the result is safe to broadcast. It is computed eagerly
    and does not change once returned.
    """
    spark = df.sparkSession
    min_rows = MIN_PIECE_ROWS.of(spark)
    if estimate_input_bytes(df) <= SMALL_INPUT_BYTES and df.count() < 2 * min_rows:
        return None

    # Sample once, at a rate high enough for the minimum chunk size. The sample also gives a row
    # count estimate, and is downsampled if the chunks need to be larger.
    stride = min(_SAMPLES_PER_CHUNK, min_rows)
    initial_sample = df.select(*keys, struct(*order).alias("_at")).sample(
        stride / min_rows, seed=0
    )
    initial_sample = materialize(initial_sample, "key-sample")
    target_sample_size = stride * min(_CHUNKS_PER_TASK * n_tasks(spark), MAX_CHUNKS)
    sample = initial_sample.sample(
        target_sample_size / max(initial_sample.count(), target_sample_size), seed=1
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_at"))
    split_points = (
        sample.withColumn("_nth", row_number)
        .filter(col("_nth") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_at")).alias("_cuts"))
        .filter(size("_cuts") >= 2)
    )
    arrow_table = split_points.toArrow()
    discard(initial_sample)
    return (
        spark.createDataFrame(arrow_table, split_points.schema)
        if arrow_table.num_rows
        else None
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` from plan statistics, without a scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
