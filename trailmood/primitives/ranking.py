"""Top-N per group and gapless global row numbers, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from trailmood.functions.columns import ColumnOrName
from trailmood.scratch import materialize
from trailmood.settings import BROADCAST_BYTES, MIN_PIECE_ROWS


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    For ``n`` up to 1000, Spark applies the group limit before the shuffle, so skew is harmless.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given total order, using a distributed sort."""
    sorted_df = rows.orderBy(*order).withColumns(
        {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    return apply_block_offsets(
        materialize(sorted_df, output_col),
        output_col,
        ["_range"],
        lambda r: r["_range"],
    )


def apply_block_offsets(
    rows: DataFrame,
    counter: str,
    block: Sequence[str],
    block_order: Callable[[Row], Any],
) -> DataFrame:
    """Convert ``counter``, consecutive within each block, into a 1-based global row number.

    A block is the input of one task, such as a file split or a range partition, and is identified
    by the ``block`` columns, which are dropped. The driver collects one small row per block, less
    than Spark itself keeps to schedule the task. The resulting offsets are broadcast if they fit
    within ``BROADCAST_BYTES``.
    """
    rows = rows.withColumn("_block", xxhash64(*block))
    bounds_df = rows.groupBy("_block", *block).agg(
        F.min(counter).alias("low"), F.max(counter).alias("high")
    )
    block_bounds = sorted(bounds_df.collect(), key=block_order)
    start_offsets = list(
        accumulate((bounds.high - bounds.low + 1 for bounds in block_bounds), initial=1)
    )
    offset_columns = {
        "_block": [bounds["_block"] for bounds in block_bounds],
        "_low": [bounds.low for bounds in block_bounds],
        "_high": [bounds.high for bounds in block_bounds],
        "_start": start_offsets[:-1],
    }
    offsets = rows.sparkSession.createDataFrame(
        pa.table(
            {
                name: pa.array(values, pa.int64())
                for name, values in offset_columns.items()
            }
        )
    )
    row_number = when(
        col(counter).between(col("_low"), col("_high")),
        col(counter) - col("_low") + col("_start"),
    ).otherwise(
        raise_error("the input changed between being counted and being numbered")
    )
    can_broadcast = len(block_bounds) * len(offset_columns) * 8 <= BROADCAST_BYTES.of(
        rows.sparkSession
    )
    offsets = offsets.hint("broadcast" if can_broadcast else "merge")
    numbered = rows.join(offsets, "_block", "left").withColumn(counter, row_number)
    return numbered.drop(*block, *offset_columns)


def get_top_n_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows (all if 0) in a total order, materialized and numbered from 1."""
    if n < 0:
        raise ValueError(f"the number of rows must not be negative, got {n}")
    # A limit sends its result to a single task, so a larger n uses a distributed sort instead.
    if 0 < n <= MIN_PIECE_ROWS.of(rows.sparkSession):
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        return materialize(
            rows.orderBy(*order).limit(n).withColumn(output_col, row_number), output_col
        )
    numbered = with_global_row_number(rows, order, output_col)
    return numbered.filter(col(output_col) <= n) if n else numbered


def get_first_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows (all if 0) by ``row_ord``, numbered from 1 in ``seq``."""
    return get_top_n_rows(rows, ["row_ord"], n, "seq")
