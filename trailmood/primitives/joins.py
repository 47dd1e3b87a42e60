"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trailmood.primitives.skew import (
    SMALL_INPUT_BYTES,
    estimate_input_bytes,
    compute_split_points,
)
from trailmood.scratch import materialize
from trailmood.settings import JOIN_BLOCK_ROWS, get_broadcast_limit, n_tasks

_WORD_BYTES = 8
_PARTITIONS_PER_TASK = 4
_BLOCK_PAIRS_PER_TASK = 64


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may be skewed, to ``lookup``, which has few rows per key.

    The lookup is scanned first to estimate its size, so it should be materialized. A small lookup
    is broadcast. Otherwise, hot keys in ``facts`` are salted and only their lookup rows are
    replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)

    split_points = compute_split_points(facts, keys, order=keys[:1])
    if split_points is None:
        return facts.join(lookup, keys, how)
    hot_keys = broadcast(split_points.select(*keys, size("_cuts").alias("_n_salts")))
    n_salts = coalesce("_n_salts", lit(1))
    # Salting by input partition also spreads identical rows, and is stable across task retries.
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted.drop("_n_salts").join(
        replicated.drop("_n_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed on the same key.

    A hot key's rows are hashed into blocks on each side, and every pair of blocks is joined
    independently, so its matches are spread over all tasks. Both sides are read twice.
    """
    keys, spark = list(keys), left.sparkSession
    block_rows = JOIN_BLOCK_ROWS.of(spark)
    max_blocks = math.isqrt(_BLOCK_PAIRS_PER_TASK * n_tasks(spark))
    tagged_keys = left.select(*keys, lit(True).alias("_is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, lit(False)))
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("_is_left").alias("_n_left"),
        count_if(~col("_is_left")).alias("_n_right"),
    )
    hot_keys = key_counts.filter(
        col("_n_left").cast("double") * col("_n_right") > block_rows**2
    )
    hot_keys = materialize(hot_keys, "hot-keys")
    if hot_keys.isEmpty():
        # Force a sort-merge join: Spark would underestimate a side expanded from a small table.
        return left.hint("merge").join(right, keys)

    def count_blocks(side: str) -> Column:
        required_blocks = coalesce(ceil(col(f"_n{side}") / block_rows), lit(1))
        return least(required_blocks, lit(max_blocks))

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_lookup(df, hot_keys, keys, "left")
            .withColumn(side, pmod(xxhash64(*df.columns), count_blocks(side)))
            .withColumn(
                other_side, explode(sequence(lit(0), count_blocks(other_side) - 1))
            )
            .drop("_n_left", "_n_right")
            .repartition(
                _PARTITIONS_PER_TASK * n_tasks(spark), *keys, "_left", "_right"
            )
        )

    pairs = assign_blocks(left, "_left", "_right").hint("merge")
    pairs = pairs.join(
        assign_blocks(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return pairs.drop("_left", "_right")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    ``df`` is read twice, so it should be materialized. Keys must not be null.
    """
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_lookup(df, materialize(totals, "totals"), keys).select(
        *df.columns, *aggregates
    )


def get_column_bounds(df: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Return each column's minimum and maximum as literals, or nulls if it has no values."""
    bounds = [
        array(F.min(name), F.max(name)).cast("array<string>") for name in df.columns
    ]
    return {
        field.name: (lit(lower).cast(field.dataType), lit(upper).cast(field.dataType))
        for field, (lower, upper) in zip(df.schema, df.agg(*bounds).first())
    }


def build_range_filter(keys: DataFrame) -> Column:
    """Build a min/max filter that keeps all matches of ``keys`` and lets Parquet skip files."""
    predicates = [
        col(name).between(*bounds) for name, bounds in get_column_bounds(keys).items()
    ]
    return reduce(operator.and_, predicates)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size, including strings and arrays, fits the broadcast limit."""
    row_bytes = sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(_WORD_BYTES),
    )
    limit = get_broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    if estimate_input_bytes(df) <= SMALL_INPUT_BYTES:
        return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit
    # A row takes at least two words, so this many rows must exceed the limit. Spark scans
    # progressively more partitions at a time and stops as soon as it has enough rows.
    row_sizes = df.select(row_bytes).limit(limit // (2 * _WORD_BYTES) + 1).toArrow()
    return bool(row_sizes.column(0).to_numpy().sum() <= limit)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            ),
            slot_bytes,
        )
    return slot_bytes
