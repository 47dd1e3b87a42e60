"""Shard documents into contiguous ranges of a Hilbert curve over several metadata columns.

Adjacent points on the curve are close in every dimension, so each shard covers a narrow range of
each column and a filter on any of them skips most files. Uses only Spark SQL expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    getbit,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from trailmood.functions.columns import long_array
from trailmood.llm.corpus import store, text_or_empty
from trailmood.llm.ranges import (
    KeyWeights,
    compute_partition_offsets,
    search_sorted_right,
    repartition_by_weighted_range,
)

DEFAULT_DIMENSIONS = ("source", "lang", "n_chars")
ROW_OVERHEAD_BYTES = 16

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def stored_size() -> Column:
    """Return a document's size within a shard: its UTF-8 text bytes plus a fixed row overhead."""
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    bits: int = 8,
    balance: str = "bytes",
    range_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a consecutive, zero-based ``slot`` within each shard.

    Each dimension is quantized to ``2 ** bits`` levels by global rank, which handles any orderable
    type and any skew. Nulls map to the lowest level. Rows are sorted by their cell's Hilbert index,
    then by a hash, and split into contiguous ranges. A cell may span multiple shards.

    With ``balance="bytes"``, each shard is within one document of the mean ``stored_size``; with
    ``"rows"``, row counts differ by at most one. No shard is empty unless there are fewer rows than
    shards. Every row gets a slot, including duplicates and null ids. Existing ``shard`` and
    ``slot`` columns are overwritten, and all others pass through. Null texts count as zero bytes,
    and empty input yields empty output. Texts are never split, so one that exceeds the mean shard
    size makes its shard correspondingly oversized. ``range_bytes`` only controls task size.
    """
    if balance not in ("bytes", "rows"):
        raise ValueError(f"shards are balanced by bytes or rows, not by {balance}")
    curve_index = hilbert_index(
        [_quantize_by_rank(docs, col(name), bits) for name in dimensions], bits
    )
    # Fill the bits below the Hilbert index with a hash salt so that skewed cells can be split.
    n_curve_bits = bits * len(dimensions)
    salt = shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 1)
    rows = docs.drop(*{"shard", "slot"} - set(dimensions)).select(
        struct("*").alias("row"),
        (
            shiftleft(curve_index, 63 - n_curve_bits) + shiftright(salt, n_curve_bits)
        ).alias("place"),
        stored_size().alias("size"),
    )
    # Long texts cluster on the curve, so balance partitions by bytes rather than by row count.
    partitioned = repartition_by_weighted_range(rows, "place", col("size"), range_bytes)
    ordered, n_rows = _add_row_positions(
        partitioned.sortWithinPartitions("place", "row.doc_id")
    )
    weight = col("size") if balance == "bytes" else lit(1)
    split_points = KeyWeights(ordered, col("position"), weight).cut(n_shards)
    shard_offsets = long_array(_compute_shard_offsets(split_points, n_shards, n_rows))

    sharded = ordered.withColumn(
        "shard", search_sorted_right(shard_offsets, col("position")) - 1
    )
    slot = col("position") - shard_offsets[col("shard")]
    row = col("row").withField("slot", slot).withField("shard", col("shard"))
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> DataFrame:
    """Write ``assign_shards`` output to a new ``path``, partitioned by shard, and read it back.

    Rows are already in Hilbert order, so this adds no shuffle. Large shards span multiple files.
    """
    sharded = assign_shards(docs, n_shards, **options)
    writer = sharded.sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    )
    writer.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def compute_shard_stats(
    sharded: DataFrame, dimensions: Sequence[str] = DEFAULT_DIMENSIONS
) -> DataFrame:
    """Return shard pruning stats: ``n_rows``, ``n_bytes`` and per-dimension ``min`` and ``max``."""
    ranges = [
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    ]
    return sharded.groupBy("shard").agg(
        count("*").alias("n_rows"), F.sum(stored_size()).alias("n_bytes"), *ranges
    )


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a cell whose coordinates are less than ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve": from the most significant bit down, reflect
    or swap the lower bits into their sub-cube's orientation, then interleave and Gray-decode.
    """
    n_axes = len(coords)
    if not 1 <= n_axes * bits <= 63:
        raise ValueError(
            f"{n_axes} dimensions of {bits} bits do not fit a 63-bit index"
        )

    def orient(point: Column, step: Column) -> Column:
        axis = (step % n_axes).cast("int")
        bit = call_function("div", step, lit(n_axes))
        low_mask = (
            call_function("shiftleft", lit(1).cast("bigint"), bit.cast("int")) - 1
        )
        reflect = getbit(point[axis], bit.cast("int")) == 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def get_xor_mask(index: Column) -> Column:
            swap = ~reflect & ((index == 0) | (index == axis))
            return (
                when(reflect & (index == 0), low_mask)
                .when(swap, swap_mask)
                .otherwise(0)
            )

        return transform(
            point, lambda value, index: value.bitwiseXOR(get_xor_mask(index))
        )

    def interleave(point: Column) -> Column:
        shifted_bits = [
            getbit(point[axis], lit(bit)).cast("bigint")
            * 2 ** ((bit + 1) * n_axes - 1 - axis)
            for bit in range(bits)
            for axis in range(n_axes)
        ]
        return reduce(operator.add, shifted_bits)

    def xor_shift(index: Column, shift: Column) -> Column:
        return index.bitwiseXOR(call_function("shiftright", index, shift))

    steps = [
        bit * n_axes + axis for bit in range(bits - 1, 0, -1) for axis in range(n_axes)
    ]
    gray_code = aggregate(
        long_array(steps), array(*coords).cast("array<bigint>"), orient, interleave
    )
    return aggregate(lit([1, 2, 4, 8, 16, 32]), gray_code, xor_shift)


def _quantize_by_rank(docs: DataFrame, value: Column, bits: int) -> Column:
    """Map each value to one of ``2 ** bits`` equal-frequency buckets."""
    split_points = KeyWeights(docs, value, lit(1)).cut(2**bits)
    if not split_points:
        return lit(0)
    data_type = docs.select(value).schema[0].dataType
    bounds = array(*[lit(bound).cast(data_type) for bound in split_points.values()])
    return long_array([0, *split_points])[search_sorted_right(bounds, value)]


def _add_row_positions(ordered: DataFrame) -> tuple[DataFrame, int]:
    """Materialize sorted rows, add a zero-based ``position`` and return them with their count."""
    local_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    indexed = ordered.withColumns(
        {"block": spark_partition_id(), "position": local_index}
    )
    indexed = store(indexed, "curve-order")
    *offsets, n_rows = compute_partition_offsets(indexed, "block", count("*"))
    position = long_array(offsets)[col("block")] + col("position")
    return indexed.withColumn("position", position), n_rows


def _compute_shard_offsets(
    split_points: Mapping[int, int], n_shards: int, n_rows: int
) -> list[int]:
    """Return shard start offsets. A shard left empty by a huge document gets an adjacent row."""
    n_shards = min(n_shards, n_rows)
    offsets = [0]
    for shard in range(1, n_shards):
        target_offset = max(split_points.get(shard, 0), offsets[-1] + 1)
        offsets.append(min(target_offset, n_rows - (n_shards - shard)))
    return offsets
