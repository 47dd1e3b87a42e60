"""Test that skew-safe primitives match native Spark results and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lag,
    lit,
    nullif,
    repeat,
    size,
    spark_partition_id,
    struct,
    when,
)

from tests.helpers import collect_sorted_tuples
from trailmood.primitives.joins import fits_broadcast, join_lookup
from trailmood.primitives.ranking import get_first_rows, with_global_row_number
from trailmood.primitives.sequences import Sequences
from trailmood.primitives.skew import compute_split_points
from trailmood.settings import BROADCAST_BYTES, MIN_PIECE_ROWS, spark_settings

N_ROWS = 30_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a DataFrame with half its rows on one key, tied or null times, and sparse positions."""
    row_id = col("id")
    return spark.range(N_ROWS, numPartitions=16).select(
        when(row_id % 2 == 0, "hot")
        .otherwise((row_id % 999).cast("string"))
        .alias("key"),
        nullif(row_id % 3, lit(0)).alias("time"),
        (row_id * 7919 % N_ROWS * 2**40).alias("position"),
        (row_id * 31 % 1009).alias("value"),
    )


def max_partition_fraction(df, column):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / N_ROWS


def test_sequences_match_native_window_functions(rows, either_scale):
    window = Window.partitionBy("key").orderBy("time", "position")
    expected_df = rows.withColumns(
        {
            "prev_value": lag("value").over(window),
            "nth": F.row_number().over(window),
            "total": F.sum("value").over(window),
            "peak": F.max("value").over(window),
        }
    )
    actual = (
        Sequences.of(rows, ["key"], ["time", "position"])
        .with_previous("value")
        .with_position("nth")
        .with_running_sum(total=col("value"))
        .with_running_max(peak=col("value"))
    )
    assert collect_sorted_tuples(
        actual.rows, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_hot_key_sequence_is_split_across_partitions(spark, rows, large_scale):
    with spark_settings(spark, NO_COALESCE_CONF):
        lagged_df = (
            Sequences.of(rows, ["key"], ["position"]).with_previous("value").rows
        )
        assert max_partition_fraction(lagged_df, "prev_value") < 0.25


def test_query_plan_stays_small_with_thousands_of_split_points(spark, rows):
    with spark_settings(
        spark, {MIN_PIECE_ROWS.key: 2, "spark.sql.shuffle.partitions": 2000}
    ):
        max_splits_df = compute_split_points(rows, ["key"], ["position"]).select(
            F.max(size("_cuts"))
        )
        assert max_splits_df.first()[0] > 4000
        sequences = Sequences.of(rows, ["key"], ["position"]).with_previous("value")
    hot_key_df = sequences.with_position("nth").rows.filter(col("key") == "hot")
    assert len(hot_key_df._jdf.queryExecution().optimizedPlan().toString()) < 50_000
    assert [
        row_number
        for _, row_number in collect_sorted_tuples(hot_key_df, "position", "nth")
    ] == list(range(1, N_ROWS // 2 + 1))


def test_only_hot_keys_are_split(spark, rows):
    assert compute_split_points(rows, ["key"], ["position"]) is None
    with spark_settings(spark, {MIN_PIECE_ROWS.key: 1000}):
        assert collect_sorted_tuples(
            compute_split_points(rows, ["key"], ["position"]), "key"
        ) == [("hot",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, rows, either_scale, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("5", 3), (None, 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, n int")
    facts_df = rows.withColumn("key", nullif("key", lit("7")))
    expected_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted_tuples(
        join_lookup(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(expected_df)


def test_non_broadcast_lookup_join_spreads_duplicates_across_partitions(
    spark, rows, large_scale
):
    keys_df = rows.select("key")
    with spark_settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(keys_df, keys_df.groupBy("key").count(), ["key"])
        assert max_partition_fraction(joined_df, "count") < 0.3


def test_broadcast_size_check_counts_nested_string_bytes(spark):
    nested_df = spark.range(3).select(
        array(struct(repeat(lit("é"), 500))).alias("values")
    )
    with spark_settings(spark, {BROADCAST_BYTES.key: 3000}):
        assert not fits_broadcast(nested_df)
        assert fits_broadcast(nested_df.limit(2))
        assert not fits_broadcast(spark.range(10**12))


def test_global_row_numbers_are_contiguous_across_partitions(spark, rows):
    with spark_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_global_row_number(rows, [desc("position")], "nth")
    assert [
        row_number
        for _, row_number in collect_sorted_tuples(numbered_df, "position", "nth")
    ] == list(range(N_ROWS, 0, -1))


def test_get_first_rows_handles_positive_zero_and_negative_limits(rows):
    df = rows.select(col("position").alias("row_ord"))
    assert collect_sorted_tuples(get_first_rows(df, 2)) == [(0, 1), (2**40, 2)]
    assert get_first_rows(df, 0).count() == N_ROWS
    with pytest.raises(ValueError, match="negative"):
        get_first_rows(df, -1)
