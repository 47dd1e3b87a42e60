"""Tests for reading text files: ordering, line endings, headers and malformed fields."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import collect_sorted_tuples, write_files
from trailmood.settings import spark_settings
from trailmood.sinks.files import write_lines
from trailmood.sources.feeds import read_checkins, read_cities
from trailmood.sources.textfiles import read_numbered_lines


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" + "x" * (number % 17) for number in range(3000)]
    folder = write_files(
        tmp_path,
        day2="\n".join(lines[:10]),
        day9="",
        day10="\r\n".join(lines[10:2500]) + "\r\n",
    )
    (tmp_path / "day11.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2500:]).encode())
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        numbered_df = read_numbered_lines(spark, folder)
        assert numbered_df.rdd.getNumPartitions() > 20
        assert collect_sorted_tuples(numbered_df) == list(enumerate(lines, 1))


def test_line_numbering_raises_when_input_splits_change(spark, tmp_path):
    numbered_df = read_numbered_lines(
        spark, write_files(tmp_path, a="some line\n" * 1000)
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        with pytest.raises(SparkRuntimeException, match="input changed"):
            numbered_df.collect()


def test_skips_non_record_lines_and_preserves_raw_text(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        "checkin_id\tuser_id",
        '1\t007\t\t2024-01-01 00:00:00\t60\tabc\t2\t"Bar\t',
        "",
        " 2\t7",
        "-3\t7",
        "٤\t7",
    ]
    records_df = read_checkins(
        spark, write_files(tmp_path, a="\n".join(lines)), numbered=True
    )
    columns = (
        "row_ord",
        "user_id",
        "session_id",
        "lat",
        "lon",
        "category",
        "subcategory",
    )
    assert collect_sorted_tuples(records_df, *columns) == [
        (2, "007", "", None, 2.0, '"Bar', ""),
        (6, "7", None, None, None, None, None),
    ]


def test_strict_mode_validates_only_selected_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, a="1\t7\ts\t2024-01-01 00:00:00\t60\tabc\t2\tBar\tPub"
    )
    records_df = read_checkins(spark, folder, strict=True)
    assert collect_sorted_tuples(records_df, "user_id") == [("7",)]
    with pytest.raises(SparkRuntimeException, match="bad lat"):
        records_df.select("lat").collect()


def test_read_cities_keeps_every_line(spark, tmp_path):
    folder = write_files(tmp_path, a="Alpha\t1\t2\tXX\tLand\tmore\n\n9 Elms\t1,5\t2\n")
    assert collect_sorted_tuples(read_cities(spark, folder)) == [
        (1, "Alpha", 1.0, 2.0, "Land"),
        (2, "", None, None, None),
        (3, "9 Elms", None, 2.0, None),
    ]


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = list(
        enumerate(["\ufeffmark", ' "padded\\ ', "", "\ufeff", "\ttabs\t", "😀"], 1)
    )
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    write_lines(df, str(tmp_path), order_by=["line_no"], n_files=3)
    assert collect_sorted_tuples(read_numbered_lines(spark, str(tmp_path))) == lines
