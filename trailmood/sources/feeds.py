"""Readers that parse the raw check-in, tweet, gazetteer and word-list files into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmood.functions.fields import is_record
from trailmood.sources.layouts import CHECKIN, CITY, TWEET, RecordLayout
from trailmood.sources.textfiles import Paths, read_lines, read_numbered_lines


def parse_records(
    lines_df: DataFrame, layout: RecordLayout, *, strict: bool = False
) -> DataFrame:
    """Parse lines into typed columns, skipping headers, comments and empty lines at any position."""
    return layout.parse(lines_df.filter(is_record()), strict=strict).drop("n_fields")


def read_checkins(
    spark: SparkSession, path: Paths, *, numbered: bool = False, strict: bool = False
) -> DataFrame:
    """Read check-ins: ``line``, its nine fields and, if ``numbered``, line number ``row_ord``."""
    return parse_records(_lines(spark, path, numbered), CHECKIN, strict=strict)


def read_tweets(
    spark: SparkSession, path: Paths, *, numbered: bool = False, strict: bool = False
) -> DataFrame:
    """Read tweets: ``line``, its thirteen fields and, if ``numbered``, line number ``row_ord``."""
    return parse_records(_lines(spark, path, numbered), TWEET, strict=strict)


def read_cities(spark: SparkSession, path: Paths) -> DataFrame:
    """Parse every line of a headerless gazetteer, with the line number as ``city_ord``."""
    cities_df = CITY.parse(read_numbered_lines(spark, path))
    return cities_df.select(
        col("line_no").alias("city_ord"), "city", "lat", "lon", "country"
    )


def read_word_list(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each line of a word list verbatim into a ``word`` column."""
    return read_lines(spark, path).withColumnRenamed("line", "word")


def _lines(spark: SparkSession, path: Paths, numbered: bool) -> DataFrame:
    if numbered:
        return read_numbered_lines(spark, path).withColumnRenamed("line_no", "row_ord")
    return read_lines(spark, path)
