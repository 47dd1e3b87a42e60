"""Readers for a data folder's Parquet tables: the typed archive and a later delivery's raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.scratch import new_scratch_path
from trailmood.sinks.files import write_lines
from trailmood.sources.layouts import CHECKIN, CITY, TWEET

TABLE_SCHEMAS = {
    "checkins": f"row_ord bigint, {CHECKIN.schema}",
    "tweets": f"row_ord bigint, {TWEET.schema}",
    "cities": f"city_ord bigint, {CITY.schema}",
    "tweet_labels": "row_ord bigint, label int",
    "positive_words": "word string",
    "negative_words": "word string",
    "checkin_lines": "row_ord bigint, line string",
    "tweet_lines": "row_ord bigint, line string",
    "city_lines": "row_ord bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def restore_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a table of raw lines back to text files, preserving content and order.

    This lets the file jobs reprocess a stored delivery. Returns the new scratch folder.
    """
    df = read_table(spark, data_dir, name)
    folder = new_scratch_path(spark, name)
    if "word" in df.columns:
        write_lines(df.withColumnRenamed("word", "line"), folder)
    else:
        n_files = (
            None
            if name == "city_lines"
            else max(2, spark.sparkContext.defaultParallelism)
        )
        write_lines(df, folder, order_by=["row_ord"], n_files=n_files)
    return folder
