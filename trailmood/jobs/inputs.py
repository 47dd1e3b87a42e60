"""Readers that load job and query inputs from a data directory or individual files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.lexicon import Lexicon
from trailmood.sources.archive import read_table
from trailmood.sources.feeds import read_cities, read_word_list


def read_checkin_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's check-ins table."""
    return read_table(spark, data_dir, "checkins")


def read_tweet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's tweets table."""
    return read_table(spark, data_dir, "tweets")


def gazetteer_in(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Load the gazetteer from the archive's cities table."""
    return Gazetteer(read_table(spark, data_dir, "cities"))


def lexicon_in(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the lexicon from the archive's positive and negative word tables."""
    return Lexicon(
        read_table(spark, data_dir, "positive_words"),
        read_table(spark, data_dir, "negative_words"),
    )


def read_gazetteer(spark: SparkSession, cities_path: str) -> Gazetteer:
    """Load a gazetteer from a text file. Distance ties resolve to the earlier line."""
    return Gazetteer(read_cities(spark, cities_path))


def read_lexicon(
    spark: SparkSession, positive_path: str, negative_path: str
) -> Lexicon:
    """Load a lexicon from positive and negative word-list files."""
    return Lexicon(
        read_word_list(spark, positive_path), read_word_list(spark, negative_path)
    )
