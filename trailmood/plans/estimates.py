"""Approximate queries that trade a bounded error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    lexicon_in,
    read_tweet_archive,
)
from trailmood.operators import sketches
from trailmood.operators.tweets import filter_by_language
from trailmood.scratch import new_scratch_path
from trailmood.sinks.files import write_parquet


def approx_checkin_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, check-ins, sessions and places."""
    return sketches.approximate_census(read_checkin_archive(spark, data_dir))


def approx_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct users per city from persisted daily sketches."""
    gazetteer = gazetteer_in(spark, data_dir)
    summaries = sketches.daily_city_summaries(
        read_checkin_archive(spark, data_dir), gazetteer
    )
    return sketches.city_reach(
        write_parquet(summaries, new_scratch_path(spark, "daily-reach"))
    )


def approx_session_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session distance per starting country."""
    gazetteer = gazetteer_in(spark, data_dir)
    return sketches.session_distance_quantiles(
        read_checkin_archive(spark, data_dir), gazetteer
    )


def approx_frequent_unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent out-of-lexicon words in English tweets."""
    tweets = filter_by_language(read_tweet_archive(spark, data_dir))
    return sketches.frequent_unlisted_words(tweets, lexicon_in(spark, data_dir))


def approx_city_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city pairs with a high estimated user overlap."""
    return sketches.audience_overlap(
        read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir)
    )
