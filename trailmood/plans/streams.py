"""Streaming jobs, each backfilled from the archive in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    lexicon_in,
    read_tweet_archive,
)
from trailmood.scratch import new_scratch_path
from trailmood.streaming import checkins, tweets
from trailmood.streaming.backfill import backfill


def stream_city_weekday_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sentiment totals per US city and weekday as tweets arrive."""
    job = tweets.WeekdaySentiment(
        spark, new_scratch_path(spark, "stream"), lexicon_in(spark, data_dir)
    )
    return backfill(job, read_tweet_archive(spark, data_dir))


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative tweets per US city over sliding 24-hour windows."""
    job = tweets.SlidingSentiment(
        spark, new_scratch_path(spark, "stream"), lexicon_in(spark, data_dir)
    )
    return backfill(job, read_tweet_archive(spark, data_dir))


def stream_tweets_near_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins near each tweet in space and time, using both streams."""
    job = tweets.NearbyCheckinCounts(spark, new_scratch_path(spark, "stream"))
    return backfill(
        job, read_tweet_archive(spark, data_dir), read_checkin_archive(spark, data_dir)
    )


def stream_city_hourly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly check-in and user counts per nearest city as check-ins arrive."""
    gazetteer = gazetteer_in(spark, data_dir)
    job = checkins.HourlyCityActivity(
        spark, new_scratch_path(spark, "stream"), gazetteer
    )
    return backfill(job, read_checkin_archive(spark, data_dir))


def stream_checkin_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the check-in stream and write it to a table."""
    job = checkins.CheckinDeduplication(spark, new_scratch_path(spark, "stream"))
    return backfill(job, read_checkin_archive(spark, data_dir))


def stream_session_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each session's size and distance as its check-ins arrive."""
    job = checkins.SessionDistances(spark, new_scratch_path(spark, "stream"))
    return backfill(job, read_checkin_archive(spark, data_dir))


def stream_long_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per session, at the first row where it reaches four check-ins and 50 km."""
    job = checkins.LongSessionAlerts(spark, new_scratch_path(spark, "stream"))
    return backfill(job, read_checkin_archive(spark, data_dir))


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's check-in stream on inactivity gaps of over six hours."""
    job = checkins.GapSessions(spark, new_scratch_path(spark, "stream"))
    return backfill(job, read_checkin_archive(spark, data_dir))
