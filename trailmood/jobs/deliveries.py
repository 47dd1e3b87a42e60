"""Entry points that load and incrementally update the tables under a store directory.

Each is safe to rerun after an interruption: it updates pending tables and skips completed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    read_gazetteer,
    read_lexicon,
    read_tweet_archive,
)
from trailmood.jobs.stores import (
    CheckinStore,
    CityTagStore,
    SentimentStore,
    SessionStore,
)
from trailmood.scratch import materialize, scratch_scope
from trailmood.sources.feeds import read_checkins, read_tweets


def load_archive(
    spark: SparkSession, store: str, data_dir: str, positive: str, negative: str
) -> None:
    """Build the check-in, session, sentiment and city-tag tables from the typed archive."""
    checkins = read_checkin_archive(spark, data_dir)
    tweets = read_tweet_archive(spark, data_dir)
    gazetteer = gazetteer_in(spark, data_dir).require_entries()
    lexicon = read_lexicon(spark, positive, negative)
    CheckinStore(spark, f"{store}/checkins").load(checkins)
    SessionStore(spark, f"{store}/sessions").load(checkins)
    SentimentStore(spark, f"{store}/sentiment", lexicon).load(tweets)
    CityTagStore(spark, f"{store}/city_tags").load(checkins, gazetteer)


def merge_checkins(
    spark: SparkSession, store: str, checkins: str, delivery: str
) -> None:
    """Merge a named delivery of check-in files into the check-in and session tables."""
    with scratch_scope(spark):
        records = read_checkins(spark, checkins, numbered=True).drop("line")
        records = materialize(records, "delivery")
        CheckinStore(spark, f"{store}/checkins").merge(records, delivery)
        SessionStore(spark, f"{store}/sessions").merge(records, delivery)


def merge_tweets(
    spark: SparkSession,
    store: str,
    tweets: str,
    positive: str,
    negative: str,
    delivery: str,
) -> DataFrame:
    """Merge a named delivery of tweet files into the sentiment totals."""
    sentiment_store = SentimentStore(
        spark, f"{store}/sentiment", read_lexicon(spark, positive, negative)
    )
    return sentiment_store.merge(read_tweets(spark, tweets), delivery)


def apply_gazetteer(
    spark: SparkSession, store: str, cities: str, edition: str
) -> DataFrame:
    """Update the stored city tags to a named gazetteer edition and return the changes."""
    return CityTagStore(spark, f"{store}/city_tags").retag(
        read_gazetteer(spark, cities), edition
    )
