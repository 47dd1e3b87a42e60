"""Tables loaded from the archive and incrementally updated with the delivery, in scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs import stores
from trailmood.jobs.checkin_files import parse_path_columns
from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    lexicon_in,
    read_gazetteer,
    read_tweet_archive,
)
from trailmood.scratch import new_scratch_path
from trailmood.sources.archive import restore_files
from trailmood.sources.feeds import read_checkins, read_tweets

DELIVERY = "delivery-1"


def checkin_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write check-ins enriched with local time and nearest city, then read them back."""
    enriched_df = stores.store_enriched_checkins(
        read_checkin_archive(spark, data_dir),
        gazetteer_in(spark, data_dir),
        new_scratch_path(spark, "enriched"),
    )
    added_cols = ["local_time", "local_date", "city_ord", "city", "country", "city_km"]
    return enriched_df.select("row_ord", "checkin_id", *added_cols)


def checkin_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the archived check-ins and return the latest version of each."""
    store = stores.CheckinStore(spark, new_scratch_path(spark, "checkins"))
    store.load(read_checkin_archive(spark, data_dir))
    store.merge(_read_delivered_checkins(spark, data_dir), DELIVERY)
    return store.table.read()


def session_summary_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored session sizes and distances."""
    store = stores.SessionStore(spark, new_scratch_path(spark, "sessions"))
    store.load(read_checkin_archive(spark, data_dir))
    store.merge(parse_path_columns(_read_delivered_checkins(spark, data_dir)), DELIVERY)
    return store.report(DELIVERY)


def sentiment_totals_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the stored sentiment totals per city and weekday."""
    store = stores.SentimentStore(
        spark, new_scratch_path(spark, "totals"), lexicon_in(spark, data_dir)
    )
    store.load(read_tweet_archive(spark, data_dir))
    return store.merge(
        read_tweets(spark, restore_files(spark, data_dir, "tweet_lines")), DELIVERY
    )


def gazetteer_update_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updated gazetteer and return the stored check-ins whose city or country changed."""
    store = stores.CityTagStore(spark, new_scratch_path(spark, "tags"))
    store.load(read_checkin_archive(spark, data_dir), gazetteer_in(spark, data_dir))
    updated_gazetteer = read_gazetteer(
        spark, restore_files(spark, data_dir, "city_lines")
    )
    return store.retag(updated_gazetteer, DELIVERY)


def _read_delivered_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checkins(
        spark, restore_files(spark, data_dir, "checkin_lines"), numbered=True
    )
