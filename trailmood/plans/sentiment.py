"""Per-tweet and aggregate sentiment queries on the tweet archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.functions.clock import epoch_weekday_name
from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    lexicon_in,
    read_tweet_archive,
)
from trailmood.operators import sentiment
from trailmood.operators.tweets import (
    author_weekdays,
    filter_city_tweets,
    filter_by_language,
    with_weekday_labels,
)
from trailmood.scratch import new_scratch_path
from trailmood.sinks.files import write_parquet
from trailmood.sources.archive import read_table


def city_weekday_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive minus negative English tweet counts per US city and local weekday."""
    tweets_df = filter_city_tweets(read_tweet_archive(spark, data_dir))
    return sentiment.city_weekday_sentiment(tweets_df, lexicon_in(spark, data_dir))


def filter_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write English tweets from US cities to Parquet, with all columns, for repeated analysis."""
    stored_df = write_parquet(
        filter_city_tweets(read_tweet_archive(spark, data_dir)),
        new_scratch_path(spark, "tweets"),
    )
    return stored_df.select(
        "row_ord", "utc_epoch_s", "tz_offset_min", "city", "screen_name", "text"
    )


def user_local_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and local weekday of each tweet."""
    return author_weekdays(read_tweet_archive(spark, data_dir))


def weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's correct local weekday and its legacy report label, which is one day late."""
    labelled_df = with_weekday_labels(read_tweet_archive(spark, data_dir))
    return labelled_df.select("row_ord", "local_date", "weekday", "legacy_weekday")


def tweet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tweet by summing its token polarities."""
    return tweet_polarity(spark, data_dir).select("row_ord", "score")


def tweet_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's city, weekday, score and polarity (the sign of the score)."""
    scored_df = lexicon_in(spark, data_dir).with_polarity(
        read_tweet_archive(spark, data_dir)
    )
    weekday = epoch_weekday_name().alias("weekday")
    return scored_df.select("row_ord", "city", weekday, "score", "polarity")


def city_mood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank US cities by mean polarity, and include a mean that weights all authors equally."""
    tweets_df = filter_city_tweets(read_tweet_archive(spark, data_dir))
    return sentiment.rank_cities_by_sentiment(tweets_df, lexicon_in(spark, data_dir))


def daily_sentiment_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each US city's daily sentiment z-score against the preceding four weeks."""
    tweets_df = filter_city_tweets(read_tweet_archive(spark, data_dir))
    return sentiment.compute_daily_z_scores(tweets_df, lexicon_in(spark, data_dir))


def lexicon_vs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon polarity against human ratings for English tweets."""
    return sentiment.compute_confusion_matrix(
        filter_by_language(read_tweet_archive(spark, data_dir)),
        read_table(spark, data_dir, "tweet_labels"),
        lexicon_in(spark, data_dir),
    )


def city_mood_and_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate check-in volume and tweet sentiment per city and local weekday."""
    return sentiment.summarize_sentiment_and_activity(
        read_checkin_archive(spark, data_dir),
        filter_by_language(read_tweet_archive(spark, data_dir)),
        gazetteer_in(spark, data_dir),
        lexicon_in(spark, data_dir),
    )


def venue_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of English tweets by the category of venue they were sent from."""
    return sentiment.venue_category_sentiment(
        read_checkin_archive(spark, data_dir),
        filter_by_language(read_tweet_archive(spark, data_dir)),
        lexicon_in(spark, data_dir),
    )
