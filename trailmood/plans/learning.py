"""Queries that fit a model. Predictive queries hold out part of the archive for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trailmood.functions.clock import midnight
from trailmood.jobs.inputs import (
    read_checkin_archive,
    gazetteer_in,
    lexicon_in,
    read_tweet_archive,
)
from trailmood.models.automation import score_accounts, exclude_automated_accounts
from trailmood.models.effects import fit_effects
from trailmood.models.forecast import forecast_city_checkins
from trailmood.models.lapse import predict_churn
from trailmood.models.next_category import predict_next_category
from trailmood.models.origin import predict_city
from trailmood.models.polarity import classify_polarity
from trailmood.models.recommendations import recommend_places
from trailmood.models.segments import segment_users
from trailmood.models.topics import topic_sentiment
from trailmood.operators.sentiment import city_weekday_sentiment
from trailmood.operators.tweets import filter_city_tweets, filter_by_language
from trailmood.sources.archive import read_table

# Check-ins on or after this date form the holdout set.
HOLDOUT_START = date(2024, 3, 18)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the polarity of all English tweets, training on labels outside the holdout set."""
    train_labels = read_table(spark, data_dir, "tweet_labels").filter(~_is_held_out())
    tweets = filter_by_language(read_tweet_archive(spark, data_dir))
    predictions = classify_polarity(tweets, train_labels, lexicon_in(spark, data_dir))
    return predictions.select("row_ord", _is_held_out().alias("held_out"), "predicted")


def tweet_city_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the city from the text of US tweets that have no city or are in the holdout set."""
    tweets = filter_city_tweets(read_tweet_archive(spark, data_dir))
    is_train = (coalesce("city", lit("")) != "") & ~_is_held_out()
    predictions = predict_city(tweets.filter(is_train), tweets.filter(~is_train))
    return predictions.select(
        "row_ord", col("city").alias("actual_city"), "predicted_city"
    )


def next_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual category of each session step in the holdout period."""
    return predict_next_category(read_checkin_archive(spark, data_dir), HOLDOUT_START)


def place_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unvisited places per user, based on check-ins before the holdout period."""
    checkins = read_checkin_archive(spark, data_dir)
    return recommend_places(checkins.filter(col("utc_time") < midnight(HOLDOUT_START)))


def city_checkin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily check-in counts per city for the two-week holdout period."""
    gazetteer = gazetteer_in(spark, data_dir)
    return forecast_city_checkins(
        read_checkin_archive(spark, data_dir), gazetteer, HOLDOUT_START
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into five behavioural segments."""
    return segment_users(read_checkin_archive(spark, data_dir))


def tweet_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from English tweets, with their top terms and sentiment per city."""
    return topic_sentiment(
        filter_by_language(read_tweet_archive(spark, data_dir)),
        lexicon_in(spark, data_dir),
    )


def sentiment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additive effect of each US city, weekday and author on tweet polarity."""
    return fit_effects(
        filter_city_tweets(read_tweet_archive(spark, data_dir)),
        lexicon_in(spark, data_dir),
    )


def automated_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score check-in users and tweet authors for bot-like volume, timing, movement and wording."""
    return score_accounts(
        read_checkin_archive(spark, data_dir), read_tweet_archive(spark, data_dir)
    )


def human_city_weekday_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per US city and weekday, excluding tweets from automated accounts."""
    tweets = read_tweet_archive(spark, data_dir)
    scores = score_accounts(
        read_checkin_archive(spark, data_dir).filter(lit(False)), tweets
    )
    human_tweets = exclude_automated_accounts(
        filter_city_tweets(tweets), scores, "tweets"
    )
    return city_weekday_sentiment(human_tweets, lexicon_in(spark, data_dir))


def _is_held_out() -> Column:
    return col("row_ord") % 5 == 0


def user_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn probability and actual outcome for the two-week holdout period."""
    return predict_churn(read_checkin_archive(spark, data_dir), HOLDOUT_START)
