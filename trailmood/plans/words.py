"""Queries on word usage in the tweet archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import lexicon_in, read_tweet_archive
from trailmood.operators import words
from trailmood.operators.tweets import filter_city_tweets, filter_by_language


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized tokens of every tweet."""
    return words.tokenize_tweets(read_tweet_archive(spark, data_dir))


def token_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of every tweet with their lexicon polarity."""
    scored_tokens = lexicon_in(spark, data_dir).with_token_polarity(
        tweet_tokens(spark, data_dir)
    )
    return scored_tokens.select("row_ord", "token_no", "token", "polarity")


def top_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US city's five most frequent positive and negative words."""
    tweets = filter_city_tweets(read_tweet_archive(spark, data_dir))
    return words.top_sentiment_words(tweets, lexicon_in(spark, data_dir))


def distinctive_city_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US city's ten most distinctive words, ranked by TF-IDF."""
    return words.distinctive_words(
        filter_city_tweets(read_tweet_archive(spark, data_dir))
    )


def trending_city_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose daily tweet count spikes in a US city."""
    return words.trending_words(filter_city_tweets(read_tweet_archive(spark, data_dir)))


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lexicon entry usage in English tweets, flagging conflicting and unmatchable entries."""
    return words.lexicon_usage(
        filter_by_language(read_tweet_archive(spark, data_dir)),
        lexicon_in(spark, data_dir),
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn polarity weights for out-of-lexicon words from the English tweets containing them."""
    tweets = filter_by_language(read_tweet_archive(spark, data_dir))
    return words.expand_lexicon(tweets, lexicon_in(spark, data_dir))
