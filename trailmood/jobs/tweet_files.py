"""Jobs that read tweet files. Each returns a DataFrame; those with an output path also write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import read_lexicon
from trailmood.operators.sentiment import city_weekday_sentiment
from trailmood.operators.tweets import author_weekdays, filter_city_tweets
from trailmood.sinks.files import require_no_input_overlap
from trailmood.sinks.reports import write_sentiment_report
from trailmood.sources.feeds import read_tweets


def report_sentiment(
    spark: SparkSession,
    tweets: str,
    positive: str,
    negative: str,
    output: str,
    *,
    legacy_weekday: bool = False,
    n_files: int | None = None,
) -> DataFrame:
    """Write the net sentiment of English tweets per US city and local weekday.

    ``legacy_weekday`` reproduces the weekday labels of older reports, which are one day late.
    """
    require_no_input_overlap(spark, output, tweets, positive, negative)
    totals = city_weekday_sentiment(
        filter_city_tweets(read_tweets(spark, tweets)),
        read_lexicon(spark, positive, negative),
        legacy_weekday=legacy_weekday,
    )
    return write_sentiment_report(totals, output, n_files)


def list_author_weekdays(
    spark: SparkSession, tweets: str, *, legacy_weekday: bool = False
) -> DataFrame:
    """Return the author and local weekday of each tweet."""
    return author_weekdays(read_tweets(spark, tweets), legacy_weekday=legacy_weekday)
