"""Row-level tweet filters and projections used by downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailmood.functions.clock import (
    epoch_to_local_date,
    epoch_weekday_name,
    weekday_name,
)


def filter_by_language(tweets: DataFrame, lang: str = "en") -> DataFrame:
    """Return tweets whose language code exactly matches ``lang``."""
    return tweets.filter(col("lang") == lang)


def filter_city_tweets(
    tweets: DataFrame,
    country_code: str = "US",
    place_type: str = "city",
    lang: str = "en",
) -> DataFrame:
    """Filter tweets for the city reports by exact match on country, place type and language."""
    matches_place = (col("country_code") == country_code) & (
        col("place_type") == place_type
    )
    return filter_by_language(tweets, lang).filter(matches_place)


def author_weekdays(tweets: DataFrame, *, legacy_weekday: bool = False) -> DataFrame:
    """Select the ``screen_name`` and local ``weekday`` of each tweet."""
    return tweets.select(
        "screen_name", epoch_weekday_name(legacy=legacy_weekday).alias("weekday")
    )


def with_weekday_labels(tweets: DataFrame) -> DataFrame:
    """Add ``local_date``, ``weekday`` and ``legacy_weekday`` (shifted one day later)."""
    return tweets.withColumn("local_date", epoch_to_local_date()).withColumns(
        {
            "weekday": weekday_name("local_date"),
            "legacy_weekday": weekday_name("local_date", legacy=True),
        }
    )
