"""Aggregate tweet polarity by city, time and venue.

These functions score all input tweets; filter them first with ``operators.tweets``.
Polarity is computed per tweet, so net sentiment is positive tweets minus negative tweets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    window,
)

from trailmood.functions.clock import (
    epoch_to_local_date,
    epoch_seconds,
    epoch_to_timestamp,
    epoch_weekday_name,
)
from trailmood.functions.columns import all_not_null
from trailmood.operators.checkins import located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.lexicon import Lexicon
from trailmood.operators.places import place_categories
from trailmood.primitives.joins import with_group_aggregates
from trailmood.primitives.proximity import join_nearest_sites
from trailmood.primitives.ranking import with_global_row_number
from trailmood.scratch import materialize

POLARITIES = (-1, 0, 1)


def city_weekday_sentiment(
    tweets: DataFrame, lexicon: Lexicon, *, legacy_weekday: bool = False
) -> DataFrame:
    """Compute ``n_tweets`` and net ``sentiment`` per city name and local weekday."""
    valid_tweets = tweets.filter(
        all_not_null("city", "utc_epoch_s", "tz_offset_min")
    ).select("city", epoch_weekday_name(legacy=legacy_weekday).alias("weekday"), "text")
    return (
        lexicon.with_polarity(valid_tweets).groupBy("city", "weekday").agg(*_totals())
    )


def sliding_sentiment(
    tweets: DataFrame,
    lexicon: Lexicon,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Count total, positive and negative tweets per city name and sliding UTC time window."""
    timestamped = tweets.select("city", epoch_to_timestamp().alias("utc_time"), "text")
    counts = (
        lexicon.with_polarity(timestamped.filter(all_not_null("city", "utc_time")))
        .groupBy("city", window("utc_time", length, slide))
        .agg(*_polarity_counts())
    )
    window_start = col("window.start").alias("window_start")
    return counts.select("city", window_start, "n_tweets", "n_positive", "n_negative")


def rank_cities_by_sentiment(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rank cities by mean polarity, and also report a mean that weights authors equally."""
    valid_tweets = tweets.filter(all_not_null("city", "screen_name")).select(
        "city", "screen_name", "text"
    )
    by_author = (
        lexicon.with_polarity(valid_tweets)
        .groupBy("city", "screen_name")
        .agg(*_totals())
    )
    author_mean = avg(col("sentiment") / col("n_tweets"))
    by_city = by_author.groupBy("city").agg(
        F.sum("n_tweets").alias("n_tweets"),
        count("*").alias("n_authors"),
        (F.sum("sentiment") / F.sum("n_tweets")).alias("mean_polarity"),
        when(F.abs(author_mean) < 1e-9, 0.0)
        .otherwise(author_mean)
        .alias("author_mean"),
    )
    numbered = with_global_row_number(
        by_city, [desc("mean_polarity"), "city"], "position"
    )
    ranked = with_group_aggregates(
        numbered, ["mean_polarity"], mood_rank=F.min("position")
    )
    return ranked.drop("position")


def compute_daily_z_scores(
    tweets: DataFrame, lexicon: Lexicon, history_days: int = 28
) -> DataFrame:
    """Compute each city's daily mean polarity and its z-score against preceding calendar days."""
    dated = tweets.select("city", epoch_to_local_date().alias("local_date"), "text")
    daily = (
        lexicon.with_polarity(dated.filter(all_not_null("city", "local_date")))
        .groupBy("city", "local_date")
        .agg(*_polarity_counts())
    )
    # Each window partition has one row per date, regardless of the city's tweet volume.
    city_window = Window.partitionBy("city").orderBy(unix_date("local_date"))
    lookback = city_window.rangeBetween(-history_days, -1)
    count_cols = ("n_tweets", "n_positive", "n_negative")
    daily = daily.withColumns(
        {f"past_{n}": F.sum(n).over(lookback).cast("double") for n in count_cols}
    )
    total, positive, negative = (col(f"past_{name}") for name in count_cols)
    # This form of the variance of -1, 0 and 1 values is exactly 0 when all values are equal.
    neutral = total - positive - negative
    stddev = sqrt(neutral * (positive + negative) + 4 * positive * negative) / total
    mean = (col("n_positive") - col("n_negative")) / col("n_tweets")
    baseline = (positive - negative) / total
    return daily.select(
        "city",
        "local_date",
        "n_tweets",
        mean.alias("mean_polarity"),
        baseline.alias("baseline"),
        try_divide((mean - baseline) * sqrt("n_tweets"), stddev).alias("z_score"),
    )


def compute_confusion_matrix(
    tweets: DataFrame, labels: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the nine confusion matrix cells of human ``label`` against lexicon ``polarity``."""
    label_counts = (
        labels.filter(col("label").isin(*POLARITIES))
        .groupBy("row_ord", "label")
        .count()
    )
    labelled = lexicon.with_polarity(tweets.select("row_ord", "text")).join(
        label_counts, "row_ord"
    )

    def count_ratings(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_cell(label: int, polarity: int) -> Column:
        has_label = col("label") == label
        n_ratings = count_ratings(has_label & (col("polarity") == polarity))
        return struct(
            lit(label).alias("label"),
            lit(polarity).alias("polarity"),
            n_ratings.alias("n_ratings"),
            try_divide(n_ratings, count_ratings(has_label)).alias("share"),
        )

    cells = [
        build_cell(label, polarity) for label in POLARITIES for polarity in POLARITIES
    ]
    return labelled.agg(array(*cells).alias("cells")).select(inline("cells"))


def summarize_sentiment_and_activity(
    checkins: DataFrame, tweets: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon
) -> DataFrame:
    """Aggregate check-in counts, tweet counts and sentiment by nearest city and local weekday."""
    checkin_events = located(checkins, "utc_time", "tz_offset_min").select(
        "lat", "lon", epoch_weekday_name(epoch_seconds("utc_time")).alias("weekday")
    )
    tweet_events = located(tweets, "utc_epoch_s", "tz_offset_min").select(
        "lat", "lon", epoch_weekday_name().alias("weekday"), "text"
    )
    scored = lexicon.with_polarity(tweet_events).select(
        *checkin_events.columns, "polarity"
    )
    events = checkin_events.unionByName(scored, allowMissingColumns=True)
    return (
        gazetteer.assign(events)
        .groupBy("city_ord", "weekday")
        .agg(
            count_if(col("polarity").isNull()).alias("n_checkins"),
            count("polarity").alias("n_tweets"),
            coalesce(F.sum("polarity"), lit(0)).alias("sentiment"),
        )
    )


def venue_category_sentiment(
    checkins: DataFrame, tweets: DataFrame, lexicon: Lexicon, max_km: float = 0.1
) -> DataFrame:
    """Aggregate sentiment by the category of each tweet's nearest venue within ``max_km``."""
    scored = lexicon.with_polarity(located(tweets).select("lat", "lon", "text"))
    points = scored.groupBy("lat", "lon").agg(*_totals())
    venues = place_categories(checkins).withColumnsRenamed(
        {"lat": "site_lat", "lon": "site_lon"}
    )
    matched = join_nearest_sites(
        materialize(points, "tweet-points"),
        materialize(venues, "venues"),
        ["site_lat", "site_lon"],
        max_km=max_km,
    )
    return matched.groupBy("category").agg(
        F.sum("n_tweets").alias("n_tweets"), F.sum("sentiment").alias("sentiment")
    )


def _totals() -> list[Column]:
    return [count("*").alias("n_tweets"), F.sum("polarity").alias("sentiment")]


def _polarity_counts() -> list[Column]:
    return [
        count("*").alias("n_tweets"),
        count_if(col("polarity") == 1).alias("n_positive"),
        count_if(col("polarity") == -1).alias("n_negative"),
    ]
