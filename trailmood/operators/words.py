"""Tweet tokenization, word frequencies by city and date, and lexicon usage and expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    posexplode,
    posexplode_outer,
    size,
    unix_date,
)

from trailmood.functions.clock import epoch_to_local_date
from trailmood.functions.columns import all_not_null
from trailmood.functions.text import is_valid_token, tokenize_with_empties, tokens
from trailmood.operators.lexicon import Lexicon
from trailmood.primitives.joins import with_group_aggregates
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import materialize


def tokenize_tweets(tweets: DataFrame) -> DataFrame:
    """Explode tweets into one row per non-empty ``token``.

    ``token_no`` is the token's 1-based position before empty tokens are dropped.
    """
    exploded = tweets.select(
        "row_ord", posexplode(tokenize_with_empties()).alias("token_no", "token")
    )
    return exploded.filter(col("token") != "").withColumn(
        "token_no", col("token_no") + 1
    )


def top_sentiment_words(tweets: DataFrame, lexicon: Lexicon, n: int = 5) -> DataFrame:
    """Return the top ``n`` positive and top ``n`` negative words per city by frequency."""
    city_tokens = tweets.filter(all_not_null("city")).select(
        "city", explode(tokens()).alias("token")
    )
    counts = (
        lexicon.with_token_polarity(city_tokens)
        .filter(col("polarity") != 0)
        .groupBy("city", "polarity", col("token").alias("word"))
        .agg(count("*").alias("n_uses"))
    )
    top_words = top_per_group(
        counts, ["city", "polarity"], [desc("n_uses"), "word"], n, "word_rank"
    )
    return top_words.select("city", "polarity", "word_rank", "word", "n_uses")


def distinctive_words(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` words per city by TF-IDF, treating a city's tweets as one document."""
    city_words = tweets.filter(all_not_null("city")).select(
        "city", explode(tokens()).alias("word")
    )
    counts = materialize(
        city_words.groupBy("city", "word").agg(count("*").alias("n_uses")), "uses"
    )
    n_cities = counts.select("city").distinct().count()
    scored = with_group_aggregates(counts, ["word"], n_using=count("*")).withColumn(
        "score", col("n_uses") * log(n_cities / col("n_using"))
    )
    top_words = top_per_group(
        scored, ["city"], [F.round("score", 6).desc(), "word"], n, "word_rank"
    )
    return top_words.select("city", "word_rank", "word", "n_uses", "score")


def trending_words(
    tweets: DataFrame, lookback_days: int = 7, min_tweets: int = 3
) -> DataFrame:
    """Find words whose daily tweet count in a city exceeds their total over the lookback window.

    The first ``lookback_days`` days of data have an incomplete window and only serve as a baseline.
    """
    dated_tweets = tweets.select(
        "city", epoch_to_local_date().alias("local_date"), "text"
    ).filter(all_not_null("city", "local_date"))
    epoch_day = unix_date("local_date")
    first_day = dated_tweets.agg(F.min(epoch_day)).first()[0] or 0
    daily_counts = (
        dated_tweets.withColumn("word", explode(array_distinct(tokens())))
        .groupBy("city", "local_date", "word")
        .agg(count("*").alias("n_tweets"))
    )
    # Each window partition holds one row per date, so frequent words do not cause skew.
    lookback_window = (
        Window.partitionBy("city", "word")
        .orderBy(epoch_day)
        .rangeBetween(-lookback_days, -1)
    )
    n_before = coalesce(F.sum("n_tweets").over(lookback_window), lit(0))
    return daily_counts.withColumn("n_before", n_before).filter(
        (col("n_tweets") >= min_tweets)
        & (col("n_tweets") > col("n_before"))
        & (epoch_day >= first_day + lookback_days)
    )


def lexicon_usage(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return every lexicon entry with its conflict flag, ``matchable`` flag and match counts."""
    # Appending each tweet's distinct tokens to its full token array yields both term and document
    # frequency without a shuffle by tweet.
    words = col("words")
    combined_tokens = tweets.select(tokens().alias("words")).select(
        size(words).alias("n_tokens"),
        concat(words, array_distinct(words)).alias("words"),
    )
    usage = (
        combined_tokens.select(
            "n_tokens", posexplode_outer(words).alias("index", "word")
        )
        .groupBy("word")
        .agg(
            count_if(col("index") < col("n_tokens")).alias("n_uses"),
            count_if(col("index") >= col("n_tokens")).alias("n_tweets"),
        )
    )
    entries = lexicon.entries.withColumn("matchable", is_valid_token("word"))
    return entries.join(usage, "word", "left").fillna({"n_uses": 0, "n_tweets": 0})


def expand_lexicon(
    tweets: DataFrame, lexicon: Lexicon, min_tweets: int = 5
) -> DataFrame:
    """Score out-of-lexicon words by their smoothed log odds in positive versus negative tweets."""
    # Add one empty sentinel token to every tweet, so its counts are the per-polarity totals.
    tokens_with_sentinel = array_union(tokens(), array(lit("")))
    counts = (
        lexicon.with_polarity(tweets.select("text"))
        .select("polarity", explode(tokens_with_sentinel).alias("token"))
        .groupBy("token")
        .agg(
            count_if(col("polarity") == 1).alias("n_positive"),
            count_if(col("polarity") == -1).alias("n_negative"),
        )
        .filter(col("n_positive") + col("n_negative") >= min_tweets)
    )
    counts = materialize(counts, "token-signs")
    _, total_positive, total_negative = counts.filter(col("token") == "").first() or (
        "",
        0,
        0,
    )
    odds = ((col("n_positive") + 1.0) * (total_negative + 2)) / (
        (col("n_negative") + 1.0) * (total_positive + 2)
    )
    words = lexicon.with_token_polarity(counts.filter(col("token") != ""))
    return words.filter(col("polarity") == 0).select(
        col("token").alias("word"),
        "n_positive",
        "n_negative",
        log(odds).alias("weight"),
    )
