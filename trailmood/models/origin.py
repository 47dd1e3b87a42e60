"""Predicts the city a tweet was sent from using a sparse naive Bayes model of its words.

The model is stored as a table, so neither the cities nor the vocabulary need to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
)

from trailmood.functions.text import tokens
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.ranking import get_first_per_group
from trailmood.scratch import materialize

# A word is a feature for a city if it is significantly overrepresented there (G-test, p < 0.001)
# and the city has a minimum share of its occurrences. That share also bounds the cities per word.
_MIN_G_STATISTIC = 10.8
_MIN_SHARE_OF_USES = 0.02
_PRIOR_USES = 3.0


def predict_city(training: DataFrame, tweets: DataFrame) -> DataFrame:
    """Add ``predicted_city`` to ``tweets``, fitting on ``city`` and ``text`` from ``training``.

    Tweets with no discriminative words fall back to the most frequent training city.
    """
    city_counts = materialize(
        training.groupBy("city").agg(count("*").alias("n_city")), "city-sizes"
    )
    most_frequent = city_counts.orderBy(desc("n_city"), "city").first()
    if most_frequent is None:
        return tweets.withColumn("predicted_city", lit(None).cast("string"))

    words = tweets.select("row_ord", explode(array_distinct(tokens())).alias("word"))
    # Decimal sums are exact, so identical texts get identical scores regardless of summation order.
    log_odds = F.sum("evidence").cast("double") + log(
        col("n_city") / most_frequent.n_city
    )
    scores = (
        join_lookup(words, _compute_word_log_odds(training, city_counts), ["word"])
        .groupBy("row_ord", col("city").alias("predicted_city"), "n_city")
        .agg(log_odds.alias("odds"))
        .filter(col("odds") > 0)
    )
    best = get_first_per_group(scores, ["row_ord"], [desc("odds"), "predicted_city"])
    predictions = tweets.join(
        best.select("row_ord", "predicted_city"), "row_ord", "left"
    )
    return predictions.fillna({"predicted_city": most_frequent.city})


def _compute_word_log_odds(training: DataFrame, city_counts: DataFrame) -> DataFrame:
    """Return the smoothed log-likelihood ratio of each discriminative (word, city) pair."""
    n_tweets = city_counts.agg(F.sum("n_city")).first()[0]
    occurrences = training.select(
        "city", explode(array_distinct(tokens())).alias("word")
    )
    counts = materialize(occurrences.groupBy("word", "city").count(), "word-counts")
    counts = with_group_aggregates(counts, ["word"], n_word=F.sum("count"))
    counts = join_lookup(counts, city_counts, ["city"])

    observed = col("count")
    n_other = col("n_word") - col("count")
    prior = col("n_city") / (n_tweets + 1)
    expected = col("n_word") * prior
    g_statistic = 2 * (observed * log(observed / expected) - observed + expected)
    discriminative = counts.filter(
        (observed > greatest(expected, lit(1)))
        & (observed >= _MIN_SHARE_OF_USES * col("n_word"))
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    log_ratio = log(
        (observed / prior + _PRIOR_USES) / (n_other / (1 - prior) + _PRIOR_USES)
    )
    model = discriminative.withColumn("evidence", log_ratio.cast("decimal(8, 4)"))
    return materialize(
        model.select("word", "city", "n_city", "evidence"), "word-evidence"
    )
