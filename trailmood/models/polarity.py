"""Learns tweet polarity from human ratings, handling negation and out-of-lexicon slang."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_replace,
    signum,
    transform,
)

from trailmood.functions.text import tokens
from trailmood.operators.lexicon import Lexicon
from trailmood.operators.sentiment import POLARITIES
from trailmood.scratch import materialize

# Words that negate the following word.
_NEGATIONS = ("not", "no", "never")

_N_FEATURES = 2**16
_PRIOR_RATINGS = 3.0


def classify_polarity(
    tweets: DataFrame, ratings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return ``row_ord`` and the ``predicted`` polarity of each tweet, using only its text.

    A multinomial logistic regression is trained on ``ratings`` (``row_ord``, ``label``). Its
    features are hashed words and the lexicon score, so the model has a fixed size.
    """
    label_counts = (
        ratings.filter(col("label").isin(*POLARITIES))
        .groupBy("row_ord", "label")
        .count()
    )
    features = _with_features(tweets.select("row_ord", "text"), lexicon)
    features = materialize(features.select("row_ord", "features"), "tweet-features")
    examples = features.join(label_counts, "row_ord").select(
        "features", (col("label") + 1.0).alias("class"), col("count").alias("weight")
    )
    examples = materialize(examples, "rated-tweets")
    class_counts = dict(examples.groupBy("class").agg(F.sum("weight")).collect())
    if len(class_counts) < 2:
        return tweets.select(
            "row_ord", lit(int(min(class_counts, default=1)) - 1).alias("predicted")
        )

    model = LogisticRegression(
        labelCol="class",
        weightCol="weight",
        family="multinomial",
        regParam=_PRIOR_RATINGS / sum(class_counts.values()),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(examples)
    predictions = model.transform(features)
    return predictions.select(
        "row_ord", (col("prediction") - 1).cast("int").alias("predicted")
    )


def _with_features(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``features`` by hashing words, negated words and the negation-adjusted lexicon score."""
    # Unlike the lexicon report, the model may split words on delimiters other than a plain space.
    normalized_text = regexp_replace(coalesce("text", lit("")), r",|\xA0|'s\b", " ")
    words = col("words")

    def is_negated(index: Column) -> Column:
        return (index > 0) & get(words, index - 1).isin(*_NEGATIONS)

    df = tweets.withColumn("words", tokens(normalized_text)).withColumns(
        {
            "plain": F.filter(words, lambda _, index: ~is_negated(index)),
            "negated": F.filter(words, lambda _, index: is_negated(index)),
        }
    )
    for name in ("plain", "negated"):
        df = lexicon.with_score(df, col(name), f"{name}_score")
    score = col("plain_score") - col("negated_score")
    terms = concat(
        "plain",
        transform("negated", lambda word: concat(lit("not "), word)),
        array_repeat(concat(lit("score "), signum(score)), F.abs(score).cast("int")),
        array(concat(lit("sign "), signum(score))),
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=_N_FEATURES)
    return hasher.transform(df.withColumn("terms", terms))
