"""Estimates the additive effects of city, weekday and author on tweet polarity."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from trailmood.functions.clock import epoch_weekday_name
from trailmood.functions.columns import all_not_null
from trailmood.operators.lexicon import Lexicon
from trailmood.primitives.linear import solve_positive_definite
from trailmood.scratch import materialize

FACTORS = ("city", "weekday", "author")


def fit_effects(
    tweets: DataFrame, lexicon: Lexicon, penalty: float = 5.0, tolerance: float = 0.0019
) -> DataFrame:
    """Return ``n_tweets``, total ``sentiment`` and fitted ``effect`` per ``factor`` and ``name``.

    Polarity is modeled as the global mean plus three effects, using ridge regression with L2 weight
    ``penalty``. This keeps a city's effect from being confounded by its most active authors. The
    eigenvalues of the normal equations are at least ``penalty``, so bounding the residual
    guarantees that every effect is within ``tolerance`` of the optimum.
    """

    def build_level_key(factor: str) -> Column:
        return struct(lit(factor).alias("factor"), col(factor).alias("name"))

    valid_tweets = tweets.filter(
        all_not_null("city", "screen_name", "utc_epoch_s", "tz_offset_min")
    ).select(
        "city",
        epoch_weekday_name().alias("weekday"),
        col("screen_name").alias("author"),
        "text",
    )
    cells = lexicon.with_polarity(valid_tweets).groupBy(*FACTORS)
    cells = cells.agg(
        count("*").alias("n_tweets"), F.sum("polarity").alias("sentiment")
    )
    cells = materialize(cells, "effect-cells")
    global_mean = cells.agg(F.sum("sentiment") / F.sum("n_tweets")).first()[0] or 0.0

    levels = cells.withColumn(
        "index", explode(array(*map(build_level_key, FACTORS)))
    ).groupBy("index")
    levels = levels.agg(
        *[F.sum(name).alias(name) for name in ("n_tweets", "sentiment")]
    )
    levels = materialize(levels, "levels")
    pairs = [
        struct(
            build_level_key(row_factor).alias("index"),
            build_level_key(col_factor).alias("other"),
        )
        for row_factor, col_factor in permutations(FACTORS, 2)
    ]
    off_diagonal = cells.select(inline(array(*pairs)), "n_tweets").groupBy(
        "index", "other"
    )
    off_diagonal = materialize(
        off_diagonal.agg(F.sum("n_tweets").alias("entry")), "couplings"
    )

    n_tweets = col("n_tweets")
    unknowns = levels.withColumns(
        {
            "diagonal": n_tweets + float(penalty),
            "target": col("sentiment") - global_mean * n_tweets,
        }
    )
    effects = solve_positive_definite(unknowns, off_diagonal, penalty * tolerance)
    return levels.join(effects, "index").select(
        "index.*", "n_tweets", "sentiment", col("value").alias("effect")
    )
