"""Predicts the probability that a user stops checking in, trained on historical churn."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    lit,
    ln,
    log1p,
    when,
)

from trailmood.functions.columns import all_not_null
from trailmood.scratch import materialize

# Number of historical cutoff dates used for training, spaced one week apart.
_N_TRAINING_CUTOFFS = 3
_LOOKBACK_DAYS = (7, 28)


def predict_churn(checkins: DataFrame, start: date, n_days: int = 14) -> DataFrame:
    """Return ``last_seen``, ``lapsed`` and churn ``risk`` for each user seen before ``start``.

    A user has churned if they have no check-in on the ``n_days`` UTC dates from ``start``. The risk
    uses only check-ins before ``start``. A logistic regression is trained on snapshots at earlier
    cutoffs, whose labels are already known. Its features measure recency and frequency in days, so
    multiple check-ins on one day count as one.
    """
    age = date_diff(lit(start), col("utc_time").cast("date")).alias("age")
    active_days = checkins.filter(all_not_null("user_id", "utc_time")).groupBy(
        "user_id", age
    )
    active_days = active_days.agg(F.max("utc_time").alias("last_seen"))
    offsets = [0, *range(n_days, n_days + 7 * _N_TRAINING_CUTOFFS, 7)]
    snapshots = materialize(
        _build_feature_snapshots(active_days, offsets, n_days), "user-outlooks"
    )
    snapshots = snapshots.withColumn("features", array_to_vector(col("features")))

    current = snapshots.filter("shift = 0")
    training = snapshots.filter("shift > 0")
    n_examples, n_churned = training.agg(count("*"), count_if("lapsed")).first()
    if 0 < n_churned < n_examples:
        examples = training.withColumn("label", col("lapsed").cast("double"))
        model = LogisticRegression(regParam=1 / n_examples).fit(examples)
        current = model.transform(current)
        risk = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        risk = lit((n_churned + 1) / (n_examples + 2))
    return current.select(
        "user_id", "last_seen", "lapsed", F.round(risk, 6).alias("risk")
    )


def _build_feature_snapshots(
    active_days: DataFrame, offsets: list[int], n_days: int
) -> DataFrame:
    """Build each user's ``features`` and churn label as of ``shift`` days before the start date."""
    active_days = active_days.withColumn("shift", explode(lit(offsets)))
    age = col("age") - col("shift")
    past_age = when(age > 0, age)
    recency = F.min(past_age)
    frequency = count(past_age) / (F.max(past_age) - recency + n_days)
    features = array(
        ln(recency),
        ln(frequency),
        log1p(frequency * recency),
        *[log1p(F.sum(exp(-past_age / decay_days))) for decay_days in _LOOKBACK_DAYS],
    )
    snapshots = active_days.groupBy("user_id", "shift").agg(
        F.max(when(age > 0, col("last_seen"))).alias("last_seen"),
        (~F.max(age.between(1 - n_days, 0))).alias("lapsed"),
        features.alias("features"),
    )
    return snapshots.filter(all_not_null("last_seen"))
