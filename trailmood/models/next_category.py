"""Predicts the category of a session's next check-in from the previous check-in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, hour, lit

from trailmood.functions.clock import local_time, midnight
from trailmood.functions.columns import all_not_null
from trailmood.operators.checkins import TIME_ORDER
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.ranking import get_first_per_group
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_MIN_TRANSITION_SHARE = 0.02
_PRIOR_CASES = 20.0


def predict_next_category(checkins: DataFrame, cutoff: date) -> DataFrame:
    """Train on session transitions before ``cutoff`` and predict the remaining transitions.

    Candidates are the frequent successors of the previous category, weighted by their lift for the
    previous row's user and local hour. No features come from the row being predicted.
    """
    valid_df = checkins.filter(all_not_null("session_id", "category", "utc_time"))
    transitions = (
        Sequences.of(
            valid_df.withColumn("hour", hour(local_time())), ["session_id"], TIME_ORDER
        )
        .with_previous("category", "user_id", "hour")
        .rows.filter(all_not_null("prev_category"))
        .select(
            "row_ord",
            "utc_time",
            "category",
            "prev_category",
            "prev_user_id",
            "prev_hour",
        )
    )
    transitions = materialize(transitions, "steps")
    is_training = col("utc_time") < midnight(cutoff)
    train_df = transitions.filter(is_training)
    test_df = transitions.filter(~is_training).withColumnRenamed(
        "category", "actual_category"
    )

    totals = materialize(
        train_df.groupBy("category").agg(count("*").alias("n_all")), "overall"
    )
    most_frequent = totals.orderBy(desc("n_all"), "category").first()
    fallback = lit(most_frequent.category if most_frequent else None)
    best = get_first_per_group(
        _score_next_categories(test_df, train_df, totals),
        ["row_ord"],
        [desc("score"), "category"],
    )
    return test_df.join(best.select("row_ord", "category"), "row_ord", "left").select(
        "row_ord",
        "prev_category",
        "actual_category",
        coalesce("category", fallback).alias("predicted_category"),
    )


def _score_next_categories(
    test_df: DataFrame, train_df: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return a ``score`` for each test row and candidate next ``category``."""

    def count_by(context_col: str, output_col: str) -> DataFrame:
        counts = train_df.groupBy(context_col, "category").agg(
            count("*").alias(output_col)
        )
        return materialize(counts, output_col)

    n_training = train_df.count()
    candidates = with_group_aggregates(
        count_by("prev_category", "score"), ["prev_category"], n_leaving=F.sum("score")
    ).filter(col("score") >= _MIN_TRANSITION_SHARE * col("n_leaving"))
    candidates = materialize(join_lookup(candidates, totals, ["category"]), "followers")
    scored = join_lookup(test_df, candidates, ["prev_category"])
    prior_count = _PRIOR_CASES * col("n_all") / n_training
    for context_col in ("prev_user_id", "prev_hour"):
        scored = join_lookup(
            scored, count_by(context_col, "n_seen"), [context_col, "category"], "left"
        )
        lift = 1 + coalesce("n_seen", lit(0)) / prior_count
        scored = scored.withColumn("score", col("score") * lift).drop("n_seen")
    return scored
