"""Frequent sequential pattern mining over the venue categories in each session."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    size,
    sort_array,
    struct,
)

from trailmood.functions.columns import all_not_null
from trailmood.operators.checkins import TIME_ORDER
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize

MAX_PATTERN_LENGTH = 4


def mine_frequent_category_sequences(
    checkins: DataFrame, min_support: float = 0.02, long_session_rows: int = 500
) -> DataFrame:
    """Return frequent sequences of two to four categories, allowing gaps.

    ``min_support`` is the minimum fraction of sessions that must contain a pattern. Sessions with
    more than ``long_session_rows`` rows are first pruned to a short sequence with exactly the same
    patterns, so counts stay exact without collecting an entire long session into one array.
    """
    events = checkins.filter(all_not_null("session_id", "category", "utc_time")).select(
        "session_id", "category", struct(*TIME_ORDER).alias("at")
    )
    counts = materialize(
        events.groupBy("session_id", "category").count(), "session-categories"
    )
    n_sessions = max(1, counts.select("session_id").distinct().count())
    min_sessions = math.ceil(Fraction(str(min_support)) * n_sessions)

    category_support = counts.groupBy("category").agg(count("*").alias("support"))
    frequent_categories = category_support.filter(
        col("support") >= min_sessions
    ).select("category")
    session_sizes = counts.groupBy("session_id").agg(F.sum("count").alias("size"))
    long_sessions = session_sizes.filter(col("size") > long_session_rows).select(
        "session_id"
    )
    long_sessions = materialize(long_sessions, "long-sessions")

    events = join_lookup(
        events,
        materialize(frequent_categories, "categories"),
        ["category"],
        "left_semi",
    )
    pruned_events = join_lookup(
        events, long_sessions, ["session_id"], "left_anti"
    ).unionByName(
        _prune_session_rows(
            join_lookup(events, long_sessions, ["session_id"], "left_semi")
        )
    )
    sorted_events = sort_array(
        collect_list(struct("at", array("category").alias("items")))
    )
    sequences = (
        pruned_events.groupBy("session_id")
        .agg(sorted_events["items"].alias("sequence"))
        .drop("session_id")
    )
    return _mine_patterns(materialize(sequences, "category-sequences"), min_sessions)


def _prune_session_rows(events: DataFrame) -> DataFrame:
    """Prune each session's rows while preserving all patterns of up to four categories.

    If a, b, c, d occur in order, the pattern also matches at the first a, the first b after it, the
    last d and the last c before it. It is therefore safe to split a session at each category's first
    and last occurrence and keep only the first and last row per category in each segment.
    """
    category_bounds = events.groupBy("session_id", "category").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    split_points = category_bounds.groupBy("session_id").agg(
        collect_list("first").alias("firsts"), collect_list("last").alias("lasts")
    )
    sort_key = col("at")
    segment_keys = [
        size(F.filter("firsts", lambda first: first < sort_key)).alias("n_begun"),
        size(F.filter("lasts", lambda last: last > sort_key)).alias("n_unfinished"),
    ]
    return (
        join_lookup(events, materialize(split_points, "stretches"), ["session_id"])
        .groupBy("session_id", "category", *segment_keys)
        .agg(array_distinct(array(F.min(sort_key), F.max(sort_key))).alias("ends"))
        .select("session_id", "category", explode("ends").alias("at"))
    )


def _mine_patterns(sequences: DataFrame, min_sessions: int) -> DataFrame:
    # Subtract 0.5 so that PrefixSpan's rounding cannot change the minimum session count.
    min_support = (min_sessions - 0.5) / max(sequences.count(), min_sessions)
    prefix_span = PrefixSpan(
        minSupport=min_support, maxPatternLength=MAX_PATTERN_LENGTH
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences).select(
        flatten("sequence").alias("pattern"), col("freq").alias("n_sessions")
    )
    category_columns = [
        get("pattern", i).alias(f"category_{i + 1}") for i in range(MAX_PATTERN_LENGTH)
    ]
    return patterns.filter(size("pattern") >= 2).select(*category_columns, "n_sessions")
