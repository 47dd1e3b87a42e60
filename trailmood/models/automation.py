"""Heuristic bot detection for check-in users and tweet authors.

Each signal ranges from 0 (normal) to 1 (clearly automated):

* ``volume``: many times more events than the 99th percentile of accounts in the same feed;
* ``timing``: steady activity around the clock, or near-constant intervals between events;
* ``movement``: a fixed location, or frequent impossible travel;
* ``wording``: a high rate of duplicate text.

``bot_score`` is the probability that at least one signal is correct (noisy-OR), shrunk toward zero
for accounts with few events. The thresholds are heuristics; there is no labeled data to fit them to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    nullif,
    percentile_approx,
    stddev,
    when,
    xxhash64,
)

from trailmood.functions.clock import epoch_to_timestamp, whole_seconds_between
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import haversine_km, has_valid_coordinates
from trailmood.functions.text import tokens
from trailmood.operators.checkins import TIME_ORDER
from trailmood.operators.travel import is_impossible_leg
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

# The account identifier column in each feed.
ACCOUNT_COLUMNS = {"checkins": "user_id", "tweets": "screen_name"}

# Confidence that an account is automated when the signal is at its maximum.
_SIGNAL_CONFIDENCE = {"volume": 0.8, "timing": 0.9, "movement": 0.7, "wording": 0.9}
_PRIOR_EVENTS = 20
_ACCOUNT_KEYS = ["source", "account"]


def score_accounts(
    checkins: DataFrame, tweets: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return signals and a bot score for each ``source`` and ``account`` with timestamped events."""
    profiles = materialize(
        _build_account_profiles(_union_events(checkins, tweets)), "account-profiles"
    )
    profiles_with_p99 = with_group_aggregates(
        profiles, ["source"], n_busy=percentile_approx("n_events", 0.99)
    )
    # Travelers are also active at all UTC hours, but in bursts separated by long gaps.
    regularity = _scale_and_clip(col("gap_variation"), 2.0, 1.2)
    signals = {
        "volume": _scale_and_clip(col("n_events") / col("n_busy"), 4, 10),
        "timing": greatest(
            _scale_and_clip(col("quiet_share"), 0.15, 0.22) * regularity,
            _scale_and_clip(col("gap_variation"), 0.5, 0.1),
        ),
        "movement": greatest(
            _scale_and_clip(col("still_share"), 0.8, 0.98),
            _scale_and_clip(col("impossible_share"), 0.2, 0.5),
        ),
        "wording": _scale_and_clip(col("repeat_share"), 0.3, 0.8),
    }
    human_probability = math.prod(
        1 - _SIGNAL_CONFIDENCE[name] * col(name) for name in signals
    )
    evidence_weight = col("n_events") / (col("n_events") + _PRIOR_EVENTS)
    return (
        profiles_with_p99.withColumns(signals)
        .select(
            *_ACCOUNT_KEYS,
            "n_events",
            *signals,
            (evidence_weight * (1 - human_probability)).alias("bot_score"),
        )
        .withColumn("is_automated", col("bot_score") >= threshold)
    )


def exclude_automated_accounts(
    df: DataFrame, scores: DataFrame, source: str
) -> DataFrame:
    """Filter out a feed's rows that belong to accounts flagged by ``score_accounts``."""
    account_col = ACCOUNT_COLUMNS[source]
    flagged = scores.filter(col("is_automated") & (col("source") == source))
    flagged = materialize(
        flagged.select(col("account").alias(account_col)), "automated-accounts"
    )
    return join_lookup(df, flagged, [account_col], "left_anti").select(*df.columns)


def _union_events(checkins: DataFrame, tweets: DataFrame) -> DataFrame:
    """Union and materialize both feeds in a common schema; ``wording`` hashes a tweet's tokens."""
    token_hash = nullif(xxhash64(tokens()), xxhash64(array().cast("array<string>")))
    feeds = {
        "checkins": checkins.withColumn("wording", lit(None).cast("bigint")),
        "tweets": tweets.withColumns(
            {"utc_time": epoch_to_timestamp(), "wording": token_hash}
        ),
    }
    checkin_events, tweet_events = (
        df.select(
            lit(source).alias("source"),
            col(ACCOUNT_COLUMNS[source]).alias("account"),
            *TIME_ORDER,
            *[
                when(has_valid_coordinates(), col(name)).alias(name)
                for name in ("lat", "lon")
            ],
            "wording",
        )
        for source, df in feeds.items()
    )
    return materialize(
        checkin_events.union(tweet_events).filter(all_not_null("account", "utc_time")),
        "events",
    )


def _build_account_profiles(events: DataFrame) -> DataFrame:
    sequences = Sequences.of(events, _ACCOUNT_KEYS, TIME_ORDER).with_previous(
        "utc_time", "lat", "lon"
    )
    sequences = sequences.with_columns(
        seconds=whole_seconds_between("prev_utc_time", "utc_time"),
        distance_km=haversine_km("prev_lat", "prev_lon", "lat", "lon"),
        two_hours=floor(hour("utc_time") / 2),
    )
    gap = nullif(col("seconds"), lit(0))
    bucket_counts = [count_if(col("two_hours") == bucket) for bucket in range(12)]
    # People sleep, so their least active six-hour window has far less than 25% of their events.
    min_window_count = least(
        *[
            bucket_counts[i] + bucket_counts[i - 1] + bucket_counts[i - 2]
            for i in range(12)
        ]
    )
    activity_stats = sequences.rows.groupBy(*_ACCOUNT_KEYS).agg(
        count("*").alias("n_events"),
        (min_window_count / count("*")).alias("quiet_share"),
        (stddev(gap) / avg(gap)).alias("gap_variation"),
        avg((col("distance_km") == 0).cast("int")).alias("still_share"),
        avg(is_impossible_leg().cast("int")).alias("impossible_share"),
    )
    duplicate_rates = (
        events.filter(all_not_null("wording"))
        .groupBy(*_ACCOUNT_KEYS)
        .agg((1 - count_distinct("wording") / count("*")).alias("repeat_share"))
    )
    return activity_stats.join(duplicate_rates, _ACCOUNT_KEYS, "left")


def _scale_and_clip(value: Column, baseline: float, extreme: float) -> Column:
    """Scale linearly from 0 at ``baseline`` to 1 at ``extreme`` and clip. Nulls map to 0."""
    return least(
        greatest((value - baseline) / (extreme - baseline), lit(0.0)), lit(1.0)
    )
