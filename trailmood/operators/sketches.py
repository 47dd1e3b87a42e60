"""Approximate aggregates from fixed-size, mergeable sketches, where exact ones need a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from trailmood.functions.clock import week_start
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import has_valid_coordinates
from trailmood.functions.text import tokens
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.lexicon import Lexicon
from trailmood.operators.sessions import MIN_CHECKINS, summarize_sessions
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import materialize

# Log2 sketch sizes, giving standard errors of 0.8% for counts and 0.006 for overlaps.
_HLL_BITS = 14
_THETA_BITS = 13

_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256

# Expected number of bottom-k hashes shared by two cities at the overlap threshold. The probability
# of sharing fewer than a fifth of this is below one in a trillion.
_EXPECTED_SHARED_HASHES = 50


def approximate_census(checkins: DataFrame) -> DataFrame:
    """Estimate distinct counts of users, check-ins, sessions and places in a single pass."""
    # Adding zero normalizes -0.0 to 0.0 so both hash to the same place.
    place_hash = when(
        has_valid_coordinates(), xxhash64(col("lat") + 0.0, col("lon") + 0.0)
    )
    hashes = {
        "users": _hash_id("user_id"),
        "checkins": _hash_id("checkin_id"),
        "sessions": _hash_id("session_id"),
        "places": place_hash,
    }
    partial = _group_for_partial_merge(checkins).agg(
        *[
            hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in hashes.items()
        ]
    )
    totals = partial.agg(
        *[hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in hashes]
    )
    return totals.unpivot([], list(hashes), "measure", "estimate")


def daily_city_summaries(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute ``n_checkins`` and a ``users`` HLL sketch (at most 16 KB) per city and UTC date."""
    return (
        gazetteer.assign(checkins.filter(all_not_null("user_id", "utc_time")))
        .groupBy("city_ord", col("utc_time").cast("date").alias("utc_date"))
        .agg(
            count("*").alias("n_checkins"),
            hll_sketch_agg(_hash_id("user_id"), _HLL_BITS).alias("users"),
        )
    )


def city_reach(summaries: DataFrame) -> DataFrame:
    """Roll up ``daily_city_summaries`` into weekly and all-time check-ins and estimated users."""
    periods = array(week_start("utc_date").cast("string"), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("city_ord", "period")
        .agg(
            F.sum("n_checkins").alias("n_checkins"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def session_distance_quantiles(
    checkins: DataFrame, gazetteer: Gazetteer, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session distance percentiles per starting country, without interpolation."""
    session_starts = (
        summarize_sessions(checkins)
        .filter(col("n_checkins") >= MIN_CHECKINS)
        .withColumnsRenamed({"first_lat": "lat", "first_lon": "lon"})
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    by_country = (
        gazetteer.describe(gazetteer.assign(session_starts), "country")
        .groupBy("country")
        .agg(
            count("country").alias("n_sessions"),
            percentile_approx("distance_km", quantiles, _QUANTILE_ACCURACY).alias(
                "distances"
            ),
        )
        .filter(col("n_sessions") > 0)
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "distances"))
    return by_country.select(
        "*", by_percentile.alias("percentile", "distance_km")
    ).select("country", "percentile", "n_sessions", "distance_km")


def frequent_unlisted_words(
    tweets: DataFrame, lexicon: Lexicon, min_share: float = 0.001
) -> DataFrame:
    """Find out-of-lexicon words that account for at least ``min_share`` of all such tokens.

    Uses a frequent-items sketch instead of exact counts. Its error is under a tenth of the
    threshold, so no qualifying word is missed and none below 0.8 of the threshold is reported.
    """
    scored_tokens = lexicon.with_token_polarity(
        tweets.select(explode(tokens()).alias("token"))
    )
    n_tracked = lit(math.ceil(30 / min_share))
    partial = _group_for_partial_merge(scored_tokens.filter(col("polarity") == 0)).agg(
        count("*").alias("n_tokens"),
        call_function("approx_top_k_accumulate", col("token"), n_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged = partial.groupBy(lit(True)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        call_function("approx_top_k_combine", col("sketch"), n_tracked).alias("sketch"),
    )
    max_results = lit(math.ceil(1 / (0.8 * min_share)))
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_results)
    words = merged.select(inline(top_k).alias("word", "approx_uses"), "n_tokens")
    return words.filter(col("approx_uses") >= 0.9 * min_share * col("n_tokens"))


def audience_overlap(
    checkins: DataFrame, gazetteer: Gazetteer, min_overlap: float = 0.1
) -> DataFrame:
    """Find city pairs whose user sets have a Jaccard similarity of about ``min_overlap`` or more.

    Only cities that share bottom-k user hashes are compared, using Theta sketches to estimate the
    overlap. Pairs down to 0.6 of ``min_overlap`` are reported so that estimation error causes no
    false negatives. The cost of comparing pairs does not grow with the number of check-ins.
    """
    geocoded = gazetteer.assign(checkins.filter(all_not_null("user_id")))
    city_users = geocoded.select(
        "city_ord", _hash_id("user_id").alias("user")
    ).distinct()
    city_users = materialize(city_users, "audiences")

    pairs = _find_candidate_city_pairs(city_users, min_overlap)
    sketches = city_users.groupBy("city_ord").agg(theta_sketch_agg("user", _THETA_BITS))
    sketches = materialize(sketches.toDF("city_ord", "users"), "audience-sketches")
    for side in ("a", "b"):
        join_key = f"city_ord_{side}"
        pairs = join_lookup(pairs, sketches.toDF(join_key, f"users_{side}"), [join_key])
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", _THETA_BITS + 2)
    )
    estimates = pairs.select(
        "city_ord_a",
        "city_ord_b",
        (intersection_size / union_size).alias("approx_overlap"),
    )
    return estimates.filter(col("approx_overlap") >= 0.6 * min_overlap)


def _find_candidate_city_pairs(city_users: DataFrame, min_overlap: float) -> DataFrame:
    """Find candidate city pairs that share a bottom-k user hash.

    True matches share several hashes, so each city's most common hashes can be skipped.
    """
    bottom_k = math.ceil(_EXPECTED_SHARED_HASHES / min_overlap)
    # Window partitions hold at most ``bottom_k`` rows for a city, and one row per city for a user.
    city_window = Window.partitionBy("city_ord")
    user_window = Window.partitionBy("user")
    min_shared = least(
        min_overlap * count("*").over(city_window), lit(_EXPECTED_SHARED_HASHES / 5)
    )
    selective_hashes = (
        top_per_group(city_users, ["city_ord"], ["user"], bottom_k, "nth")
        .withColumn("n_cities", count("*").over(user_window))
        .withColumn(
            "nth", row_number().over(city_window.orderBy(desc("n_cities"), "user"))
        )
        .withColumn("is_telling", col("nth") >= min_shared - 1e-9)
        .filter("is_telling")
    )
    selective_hashes = materialize(
        selective_hashes.select("user", "city_ord"), "low-hashes"
    )
    pairs = selective_hashes.toDF("user", "city_ord_a").join(
        selective_hashes.toDF("user", "city_ord_b"), "user"
    )
    # The pairs are few but expensive to compare, so repartition them across all cores.
    n_partitions = city_users.sparkSession.sparkContext.defaultParallelism
    distinct_pairs = (
        pairs.filter(col("city_ord_a") < col("city_ord_b")).drop("user").distinct()
    )
    return distinct_pairs.repartition(n_partitions, "city_ord_a", "city_ord_b")


def _hash_id(id_col: str) -> Column:
    """Hash non-null IDs so that sketches do not skip empty strings, which are valid IDs."""
    return when(all_not_null(id_col), xxhash64(id_col))


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group input partitions so that no single task merges every partition's sketch."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
