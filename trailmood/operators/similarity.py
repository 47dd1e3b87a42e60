"""Exact set-similarity join on users' visited places, using prefix filtering.

Each user's places are ordered from least to most popular. Two similar users must share a place in
their prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection"), so the
most popular places never generate candidates. They still count during verification. A hot place
that does appear in many prefixes is joined in blocks to spread the work across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from trailmood.operators.users import place_visits
from trailmood.primitives.joins import (
    join_in_blocks,
    join_lookup,
    with_group_aggregates,
)
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_PLACES_PER_CHUNK = 1024


def find_similar_users(
    checkins: DataFrame, min_jaccard: float = 0.25, min_places: int = 5
) -> DataFrame:
    """Find user pairs with at least ``min_places`` places each and Jaccard >= ``min_jaccard``."""
    user_places = _ordered_places(checkins, min_places)
    candidates = materialize(
        _generate_candidate_pairs(user_places, min_jaccard), "candidate-pairs"
    )
    union_size = col("small_size") + col("large_size") - col("n_shared")
    pairs = _with_overlap(candidates, user_places).select(
        least("small_user", "large_user").alias("user_a"),
        greatest("small_user", "large_user").alias("user_b"),
        "n_shared",
        (col("n_shared") / union_size).alias("jaccard"),
    )
    return pairs.filter(col("jaccard") >= min_jaccard)


def _ordered_places(checkins: DataFrame, min_places: int) -> DataFrame:
    """Return ``place``, ``user``, set ``size`` and ``left`` (suffix length including this place).

    Places with a single visitor cannot be shared and are excluded.
    """
    visits = place_visits(checkins)
    sizes = visits.groupBy("user_id").agg(F.count("*").alias("size"))
    enriched = with_group_aggregates(
        visits, ["lat", "lon"], popularity=F.count("*"), place=F.min("first_row_ord")
    )
    sizes = materialize(sizes.filter(col("size") >= min_places), "set-sizes")
    user_places = join_lookup(
        enriched.filter(col("popularity") > 1), sizes, ["user_id"]
    ).select(
        "place",
        col("user_id").alias("user"),
        "size",
        (-col("popularity")).alias("rarity"),
    )
    ordered = Sequences.of(
        materialize(user_places, "members"), ["user"], ["rarity", "place"]
    )
    return materialize(
        ordered.with_position("left").rows.drop("rarity"), "ordered-members"
    )


def _generate_candidate_pairs(user_places: DataFrame, min_jaccard: float) -> DataFrame:
    """Find pairs sharing a place whose suffix in both sets is long enough for ``min_jaccard``."""

    def meets_threshold(count: Column, threshold: Column) -> Column:
        return count >= threshold * (1 - 1e-12)

    overlap_ratio = min_jaccard / (1 + min_jaccard)
    size, suffix_length = col("size"), col("left")
    small = user_places.filter(meets_threshold(suffix_length, 2 * overlap_ratio * size))
    large = user_places.filter(meets_threshold(suffix_length, min_jaccard * size))
    min_overlap = overlap_ratio * (col("small_size") + col("large_size"))
    small = small.toDF("place", "small_user", "small_size", "small_left")
    large = large.toDF("place", "large_user", "large_size", "large_left")
    return (
        join_in_blocks(small, large, ["place"])
        .filter(meets_threshold(least("small_left", "large_left"), min_overlap))
        .filter(struct("small_size", "small_user") < struct("large_size", "large_user"))
        .select("small_user", "small_size", "large_user", "large_size")
        .distinct()
    )


def _with_overlap(pairs: DataFrame, user_places: DataFrame) -> DataFrame:
    """Add ``n_shared``. Large sets are hashed into a power-of-two number of bounded chunks."""

    def count_chunks(size_col: str) -> Column:
        return F.pow(2.0, ceil(log2(ceil(col(size_col) / _PLACES_PER_CHUNK)))).cast(
            "bigint"
        )

    chunk = pmod(xxhash64("place"), count_chunks("size")).alias("chunk")
    chunks = user_places.groupBy("user", chunk).agg(
        collect_list("place").alias("places")
    )
    chunks = materialize(chunks, "place-sets")
    chunk_pairs = pairs.withColumn(
        "large_chunk", explode(sequence(lit(0), count_chunks("large_size") - 1))
    ).withColumn("small_chunk", col("large_chunk") % count_chunks("small_size"))
    for side in ("small", "large"):
        join_keys = [f"{side}_user", f"{side}_chunk"]
        chunk_pairs = join_lookup(
            chunk_pairs, chunks.toDF(*join_keys, f"{side}_places"), join_keys
        )
    intersection_size = F.size(array_intersect("large_places", "small_places"))
    return chunk_pairs.groupBy(*pairs.columns).agg(
        F.sum(intersection_size).alias("n_shared")
    )
