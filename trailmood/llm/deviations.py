"""Splits clusters of similar documents, such as pages from one template, without losing a match.

The symmetric difference of two sets equals that of their deviations from any third set. A document
deviates from its cluster's template in only a few shingles: those it adds and those it lacks. For
a Jaccard threshold p / q, let

    excess = (p + q) * deviations - (q - p) * shingles.

Two documents match if and only if their excesses sum to at most 2 (p + q) times the number of
deviations they share. Deviation frequencies within the cluster bound that number: a unique
deviation is never shared, and given the rarest shared one, only it and more frequent ones can be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trailmood.llm.corpus import store
from trailmood.llm.partenum import SimilarityConfig
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import discard

# Members sampled to build the template by majority vote. Any template yields the same matches.
_TEMPLATE_SAMPLE_SIZE = 9


def divide_crowds(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a materialized table of subclusters: ``parent``, ``crowd``, ``pivot``, ``doc_id``.

    ``members`` has ``crowd`` (the cluster id) and ``doc_id``. Any two matching documents in a
    cluster either end up in the same subcluster, or one is the other's pivot. Members that cannot
    match any document are dropped.
    """
    p, q = similarity.ratio.as_integer_ratio()
    deviations = store(
        _with_template_deviations(members.select("crowd", "doc_id"), shingle_sets),
        "deviations",
    )
    excess = (p + q) * size("deviations").cast("bigint") - (q - p) * col("n_shingles")
    docs = deviations.withColumn("excess", excess)

    doc_cols = ["crowd", "doc_id", "excess"]
    join_keys = ["crowd", "deviation"]
    exploded = docs.select(*doc_cols, explode("deviations").alias("deviation"))
    counts = store(
        exploded.groupBy(*join_keys).count().filter("count > 1"), "deviation-counts"
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "deviation")), False)
    ranked = (
        join_lookup(exploded, counts, join_keys)
        .groupBy(*doc_cols)
        .agg(by_frequency_desc.alias("ranked"))
    )
    entries = ranked.select(
        *doc_cols, posexplode("ranked.deviation").alias("place", "deviation")
    )
    entries = entries.select(
        *doc_cols, "deviation", (col("place") + 1).alias("n_shareable")
    )
    # Two documents that are both close to the template match without sharing any deviation.
    entries = entries.union(docs.select(*doc_cols, lit(0), lit(0).cast("bigint")))
    entries = store(entries, "shared-deviations")

    # In a matching pair, the smaller excess is at most half the bound, so pivots must meet that.
    max_excess_sum = 2 * (p + q) * col("n_shareable")
    pivots = entries.filter(2 * col("excess") <= max_excess_sum).groupBy(*join_keys)
    pivots = store(
        pivots.agg(F.min(struct("excess", "doc_id")).alias("least")), "pivots"
    )
    assignments = join_lookup(entries, pivots, join_keys).filter(
        col("doc_id") != col("least.doc_id")
    )
    assignments = assignments.filter(
        col("excess") + col("least.excess") <= max_excess_sum
    ).select(
        col("crowd").alias("parent"),
        xxhash64(*join_keys).alias("crowd"),
        col("least.doc_id").alias("pivot"),
        "doc_id",
    )
    assignments = store(assignments, "divided-crowds")
    discard(deviations, counts, entries, pivots)
    return assignments


def _with_template_deviations(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Add each member's ``n_shingles`` and its ``deviations`` from the cluster's template."""

    def build_template(sample: pa.Table) -> pa.Table:
        all_shingles = np.frombuffer(b"".join(sample["shingles"].to_pylist()), np.int64)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        template = shingles[2 * counts > len(sample)].tobytes()
        return pa.table({"crowd": sample["crowd"][:1], "template": [template]})

    @arrow_udf("array<bigint>")
    def symmetric_difference(left: pa.Array, right: pa.Array) -> pa.Array:
        differences = []
        for pair in zip(left, right):
            a, b = (np.frombuffer(side.as_py(), np.int64) for side in pair)
            differences.append(np.setxor1d(a, b, assume_unique=True))
        return pa.array(differences, pa.list_(pa.int64()))

    sampled_members = top_per_group(
        members, ["crowd"], [xxhash64("doc_id")], _TEMPLATE_SAMPLE_SIZE, "voter"
    )
    grouped_samples = sampled_members.join(shingle_sets, "doc_id").groupBy("crowd")
    templates = store(
        grouped_samples.applyInArrow(build_template, "crowd bigint, template binary"),
        "templates",
    )
    return join_lookup(
        members.join(shingle_sets, "doc_id"), templates, ["crowd"]
    ).select(
        "crowd",
        "doc_id",
        expr("octet_length(shingles) DIV 8").alias("n_shingles"),
        symmetric_difference("shingles", "template").alias("deviations"),
    )
