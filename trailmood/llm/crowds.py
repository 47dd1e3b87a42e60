"""Find connected components of similar documents, given buckets that cover every similar pair.

1. Compare the members of each candidate bucket (the ``crowd`` column) with its pivot. This connects
   any number of near-duplicates with one comparison each.
2. Split large buckets that still span many components (see ``deviations``) and repeat on the
   sub-buckets, as long as splitting halves the remaining work and that work exceeds a few block
   pairs per task.
3. Compare the rest block by block, skipping each bucket's largest component against itself. Each
   task emits a spanning forest instead of all similar pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trailmood.llm.corpus import store
from trailmood.llm.deviations import divide_crowds
from trailmood.llm.partenum import SimilarityConfig
from trailmood.primitives.graphs import label_components, label_local_components
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.scratch import discard
from trailmood.settings import n_tasks

_DOCUMENTS_PER_BLOCK = 128
_CELLS_PER_PRODUCT = 1 << 22
_MOST_UNDIVIDED_BLOCKS = 3
# A split runs each task over a dozen times, so comparing this many block pairs per task is faster.
_UNDIVIDED_MEETINGS_PER_TASK = 4


@dataclass(frozen=True)
class JaccardVerifier:
    """Exact Jaccard checks on ``sets``, a materialized table of ``doc_id`` and sorted ``shingles``.

    Components (``groups``) are tables of ``node`` and ``component`` that omit isolated documents.
    """

    sets: DataFrame
    similarity: SimilarityConfig
    block_shingles: int

    def groups(self, candidates: DataFrame) -> DataFrame:
        """Find components. Similar documents must share a ``pivot``, or one must be the other's."""
        groups = label_components(self._links_to_pivots(candidates))
        members = self._unsettled(
            candidates.withColumnRenamed("pivot", "crowd"), groups
        )
        is_large, remaining, temp_tables = (
            col("n_other") > _MOST_UNDIVIDED_BLOCKS,
            [],
            [members],
        )
        while _worth_dividing(large_buckets := members.filter(is_large)):
            split_members = divide_crowds(large_buckets, self.sets, self.similarity)
            groups = _merge_components(
                groups, self._links_to_pivots(_unconnected_pairs(split_members, groups))
            )
            sub_buckets = self._unsettled(split_members.drop("pivot"), groups)
            poorly_split = store(
                _find_poorly_split_buckets(large_buckets, sub_buckets),
                "undivided-crowds",
            )
            remaining += [
                members.filter(~is_large),
                join_lookup(large_buckets, poorly_split, ["crowd"]),
            ]
            members = join_lookup(
                sub_buckets, poorly_split.toDF("parent"), ["parent"], "left_anti"
            )
            temp_tables += [split_members, sub_buckets, poorly_split]
        if remaining:
            unresolved = [df.select("crowd", "doc_id") for df in (members, *remaining)]
            members = self._unsettled(reduce(DataFrame.union, unresolved), groups)
        groups = _merge_components(groups, self._links_in_blocks(members))
        discard(members, *temp_tables)
        return groups

    def link_counts(self, groups: DataFrame, copies: DataFrame) -> DataFrame:
        """Return partial ``n_links`` counts per ``node``, weighting neighbors by ``n_copies``."""
        similarity = self.similarity

        def count_edges(table: pa.Table) -> pa.Table:
            blocks = table["block"].to_numpy()
            side_ids = (
                np.arange(len(table)) if table["low"][0] == table["high"][0] else blocks
            )
            adjacency = _similarity_mask(table, similarity) & (
                side_ids[:, None] != side_ids
            )
            return pa.table(
                {
                    "node": table["node"],
                    "n_links": adjacency @ table["n_copies"].to_numpy(),
                }
            )

        members = groups.join(self.sets.toDF("node", "shingles"), "node").join(
            copies, "node"
        )
        n_blocks = ceil(F.sum(self._load()))
        block_pairs = (
            with_group_aggregates(
                store(members, "group-members"), ["component"], n_blocks=n_blocks
            )
            .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
            .withColumn("met", explode(sequence(lit(0), col("n_blocks") - 1)))
            .withColumns(
                {"low": least("block", "met"), "high": greatest("block", "met")}
            )
            .groupBy("component", "low", "high")
        )
        return block_pairs.applyInArrow(count_edges, "node bigint, n_links bigint")

    def _links_to_pivots(self, candidates: DataFrame) -> DataFrame:
        """Return materialized edges (``a``, ``b``) from each pivot to its similar candidates."""
        similarity = self.similarity

        @arrow_udf("boolean")
        def is_similar(doc_shingles: pa.Array, pivot_shingles: pa.Array) -> pa.Array:
            results = []
            for pair in zip(doc_shingles, pivot_shingles):
                a, b = (
                    np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
                )
                n_common = np.count_nonzero(
                    a.take(np.searchsorted(a, b), mode="clip") == b
                )
                results.append(bool(similarity.holds(n_common, len(a), len(b))))
            return pa.array(results, pa.bool_())

        # This join order shuffles each shingle set once, however many small pivots it is paired with.
        pivots = candidates.select(col("pivot").alias("doc_id")).distinct()
        pivots = store(
            self.sets.join(pivots, "doc_id").toDF("pivot", "theirs"), "pivot-sets"
        )
        pairs = join_lookup(candidates.join(self.sets, "doc_id"), pivots, ["pivot"])
        edges = (
            pairs.filter(is_similar("shingles", "theirs"))
            .select("pivot", "doc_id")
            .toDF("a", "b")
        )
        edges = store(edges, "pivot-links")
        discard(pivots)
        return edges

    def _unsettled(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Assign members of multi-component buckets to blocks and materialize the result.

        The largest component's blocks come last and are paired only with the ``n_other`` blocks.
        """
        members = members.join(
            self.sets.select("doc_id", self._load().alias("load")), "doc_id"
        )
        members = store(_with_component(members, "doc_id", "group", groups), "members")
        loads = members.groupBy("crowd", "group").agg(F.sum("load").alias("load"))
        block_plans = loads.groupBy("crowd").agg(
            count("*").alias("n_groups"),
            F.max(struct("load", "group"))["group"].alias("main"),
            ceil(F.sum("load") - F.max("load")).alias("n_other"),
            ceil(F.max("load")).alias("n_main"),
        )
        block_plans = store(block_plans.filter("n_groups > 1"), "block-plans")

        in_largest = col("group") == col("main")
        n_other = col("n_other")
        doc_hash = xxhash64("doc_id")
        block = when(in_largest, n_other + pmod(doc_hash, "n_main")).otherwise(
            pmod(doc_hash, n_other)
        )
        n_paired = when(in_largest, n_other).otherwise(n_other + col("n_main"))
        assigned = join_lookup(members, block_plans, ["crowd"]).withColumns(
            {"block": block, "n_met": n_paired}
        )
        assigned = store(assigned, "unsettled-members")
        discard(members, block_plans)
        return assigned

    def _links_in_blocks(self, members: DataFrame) -> DataFrame:
        """Return materialized edges (``a``, ``b``) between components with similar bucket members."""
        similarity = self.similarity
        paired_block = explode(sequence(lit(0), col("n_met") - 1))
        block_rows = members.join(self.sets, "doc_id")
        block_rows = block_rows.select(
            "crowd", "group", "shingles", "block", paired_block.alias("met")
        )
        # Each block pair also compares rows within its two blocks, so self-pairs are unnecessary.
        pair_key = {"low": least("block", "met"), "high": greatest("block", "met")}
        block_pairs = (
            block_rows.filter("block != met")
            .withColumns(pair_key)
            .groupBy("crowd", "low", "high")
        )
        edges = block_pairs.applyInArrow(
            lambda table: _build_spanning_forest(table, similarity),
            "a bigint, b bigint",
        )
        return store(edges, "block-links")

    def _load(self) -> Column:
        """Return the fraction of a block's capacity used by a row's ``shingles``."""
        size_fraction = octet_length("shingles") / 8 / self.block_shingles
        return least(greatest(size_fraction, lit(1 / _DOCUMENTS_PER_BLOCK)), lit(1.0))


def _with_component(
    df: DataFrame, node_col: str, output_col: str, groups: DataFrame
) -> DataFrame:
    joined = join_lookup(df, groups.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _unconnected_pairs(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct (``pivot``, ``doc_id``) pairs that are not yet in the same component."""
    pairs = candidates.select("pivot", "doc_id").distinct()
    pairs = _with_component(
        _with_component(pairs, "pivot", "ours", groups), "doc_id", "theirs", groups
    )
    return pairs.filter("ours != theirs").select("pivot", "doc_id")


def _merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, then discard the edge table."""
    merged = (
        groups
        if edges.isEmpty()
        else label_components(groups.toDF("a", "b").union(edges))
    )
    discard(edges)
    return merged


def _worth_dividing(members: DataFrame) -> bool:
    """Return whether the estimated number of block pairs per task exceeds the split threshold."""
    n_shuffled_blocks = members.agg(F.sum(col("load") * col("n_met"))).first()[0] or 0
    return n_shuffled_blocks / 2 > _UNDIVIDED_MEETINGS_PER_TASK * n_tasks(
        members.sparkSession
    )


def _find_poorly_split_buckets(members: DataFrame, sub_buckets: DataFrame) -> DataFrame:
    """Return each bucket (``crowd``) for which splitting fails to halve the shuffle volume."""
    shuffle_cost = col("load") * col("n_met")
    gains = members.select("crowd", shuffle_cost).union(
        sub_buckets.select("parent", -2 * shuffle_cost)
    )
    gains = (
        gains.toDF("crowd", "gain").groupBy("crowd").agg(F.sum("gain").alias("gain"))
    )
    return gains.filter("gain < 0").select("crowd")


def _build_spanning_forest(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges that connect the components of all similar rows."""
    a, b = np.nonzero(np.triu(_similarity_mask(table, similarity), 1))
    groups, group_indices = np.unique(table["group"].to_numpy(), return_inverse=True)
    roots = groups[
        label_local_components(len(groups), group_indices[a], group_indices[b])
    ]
    return pa.table({"a": roots, "b": groups}).filter(roots != groups)


def _similarity_mask(table: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a pairwise similarity mask, computing intersection sizes as a binary matrix product."""
    sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in table["shingles"]
    ]
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    n_common = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = col_indices.max(initial=0) + 1
    chunk_width = min(n_columns, max(1, _CELLS_PER_PRODUCT // len(sets)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        n_common += (incidence @ incidence.T).astype(np.int64)
    return similarity.holds(n_common, sizes[:, None], sizes)
