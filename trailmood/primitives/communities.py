"""Modularity-based community detection on an edge table, using a block-parallel Louvain method.

Nodes are hashed into blocks with a bounded number of links. Each task moves its own nodes one at a
time while holding all others fixed. Moves from different blocks can conflict, so modularity is
recomputed, and if the gain is too small only the top half of the blocks by gain is applied. A
single block always achieves its expected gain, so modularity increases in every round.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when, xxhash64

from trailmood.primitives.joins import join_lookup
from trailmood.scratch import discard, materialize

_MOVES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "node": pa.int64(),
        "target": pa.int64(),
        "gain": pa.float64(),
    }
)


class CommunityPartition:
    """An assignment of graph nodes to communities.

    ``links`` has ``node``, ``other`` and an integer ``weight``, with every edge in both
    directions. ``labels`` maps each ``node`` to its ``community``. Both should be materialized.
    """

    def __init__(self, links: DataFrame, labels: DataFrame, block_links: int = 100_000):
        self.labels = labels
        self._links = links
        self._block_links = block_links
        source_labelled = join_lookup(links, labels, ["node"])
        labelled_links = join_lookup(
            source_labelled, labels.toDF("other", "other_community"), ["other"]
        )
        self._labelled = materialize(labelled_links, "labelled-links")
        internal_weight = when(
            col("community") == col("other_community"), col("weight")
        ).otherwise(0)
        community_totals = self._labelled.groupBy("community").agg(
            F.sum("weight").alias("strength"),
            F.sum(internal_weight).alias("inner"),
            count("*").alias("n"),
        )
        self._sums = materialize(community_totals, "communities")

    @property
    def modularity(self) -> float:
        """The fraction of edge weight within communities, minus the fraction expected at random."""
        total_weight, internal_weight, sum_squares, _ = self._totals
        return (
            internal_weight / total_weight - sum_squares / total_weight**2
            if total_weight
            else 0.0
        )

    def settled(self) -> CommunityPartition:
        """Optimize modularity until no single node move or merge of two communities improves it."""
        partition, rounds = self, itertools.count()
        while True:
            while improved := partition._moved(rounds):
                partition = improved
            merged = partition._coarse()._moved(rounds)
            if merged is None:
                return partition
            label_mapping = merged.labels.toDF("community", "new")
            relabelled = join_lookup(partition.labels, label_mapping, ["community"])
            partition = partition._relabelled(relabelled.select("node", "new"))

    @cached_property
    def _totals(self) -> tuple[int | None, int, float, int]:
        aggregates = (
            F.sum("strength"),
            F.sum("inner"),
            F.sum(F.pow("strength", 2.0)),
            F.sum("n"),
        )
        return tuple(self._sums.agg(*aggregates).first())

    def _relabelled(self, labels: DataFrame) -> CommunityPartition:
        labels = materialize(labels.toDF("node", "community"), "labels")
        return CommunityPartition(self._links, labels, self._block_links)

    def _coarse(self) -> CommunityPartition:
        """Collapse each community into one node and return that graph's singleton partition."""
        links = self._labelled.groupBy("community", "other_community").sum("weight")
        links = materialize(links.toDF("node", "other", "weight"), "community-links")
        labels = self._sums.select(col("community").alias("node"), "community")
        return CommunityPartition(links, labels, self._block_links)

    def _moved(self, rounds: Iterator[int]) -> CommunityPartition | None:
        """Return the partition after one round of moves, or ``None`` if none improves modularity.

        On success, this partition's intermediate tables are discarded.
        """
        if not self._totals[0]:
            return None
        moves = materialize(self._proposed_moves(next(rounds)), "moves")
        blocks = moves.groupBy("block").agg(F.sum("gain").alias("gain")).collect()
        blocks.sort(key=lambda block: (-block.gain, block.block))
        while blocks:
            selected_moves = moves.filter(
                col("block").isin([block.block for block in blocks])
            )
            labels = self.labels.join(selected_moves, "node", "left")
            candidate = self._relabelled(
                labels.select("node", coalesce("target", "community"))
            )
            expected_gain = sum(block.gain for block in blocks)
            if (
                len(blocks) == 1
                or candidate.modularity >= self.modularity + expected_gain / 4
            ):
                discard(self._labelled, self._sums, moves)
                return candidate
            discard(candidate._labelled, candidate._sums, candidate.labels)
            blocks = blocks[: len(blocks) // 2]
        return None

    def _proposed_moves(self, round_number: int) -> DataFrame:
        total_weight, *_, n_links = self._totals
        strengths = self._sums.select("community", "strength")
        links = join_lookup(self._labelled, strengths, ["community"])
        strengths = strengths.toDF("other_community", "other_strength")
        links = join_lookup(links, strengths, ["other_community"])
        node_hash = xxhash64("node", lit(round_number))
        n_blocks = -(-n_links // self._block_links)
        blocked_links = links.withColumns(
            {"unused": node_hash, "block": pmod(node_hash, n_blocks)}
        )
        schema = "block bigint, node bigint, target bigint, gain double"
        return blocked_links.groupBy("block").applyInArrow(
            lambda table: _move_nodes(table, total_weight), schema
        )


def _move_nodes(links: pa.Table, total_weight: int) -> pa.Table:
    """Greedily move a block's nodes to the community with the highest gain until convergence.

    A node may also move to a new singleton community.
    """
    community = {}
    strength = Counter()
    neighbours = defaultdict(list)
    singleton_labels = {}
    for link in links.sort_by(
        [("node", "ascending"), ("other", "ascending")]
    ).to_pylist():
        community[link["node"]] = link["community"]
        community[link["other"]] = link["other_community"]
        strength[link["community"]] = link["strength"]
        strength[link["other_community"]] = link["other_strength"]
        neighbours[link["node"]].append((link["other"], link["weight"]))
        singleton_labels[link["node"]] = link["unused"]

    gains, changed = Counter(), True
    while changed:
        changed = False
        for node, node_links in neighbours.items():
            current_label, node_strength = community[node], sum(
                weight for _, weight in node_links
            )
            weight_by_label = Counter({current_label: 0, singleton_labels[node]: 0})
            for neighbour, weight in node_links:
                weight_by_label[community[neighbour]] += weight * (neighbour != node)
            strength[current_label] -= node_strength
            scores = {
                label: weight * total_weight - node_strength * strength[label]
                for label, weight in weight_by_label.items()
            }
            best_label = community[node] = max(scores, key=scores.get)
            strength[best_label] += node_strength
            if best_label != current_label:
                gains[node] += (
                    2 * (scores[best_label] - scores[current_label]) / total_weight**2
                )
                changed = True
    block_id = links["block"][0].as_py()
    targets = [community[node] for node in gains]
    columns = [[block_id] * len(gains), list(gains), targets, list(gains.values())]
    return pa.table(columns, schema=_MOVES_SCHEMA)
