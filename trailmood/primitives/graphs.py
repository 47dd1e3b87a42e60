"""Connected components and PageRank over edge tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.scratch import discard, materialize
from trailmood.settings import MIN_PIECE_ROWS

_EDGES_PER_MERGE = 2_000_000
_LINKS_PER_BLOCK = 1_000_000
_STEPS_PER_TABLE = 8

# Arrays are serialized as binary so that Spark does not process them element by element.
_LINKS_SCHEMA = "block int, nodes binary, targets binary, source binary, target binary, share binary"
# A row holds either ``inflow`` sent to a block's nodes, or its own ``mass`` and ``previous`` mass.
_FLOWS_SCHEMA = "block int, nodes binary, inflow binary, mass binary, previous binary"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of ``label_components`` with each node's ``component_size``."""
    return with_group_aggregates(
        label_components(edges), ["component"], component_size=count("*")
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in that component.

    ``edges`` has columns ``a`` and ``b``. The result is materialized.

    Each pass merges the edges within every partition, maps each node to its smallest root, and
    continues on the much smaller graph of roots that share a node. A node's edges go to one
    partition, so its reach doubles in every pass and long chains need few passes
    (Lulli et al., "Fast connected components computation in large graphs by vertex pruning").
    """
    max_local_edges = min(MIN_PIECE_ROWS.of(edges.sparkSession), _EDGES_PER_MERGE)
    edges = materialize(edges.select("a", "b"), "edges")
    labels_by_pass = []
    while edges.count() > max_local_edges:
        roots = materialize(
            _merge_within_partitions(_group_edges_by_node(edges)), "roots"
        )
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        min_roots = materialize(min_roots, "labels")
        labels_by_pass.append(min_roots)
        links = join_lookup(roots, min_roots, ["node"]).filter(
            col("root") != col("component")
        )
        links = links.select(
            col("root").alias("a"), col("component").alias("b")
        ).distinct()
        prev_edges = edges
        edges = materialize(links, "root-links")
        discard(prev_edges, roots)

    # The remaining edges fit in a single merge, so finish on one partition.
    labels = _merge_within_partitions(edges.coalesce(1)).toDF("node", "component")
    labels = materialize(labels, "labels")
    for pass_labels in reversed(labels_by_pass):
        label_mapping = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        resolved = join_lookup(pass_labels, label_mapping, ["component"], "left")
        final_component = coalesce("final", "component").alias("component")
        prev_labels = labels
        labels = materialize(resolved.select("node", final_component), "labels")
        discard(pass_labels, prev_labels)
    discard(edges)
    return labels


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 with the smallest node in their component, within a task."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight``. Both inputs should be materialized.
    Teleports and dangling nodes spread mass uniformly, so the scores are proportional to the
    solution of ``mass = 1 + damping * inflow``. That form needs no global sum between iterations.

    Node IDs are integers. Each ID range stores its links together as arrays and sends one row of
    partial sums to each other range per iteration. The closer the IDs of linked nodes, the less
    data is shuffled.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", lit(0.0).alias("score"))
    ranges, materialized_links = _build_pagerank_links(nodes, edges, damping)
    # Cache in the layout every iteration joins on. Lost partitions reload the materialized links.
    links = ranges.placed(materialized_links).sortWithinPartitions("block").persist()
    links.count()
    flows = _run_pagerank_iteration(
        nodes.sparkSession.createDataFrame([], _FLOWS_SCHEMA), links, ranges
    )
    delta = col("mass") - col("previous")
    while True:
        prev_flows = flows
        for _ in range(_STEPS_PER_TABLE):
            flows = _run_pagerank_iteration(flows, links, ranges)
        flows = materialize(flows, "mass")
        discard(prev_flows)
        state = _unpack_node_masses(flows, ranges)
        total_mass, max_delta, max_relative_delta = state.agg(
            F.sum("mass"), F.max(delta), F.max(delta / col("mass"))
        ).first()
        # Mass increases monotonically, and both terms bound any node's remaining relative error.
        walk_length = math.log(n_nodes / (1 - damping), 1 / damping) + 1 / (1 - damping)
        if min(max_delta, max_relative_delta * walk_length) <= tolerance / (
            1 + tolerance
        ):
            break
    links.unpersist()
    discard(materialized_links)
    return state.select("node", (col("mass") / lit(total_mass)).alias("score"))


class _NodeRanges(NamedTuple):
    """A range partitioning of node IDs: the ID at which each new block starts, plus the hubs.

    A hub has more links than the target block size, so there are fewer hubs than blocks. Its links
    are partitioned by target, and every block keeps a copy of its mass.
    """

    cuts: np.ndarray
    hubs: np.ndarray

    def block_of(self, nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, nodes, side="right").astype(np.int32)

    def placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(len(self.cuts) + 1, "block")


def _build_pagerank_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[_NodeRanges, DataFrame]:
    """Return node ranges balanced by link count, and a materialized ``_LINKS_SCHEMA`` row for each.

    A link sends a ``share`` of the mass at its ``source``, an index into the block's ``nodes``, to
    its ``target``, an index into ``targets``. Every node also has a self-loop with zero share.
    """
    spark = nodes.sparkSession
    n_links = nodes.count() + edges.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_links // MIN_PIECE_ROWS.of(spark)
    )
    n_blocks = max(parallelism, 1 + n_links // _LINKS_PER_BLOCK)
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"), count("*").alias("n")
    )
    sources = materialize(sources, "sources")
    hubs = sorted(
        row.source for row in sources.filter(col("n") > n_links / n_blocks).collect()
    )
    partition_key = when(col("source").isin(hubs), col("target")).otherwise(
        col("source")
    )
    key_values = nodes.select("node").union(edges.select(partition_key))
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    split_points = (
        key_values.approxQuantile("node", probabilities, 0.05 / n_blocks)
        if probabilities
        else []
    )
    ranges = _NodeRanges(np.unique(split_points), np.array(hubs, np.int64))

    @arrow_udf("int")
    def get_block_id(node: pa.Array) -> pa.Array:
        return pa.array(ranges.block_of(node.to_numpy()))

    def pack_links(links: pa.Table) -> pa.Table:
        source, target = (
            links[endpoint].to_numpy().astype(np.int64)
            for endpoint in ("source", "target")
        )
        block_nodes = np.union1d(source, ranges.hubs)
        targets, target = np.unique(target, return_inverse=True)
        arrays = {
            "nodes": block_nodes,
            "targets": targets,
            "source": np.searchsorted(block_nodes, source).astype(np.int32),
            "target": target.astype(np.int32),
            "share": links["share"].to_numpy(),
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table({"block": links["block"][:1], **packed})

    share = (damping * col("weight") / col("outflow")).alias("share")
    links = join_lookup(edges, sources, ["source"]).select("source", "target", share)
    links = links.union(nodes.select("node", "node", lit(0.0)))
    blocks = ranges.placed(
        links.withColumn("block", get_block_id(partition_key))
    ).groupBy("block")
    return ranges, materialize(blocks.applyInArrow(pack_links, _LINKS_SCHEMA), "links")


def _run_pagerank_iteration(
    flows: DataFrame, links: DataFrame, ranges: _NodeRanges
) -> DataFrame:
    binary_fields = [
        (name, pa.binary()) for name in ("nodes", "inflow", "mass", "previous")
    ]
    schema = pa.schema([("block", pa.int32()), *binary_fields])

    def update_block(packed_links: pa.Table, incoming_flows: pa.Table) -> pa.Table:
        if not len(packed_links):
            return schema.empty_table()
        (block,) = packed_links.to_pylist()
        nodes, targets = (
            np.frombuffer(block[name], np.int64) for name in ("nodes", "targets")
        )
        source, target = (
            np.frombuffer(block[name], np.int32) for name in ("source", "target")
        )
        mass, prev_mass = np.ones(len(nodes)), None
        for flow in incoming_flows.to_pylist():
            if flow["inflow"] is None:
                prev_mass = flow["mass"]
            else:
                node_indices = np.searchsorted(
                    nodes, np.frombuffer(flow["nodes"], np.int64)
                )
                mass[node_indices] += np.frombuffer(flow["inflow"])

        rows = [(block["block"], block["nodes"], None, mass.tobytes(), prev_mass)]
        inflow = np.bincount(target, np.frombuffer(block["share"]) * mass[source])
        is_hub = np.isin(targets, ranges.hubs)
        hub_indices = np.flatnonzero(is_hub)
        non_hub_indices = np.flatnonzero(~is_hub)
        indices_by_block = np.split(
            non_hub_indices, np.searchsorted(targets[non_hub_indices], ranges.cuts)
        )
        for block_id, block_indices in enumerate(indices_by_block):
            if len(indices := np.concatenate([block_indices, hub_indices])):
                rows.append(
                    (
                        block_id,
                        targets[indices].tobytes(),
                        inflow[indices].tobytes(),
                        None,
                        None,
                    )
                )
        return pa.table([list(column) for column in zip(*rows)], schema=schema)

    # toDF assigns fresh attribute IDs, so one plan can reuse the links across iterations.
    blocks = links.toDF(*links.columns).groupBy("block")
    target_nodes = when(col("inflow").isNotNull(), col("nodes")).alias("nodes")
    partitioned_flows = ranges.placed(
        flows.select("block", target_nodes, "inflow", "mass")
    )
    return blocks.cogroup(partitioned_flows.groupBy("block")).applyInArrow(
        update_block, _FLOWS_SCHEMA
    )


def _unpack_node_masses(flows: DataFrame, ranges: _NodeRanges) -> DataFrame:
    """Return one row per ``node``, with its current ``mass`` and ``previous`` mass."""

    def unpack_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes = np.frombuffer(row["nodes"], np.int64)
            masses = {name: np.frombuffer(row[name]) for name in ("mass", "previous")}
            is_owned_by_block = ranges.block_of(nodes) == row["block"]
            yield pa.record_batch({"node": nodes, **masses}).filter(is_owned_by_block)

    block_states = flows.filter("mass IS NOT NULL").drop("inflow")
    return block_states.mapInArrow(
        unpack_masses, "node bigint, mass double, previous double"
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest connected node in a bounded edge batch."""
    max_edges = _EDGES_PER_MERGE

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["a"].chunks + table["b"].chunks)
        ).sort()
        a, b = (
            pc.index_in(table[endpoint], nodes).to_numpy() for endpoint in ("a", "b")
        )
        root = label_local_components(len(nodes), a, b)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield merge_batches(buffer)
                buffer = []
        if buffer:
            yield merge_batches(buffer)

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(merge_partition, f"node {node_type}, root {node_type}")


def _group_edges_by_node(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions and rebalance by node, splitting high-degree nodes."""
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse_edge))).hint(
        "rebalance", "a"
    )
