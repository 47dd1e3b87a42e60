"""Finds near-duplicate vectors by cosine similarity, with no false negatives.

1. Deduplicate identical vectors and quantise the rest to int8. Each vector is assigned a home cell
   and probes only the other cells that an exact angular bound cannot prune (``sphere_cells``).
2. Compare each cell's home vectors with each other and with its probing vectors, block by block,
   using only the codes. Tile products and per-vector error bounds prune nearly all pairs.
3. Split the candidate pairs into small batches, fetch their full vectors and verify them in double
   precision. Each task emits link counts and a spanning forest instead of the full edge list.

The angular bound cannot prune vectors that are spread uniformly over many dimensions. They stay in
one cell and take quadratic time, which is the cost of an exact result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from trailmood.llm.corpus import deduplicate_by_id, store
from trailmood.llm.int8_tiles import (
    quantised_dtype,
    find_candidate_pairs,
    quantise,
    rescale_vectors,
    l2_normalize,
)
from trailmood.llm.sphere_cells import select_centroids, place
from trailmood.primitives.graphs import label_components, label_local_components
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.scratch import discard
from trailmood.settings import n_tasks

_VECTOR_KEYS = ["scope", "embedding"]
_SPACE = ["scope", "n_dimensions"]
_SPACE_SCHEMA = "scope string, n_dimensions bigint"
_CELL_KEYS = [*_SPACE, "cell"]
_BLOCK_PAIR_KEYS = [*_CELL_KEYS, "low", "high"]
_PROBE_DTYPE = np.dtype([("node", "<i8"), ("cell", "<i4")])
_SAMPLES_PER_CELL = 16
_CELLS_PER_BLOCK = 32
_PAIRS_PER_PART = 512
_VALUES_PER_VERIFY_BATCH = 1 << 18
_BLOCK_PAIRS_PER_TASK = 4

# Per-vector memory overhead of ids and counts in a task, measured in vector components.
_OVERHEAD_VALUES = 16


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    within: Column | None = None,
    block_vectors: int = 8192,
    max_block_values: int = 1 << 23,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors are linked if the cosine similarity of their ``embedding`` is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that vector
    is kept. Vectors that are null, empty or zero, or contain a null or non-finite value, have no
    links, and vectors of different lengths are never linked. Rows with a null id are dropped, and
    the rest are deduplicated by id. Other columns are ignored. Empty input gives an empty result.

    If ``within`` is set, for example to a cluster id, only vectors with equal values are compared.

    ``block_vectors`` and ``max_block_values`` control task size (see ``block_count``) and do not
    affect the result. Centroids are fitted on a sample of at most about ``max_block_values``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine cannot be {threshold}")
    scope = lit("") if within is None else to_json(array(within))
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding").select(
        col("vec_id").cast("bigint").alias("vec_id"), scope.alias("scope"), "embedding"
    )
    is_valid = _is_finite_nonzero(col("embedding"))
    distinct = vectors.filter(is_valid).groupBy(*_VECTOR_KEYS)
    distinct = distinct.agg(F.min("vec_id").alias("node"), count("*").alias("n_copies"))
    distinct = distinct.withColumn("n_dimensions", size("embedding").cast("bigint"))
    distinct = store(distinct, "distinct-vectors")

    packets = store(
        _build_cell_packets(distinct, threshold, block_vectors, max_block_values),
        "packets",
    )
    sizing = n_tasks(vectors.sparkSession), block_vectors, max_block_values
    candidates = store(
        _find_candidates(_replicate_to_block_pairs(packets, *sizing), threshold),
        "suspects",
    )
    discard(packets)
    links = store(
        _verify_candidates(candidates.join(distinct, ["node", *_SPACE]), threshold),
        "links",
    )
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    forest = links.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    results = distinct.join(counts, "node", "left").join(
        label_components(forest), "node", "left"
    )
    results = results.select(
        *_VECTOR_KEYS,
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component_id"),
    )
    results = store(results, "outcomes")
    discard(distinct, candidates, links)

    valid_rows = join_lookup(vectors.filter(is_valid), results, _VECTOR_KEYS)
    invalid_rows = vectors.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    all_rows = valid_rows.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return all_rows.withColumn("kept", col("vec_id") == col("component_id"))


def block_count(
    n_vectors: Column,
    n_dimensions: Column,
    parallelism: int,
    block_vectors: int,
    max_block_values: int,
) -> Column:
    """Return the number of blocks, which is also the shuffle replication factor of the codes.

    Blocks hold ``block_vectors`` until there are enough block pairs to saturate ``parallelism``.
    Beyond that, blocks grow in size instead of number, up to about ``max_block_values`` components.
    """
    target_blocks = math.isqrt(2 * _BLOCK_PAIRS_PER_TASK * parallelism)
    blocks_for_parallelism = least(ceil(n_vectors / block_vectors), lit(target_blocks))
    blocks_for_memory = ceil(
        n_vectors / max_block_values * (n_dimensions + _OVERHEAD_VALUES)
    )
    return greatest(blocks_for_parallelism, blocks_for_memory)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _entry_dtype(n_dimensions: int) -> np.dtype:
    return np.dtype(
        [("node", "<i8"), ("home", "<i4"), *quantised_dtype(n_dimensions).descr]
    )


def _build_cell_packets(
    distinct: DataFrame, threshold: float, block_vectors: int, max_block_values: int
) -> DataFrame:
    """Pack vectors by ``chunk`` and ``cell``, with home and probing vectors in separate packets.

    Each row has ``n_entries`` packed ``entries``. Home packets also list the cells that their
    vectors probe, in ``visits``.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sizes = (
            sample.select(["n_vectors", "n_cells", "capacity"])
            .slice(0, 1)
            .to_pylist()[0]
        )
        unit_vectors = l2_normalize(_to_embedding_matrix(sample.sort_by("draw")))
        centroids, cells_per_vector = select_centroids(
            unit_vectors, *sizes.values(), threshold
        )
        chunk_vectors = min(
            block_vectors, sizes["capacity"] / max(1, cells_per_vector / 4)
        )
        fitted = (
            sample.select(_SPACE)
            .slice(0, 1)
            .append_column("centres", [[centroids.tobytes()]])
        )
        return fitted.append_column(
            "n_chunks", [[math.ceil(sizes["n_vectors"] / chunk_vectors)]]
        )

    def pack_chunk(fitted: pa.Table, rows: pa.Table) -> pa.Table:
        chunk = fitted.drop_columns("centres").to_pylist()[0]
        centroids = np.frombuffer(fitted["centres"][0].as_py()).reshape(
            -1, chunk["n_dimensions"]
        )
        packets = _build_chunk_packets(rows, centroids, threshold) if len(rows) else []
        return pa.Table.from_pylist([chunk | packet for packet in packets])

    n_vectors = col("n_vectors")
    node_hash = col("draw")
    capacity = ceil(max_block_values / (col("n_dimensions") + _OVERHEAD_VALUES))
    max_useful_cells = n_vectors * _CELLS_PER_BLOCK / block_vectors
    n_cells = least(sqrt(n_vectors), max_useful_cells, capacity / _SAMPLES_PER_CELL)
    hashed = distinct.withColumn("draw", xxhash64("node"))
    sample = (
        with_group_aggregates(hashed, _SPACE, n_vectors=count("*"), first=F.min("node"))
        .withColumns({"n_cells": ceil(n_cells), "capacity": capacity})
        .filter(
            f"pmod(draw, n_vectors) < {_SAMPLES_PER_CELL} * n_cells OR node = first"
        )
    )
    schema = f"{_SPACE_SCHEMA}, centres binary, n_chunks bigint"
    fitted = store(
        sample.groupBy(*_SPACE).applyInArrow(fit_centroids, schema), "centres"
    )

    chunks = explode(sequence(lit(0), col("n_chunks") - 1)).alias("chunk")
    chunked = join_lookup(hashed, fitted.drop("centres"), _SPACE)
    chunked = chunked.select(
        *_SPACE, pmod(node_hash, "n_chunks").alias("chunk"), "node", "embedding"
    )
    sides = fitted.select(*_SPACE, chunks, "centres"), chunked
    left, right = (_spread(side, *_SPACE, "chunk") for side in sides)
    schema = (
        f"{_SPACE_SCHEMA}, chunk bigint, cell bigint, is_visitor boolean, n_entries bigint, "
        "entries binary, visits binary"
    )
    return left.cogroup(right).applyInArrow(pack_chunk, schema)


def _build_chunk_packets(
    rows: pa.Table, centroids: np.ndarray, threshold: float
) -> Iterator[dict]:
    vectors = _to_embedding_matrix(rows)
    home_cells, probe_rows, probe_cells = place(
        l2_normalize(vectors), centroids, threshold
    )
    quantised = quantise(vectors)
    entries = np.empty(len(rows), _entry_dtype(vectors.shape[1]))
    entries["node"], entries["home"] = rows["node"].to_numpy(), home_cells
    entries[list(quantised.dtype.names)] = quantised
    probes = np.rec.fromarrays([entries["node"][probe_rows], probe_cells], _PROBE_DTYPE)
    probes_by_home = {
        cell: probes[indices].tobytes()
        for cell, indices in _group_indices_by_value(home_cells[probe_rows])
    }
    for is_probe, cells, members in (
        (False, home_cells, entries),
        (True, probe_cells, entries[probe_rows]),
    ):
        for cell, indices in _group_indices_by_value(cells):
            yield {
                "cell": cell,
                "is_visitor": is_probe,
                "n_entries": len(indices),
                "entries": members[indices].tobytes(),
                "visits": b"" if is_probe else probes_by_home.get(cell, b""),
            }


def _replicate_to_block_pairs(packets: DataFrame, *sizing: int) -> DataFrame:
    """Replicate each packet to every block pair with its ``block``. Probe blocks come last."""
    is_probe = col("is_visitor")
    n_home_blocks = col("n_home")
    n_probe_blocks = col("n_away")

    def count_blocks(condition: Column) -> Column:
        n_entries = F.sum(when(condition, col("n_entries")).otherwise(0))
        return block_count(n_entries, col("n_dimensions"), *sizing)

    counts = {"n_home": count_blocks(~is_probe), "n_away": count_blocks(is_probe)}
    block = when(is_probe, n_home_blocks + col("chunk") % n_probe_blocks).otherwise(
        col("chunk") % n_home_blocks
    )
    n_pairs = when(is_probe, n_home_blocks).otherwise(n_home_blocks + n_probe_blocks)
    return (
        with_group_aggregates(packets, _CELL_KEYS, **counts)
        .filter(n_home_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _find_candidates(block_pairs: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs as a ``partners`` adjacency bitmap per ``node`` in each ``part``."""

    def build_candidate_bitmaps(packets: pa.Table) -> pa.Table:
        block_pair = packets.select(_BLOCK_PAIR_KEYS).slice(0, 1).to_pylist()[0]
        rows = []
        for part, pairs in enumerate(
            _batch_pairs(_block_pair_candidates(packets, threshold))
        ):
            nodes, node_indices = np.unique(pairs, return_inverse=True)
            adjacency = np.zeros((len(nodes), len(nodes)), bool)
            adjacency[*node_indices.reshape(pairs.shape)] = True
            rows += [
                block_pair | {"part": part, "node": node, "partners": bitmap.tobytes()}
                for node, bitmap in zip(nodes.tolist(), np.packbits(adjacency, axis=1))
            ]
        return pa.Table.from_pylist(rows)

    schema = (
        f"{_SPACE_SCHEMA}, cell bigint, low bigint, high bigint, part bigint, node bigint, "
        "partners binary"
    )
    return _spread(block_pairs, *_BLOCK_PAIR_KEYS).applyInArrow(
        build_candidate_bitmaps, schema
    )


def _block_pair_candidates(packets: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Yield a (2, n) node array per tile, holding the candidates no other block pair emits."""
    block_pair = packets.select(_BLOCK_PAIR_KEYS).slice(0, 1).to_pylist()[0]

    def unpack_block(block_key: str, column: str, dtype: np.dtype) -> np.ndarray:
        buffers = packets[column].filter(
            packets["block"].to_numpy() == block_pair[block_key]
        )
        return np.frombuffer(b"".join(buffers.to_pylist()), dtype)

    entry_dtype = _entry_dtype(block_pair["n_dimensions"])
    left = unpack_block("low", "entries", entry_dtype)
    probes = unpack_block("low", "visits", _PROBE_DTYPE)
    right = (
        left
        if block_pair["low"] == block_pair["high"]
        else unpack_block("high", "entries", entry_dtype)
    )
    # Vectors that probe each other's cells are compared in both. Only the lower cell emits them.
    node_order = np.argsort(left["node"])
    probes = probes[probes["cell"] < block_pair["cell"]]
    probe_rows = node_order[
        np.searchsorted(left["node"], probes["node"], sorter=node_order)
    ]
    seen_keys = np.sort(np.append(probe_rows << 32 | probes["cell"], 2**62))
    for a, b in find_candidate_pairs(left, right, threshold):
        keys = a << 32 | right["home"][b]
        is_new = seen_keys[np.searchsorted(seen_keys, keys)] != keys
        yield np.stack([left["node"][a[is_new]], right["node"][b[is_new]]])


def _batch_pairs(tiles: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer pairs across tiles and flush at ``_PAIRS_PER_PART``. Tiles are never split."""
    buffer = np.empty((2, 0), np.int64)
    for pairs in tiles:
        buffer = np.hstack([buffer, pairs])
        if buffer.shape[1] >= _PAIRS_PER_PART:
            yield buffer
            buffer = buffer[:, :0]
    if buffer.size:
        yield buffer


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify each part and return ``n_links`` and the spanning tree ``root`` per linked node."""

    def verify_part(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes = rows["node"].to_numpy()
        n_copies = rows["n_copies"].to_numpy()
        bitmaps = np.frombuffer(b"".join(rows["partners"].to_pylist()), np.uint8)
        a, b = np.nonzero(np.unpackbits(bitmaps.reshape(len(rows), -1), axis=1))
        vectors = rescale_vectors(_to_embedding_matrix(rows))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        is_match = (
            _dot_products(vectors, a, b) / np.sqrt(squared_norms[a] * squared_norms[b])
            >= threshold
        )
        a = a[is_match]
        b = b[is_match]
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        roots = nodes[label_local_components(len(nodes), a, b)]
        return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    schema = "node bigint, n_links bigint, root bigint"
    return _spread(candidates, *_BLOCK_PAIR_KEYS, "part").applyInArrow(
        verify_part, schema
    )


def _spread(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark does not coalesce small, compute-heavy groups."""
    return (
        df.toDF(*df.columns).repartition(n_tasks(df.sparkSession), *keys).groupBy(*keys)
    )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, group_starts[1:]))


def _dot_products(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n_batches = -(-len(a) * vectors.shape[1] // _VALUES_PER_VERIFY_BATCH)
    batches = zip(np.array_split(a, n_batches), np.array_split(b, n_batches))
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[i], vectors[j]) for i, j in batches]
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
