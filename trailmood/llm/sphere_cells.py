"""Partition unit vectors into Voronoi cells, replicating them to other cells that may hold matches.

A vector's home cell is that of its nearest centroid. Two vectors with different home cells lie on
opposite sides of the hyperplane bisecting those centroids, and their distance is at least the sum
of their distances to it. If they match, one must therefore be within half the maximum match
distance of the hyperplane, so a vector is replicated only to cells whose hyperplane is that close.
This holds for any centroids: they affect how many pairs are pruned, never which matches are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRODUCTS_PER_BATCH = 1 << 18
_KMEANS_ITERATIONS = 4
_ROUNDING_TOLERANCE = 1e-6

# Storing and shuffling one vector replica takes about as long as screening this many pairs.
_PAIRS_PER_COPY = 1024


class CellAssignment(NamedTuple):
    """Each vector's ``home`` cell, plus each replica's vector index (``visitor``) and ``cell``."""

    home: np.ndarray
    visitor: np.ndarray
    cell: np.ndarray


def place(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> CellAssignment:
    """Assign one or more unit vectors to cells, co-locating pairs with cosine >= ``threshold``."""
    assignments = []
    for offset, similarities in _iter_centroid_similarities(unit_vectors, centroids):
        home_cells = similarities.argmax(axis=1)
        rows = np.arange(len(similarities))
        # Half the maximum match distance, times the distance between the two centroids.
        margin = np.sqrt(
            (1 - threshold) * (1 - centroids[home_cells] @ centroids.T).clip(0)
        )
        replica_mask = (
            similarities[rows, home_cells, None] - similarities
            <= margin + _ROUNDING_TOLERANCE
        )
        replica_mask[rows, home_cells] = False
        replica_rows, replica_cells = np.nonzero(replica_mask)
        assignments.append((home_cells, offset + replica_rows, replica_cells))
    return CellAssignment(*map(np.concatenate, zip(*assignments)))


def select_centroids(
    sample: np.ndarray,
    n_vectors: int,
    max_cells: int,
    block_size: int,
    threshold: float,
) -> tuple[np.ndarray, float]:
    """Return the centroids with the lowest estimated total cost, and the mean cells per vector.

    Progressively smaller centroid sets are fitted on 75% of the sample and evaluated on the rest.
    A single cell is selected if the vectors have no useful cluster structure.
    """
    holdout = sample[::4]
    train = np.delete(sample, np.s_[::4], axis=0)
    candidates = [sample[:1]]
    n_cells = min(max_cells, len(train))
    while n_cells > 1:
        candidates.append(_fit_kmeans(train, n_cells, threshold))
        n_cells //= 4

    def estimate_cost(centroids: np.ndarray) -> tuple[float, float, np.ndarray]:
        assignment = place(holdout, centroids, threshold)
        scale = n_vectors / len(holdout)
        home_counts, replica_counts = (
            scale * np.bincount(cells, minlength=len(centroids))
            for cells in assignment[::2]
        )
        n_pairs = home_counts @ (home_counts / 2 + replica_counts)
        n_copies = n_vectors + replica_counts.sum() + 2 * n_pairs / block_size
        return (
            n_pairs + _PAIRS_PER_COPY * n_copies,
            1 + replica_counts.sum() / n_vectors,
            centroids,
        )

    _, replication_factor, centroids = min(
        map(estimate_cost, candidates), key=lambda estimate: estimate[0]
    )
    return centroids, replication_factor


def _fit_kmeans(unit_vectors: np.ndarray, n_cells: int, threshold: float) -> np.ndarray:
    """Fit up to ``n_cells`` centroids, dropping near-duplicates so dense clusters use few cells."""
    centroids = unit_vectors[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for offset, similarities in _iter_centroid_similarities(
            unit_vectors, centroids
        ):
            np.add.at(
                sums,
                similarities.argmax(axis=1),
                unit_vectors[offset : offset + len(similarities)],
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(
            norms > _ROUNDING_TOLERANCE,
            sums / norms.clip(_ROUNDING_TOLERANCE),
            centroids,
        )
        duplicate_masks = [
            np.tril(similarities >= threshold, offset - 1).any(axis=1)
            for offset, similarities in _iter_centroid_similarities(
                centroids, centroids
            )
        ]
        centroids = centroids[~np.concatenate(duplicate_masks)]
    return centroids


def _iter_centroid_similarities(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    batch_size = math.ceil(_PRODUCTS_PER_BATCH / len(centroids))
    for offset in range(0, len(unit_vectors), batch_size):
        yield offset, unit_vectors[offset : offset + batch_size] @ centroids.T
