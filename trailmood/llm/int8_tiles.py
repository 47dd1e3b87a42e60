"""Cosine similarity bounds from int8-quantised vectors, computed tile by tile within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_TILE_ROWS = 512

# Covers the total floating-point rounding error in the bounds, which is below 1e-6.
_ROUNDING_TOLERANCE = 1e-5


def quantised_dtype(n_dimensions: int) -> np.dtype:
    """Return the dtype of a unit vector quantised as ``scale * codes``, with its L2 ``error``."""
    return np.dtype(
        [("scale", "<f4"), ("error", "<f4"), ("codes", "i1", (n_dimensions,))]
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale them by powers of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in double precision."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> np.ndarray:
    """Normalize and quantise finite, non-zero vectors into ``quantised_dtype`` records."""
    quantised = np.empty(len(vectors), quantised_dtype(vectors.shape[1]))
    for start in range(0, len(vectors), _TILE_ROWS):
        rows = slice(start, start + _TILE_ROWS)
        unit_vectors = l2_normalize(vectors[rows])
        tile = quantised[rows]
        tile["scale"] = np.abs(unit_vectors).max(axis=1) / 127
        tile["codes"] = np.rint(unit_vectors / tile["scale"][:, None])
        tile["error"] = np.linalg.norm(
            unit_vectors - tile["scale"][:, None] * tile["codes"], axis=1
        )
    return quantised


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row indices of pairs whose cosine similarity may reach the threshold.

    For unit vectors x and y with quantisation errors e and f, the quantised dot product differs
    from the cosine by e.y + x.f - e.f, which by Cauchy-Schwarz is at most (1 + |e|)(1 + |f|) - 1.
    If ``right`` is ``left``, each pair of distinct rows is yielded once.
    """
    # Float multiplication is fast, and exact for integers as long as the sums fit in the mantissa.
    compute_dtype = (
        np.float32 if left["codes"].shape[1] * 127**2 < 2**24 else np.float64
    )
    left_tiles = _split_into_tiles(left, compute_dtype)
    right_tiles = _split_into_tiles(right, compute_dtype)
    for left_start, left_codes, left_scales, left_slack in left_tiles:
        for right_start, right_codes, right_scales, right_slack in right_tiles:
            if right is left and right_start < left_start:
                continue
            products = left_codes @ right_codes.T
            products *= right_scales
            row_upper_bounds = (
                left_scales * products.max(axis=1) + left_slack * right_slack.max() - 1
            )
            rows = np.flatnonzero(row_upper_bounds >= threshold - _ROUNDING_TOLERANCE)
            upper_bounds = (
                left_scales[rows, None] * products[rows]
                + left_slack[rows, None] * right_slack
                - 1
            )
            row_indices, column_indices = np.nonzero(
                upper_bounds >= threshold - _ROUNDING_TOLERANCE
            )
            a = left_start + rows[row_indices]
            b = right_start + column_indices
            if right is left:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield a, b


def _split_into_tiles(
    quantised: np.ndarray, compute_dtype: type
) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    tiles = {
        start: quantised[start : start + _TILE_ROWS]
        for start in range(0, len(quantised), _TILE_ROWS)
    }
    return [
        (
            start,
            tile["codes"].astype(compute_dtype),
            tile["scale"].copy(),
            1 + tile["error"],
        )
        for start, tile in tiles.items()
    ]
