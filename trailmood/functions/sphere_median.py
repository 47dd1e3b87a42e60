"""Weighted geometric medians on the unit sphere, vectorized over batches of point sets."""

from __future__ import annotations

import numpy as np

# Angles in radians. Within SMOOTHING (about a metre) of a point, its gradient contribution
# tapers to zero instead of abruptly reversing direction.
SMOOTHING = 1.5e-7
_CONVEX_RADIUS = np.pi / 4
_SCATTERED_MEAN = 0.2

# At this gradient norm, the relative error of the mean distance is at most twice this value. The
# solver converges to half of it, so that a median of cell averages can still meet the tolerance
# on the underlying places.
GRADIENT_TOLERANCE = 4e-4
_MAX_ITERATIONS = 200_000
_FEW_RESTARTS, _MANY_RESTARTS = 4, 48


def spherical_medians(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one median per set. The sets are concatenated in ``points`` with the given ``sizes``.

    The mean distance is convex only near a tightly clustered set. The solver therefore restarts
    from other initial points for sets with distant members, and from many for globally scattered
    sets.
    """
    starts = np.cumsum(sizes) - sizes
    weights = weights / np.repeat(np.add.reduceat(weights, starts), sizes)
    means = np.add.reduceat(points * weights[:, None], starts) + 1e-9 * points[starts]
    best, best_cost = _run_weiszfeld(points, weights, sizes, _normalize(means))

    radii = np.maximum.reduceat(
        _angular_distances(points, np.repeat(best, sizes, axis=0)), starts
    )
    restarts = np.where(best_cost > _SCATTERED_MEAN, _MANY_RESTARTS, _FEW_RESTARTS)
    restarts[radii < _CONVEX_RADIUS] = 0
    directions = _normalize(np.random.default_rng(0).normal(size=(_MANY_RESTARTS, 3)))
    for attempt in range(restarts.max()):
        needs_restart = restarts > attempt
        sets = np.flatnonzero(needs_restart)
        point_mask = np.repeat(needs_restart, sizes)
        if attempt < _MANY_RESTARTS // 2:
            # Multiples of the golden ratio give well-spread indices for any set size.
            initial = points[
                starts[sets] + (attempt * 0.618034 % 1 * sizes[sets]).astype(int)
            ]
        else:
            initial = np.tile(directions[attempt], (len(sets), 1))
        medians, cost = _run_weiszfeld(
            points[point_mask], weights[point_mask], sizes[sets], initial
        )
        improved = cost < best_cost[sets]
        best[sets[improved]], best_cost[sets[improved]] = (
            medians[improved],
            cost[improved],
        )
    return best


def _run_weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm with an adaptive step size and return the centres and costs."""
    centres, costs = centres.copy(), _cost(points, weights, sizes, centres)
    active = np.arange(len(sizes))
    step_scale = np.full(len(sizes), 2.0)
    for _ in range(_MAX_ITERATIONS):
        starts = np.cumsum(sizes) - sizes
        current = centres[active]
        origins = np.repeat(current, sizes, axis=0)
        angles = _angular_distances(points, origins)
        offsets = points - origins
        tangents = _normalize(
            offsets - origins * np.einsum("ij,ij->i", offsets, origins)[:, None]
        )
        inv_dist_weights = weights / np.maximum(angles, SMOOTHING)
        neg_gradient = np.add.reduceat(
            tangents * (inv_dist_weights * angles)[:, None], starts
        )
        step = neg_gradient / np.add.reduceat(inv_dist_weights, starts)[:, None]

        base, scaled = _normalize(current + step), _normalize(
            current + step * step_scale[:, None]
        )
        base_cost, scaled_cost = (
            _cost(points, weights, sizes, trial) for trial in (base, scaled)
        )
        use_scaled = scaled_cost < base_cost
        unconverged = _length(neg_gradient) > GRADIENT_TOLERANCE / 2
        if not unconverged.any():
            return centres, costs
        centres[active[unconverged]] = np.where(use_scaled[:, None], scaled, base)[
            unconverged
        ]
        costs[active[unconverged]] = np.minimum(base_cost, scaled_cost)[unconverged]
        step_scale = np.where(use_scaled, step_scale * 2, np.maximum(step_scale / 4, 2))

        point_mask = np.repeat(unconverged, sizes)
        points, weights = points[point_mask], weights[point_mask]
        sizes, active, step_scale = (
            sizes[unconverged],
            active[unconverged],
            step_scale[unconverged],
        )
    raise ArithmeticError("the search for a geometric median does not converge")


def _cost(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    angles = _angular_distances(points, np.repeat(centres, sizes, axis=0))
    smoothed = angles + np.maximum(SMOOTHING - angles, 0) ** 2 / (2 * SMOOTHING)
    return np.add.reduceat(weights * smoothed, np.cumsum(sizes) - sizes)


def _angular_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(_length(a - b) / 2, 1))


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_length(vectors), 1e-150)[:, None]
