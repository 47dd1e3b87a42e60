"""Nested bounding boxes over a block of points, searched for many probes at once inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_PAIRS_PER_BATCH = 1 << 14


class KDTree:
    """Box 1 holds all points, and boxes ``2n`` and ``2n + 1`` the halves of box ``n``.

    ``low`` and ``high`` are their corners. Each is halved across its widest side, down to single
    points. There must be at least one point.
    """

    def __init__(self, points: np.ndarray):
        self._n_points = len(points)
        depth = (len(points) - 1).bit_length()
        # Points are repeated up to a power of two. The repeats weigh nothing and are never found.
        order = np.arange(1 << depth)
        columns = np.ascontiguousarray(points[order % len(points)].T)
        for level in range(depth):
            members = order.reshape(1 << level, -1)
            spread = columns[:, members[:, :: max(1, members.shape[1] // 32)].T]
            widest = np.ptp(spread, axis=1).argmax(axis=0)
            halves = np.argpartition(
                columns[widest[:, None], members], members.shape[1] // 2
            )
            order = np.take_along_axis(members, halves, axis=1).ravel()
        self._order = order
        self.low = _aggregate_tree_levels(points[order % len(points)], np.minimum)
        self.high = _aggregate_tree_levels(points[order % len(points)], np.maximum)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """For each box, the sum of its points' weights."""
        padded = np.pad(weights, (0, len(self._order) - len(weights)))
        return _aggregate_tree_levels(padded[self._order], np.add)

    def search(
        self, n_probes: int, enters: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bounded batches of probes and the points that they get to.

        ``enters`` is given probes and a box for each, and tells which of them look into theirs.
        """
        n_leaves = len(self._order)
        waiting = [(np.arange(n_probes), np.ones(n_probes, np.int64))]
        while waiting:
            probe, box = waiting.pop()
            if len(probe) > _PAIRS_PER_BATCH:
                waiting += zip(np.array_split(probe, 2), np.array_split(box, 2))
                continue
            entered = enters(probe, box)
            probe, box = probe[entered], box[entered]
            if len(box) and box[0] < n_leaves:
                waiting.append(
                    (np.tile(probe, 2), np.concatenate([2 * box, 2 * box + 1]))
                )
            elif len(box):
                point = self._order[box - n_leaves]
                yield probe[point < self._n_points], point[point < self._n_points]


def _aggregate_tree_levels(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])
