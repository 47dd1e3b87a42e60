"""Geometry of paths on the unit sphere, on NumPy arrays inside tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

Coupling = tuple[int, int, float]

_CELLS_PER_BATCH = 1 << 18


class Paths(NamedTuple):
    """The unit vectors of some paths, laid end to end, and how many each path has."""

    points: np.ndarray
    lengths: np.ndarray

    def each(self) -> list[np.ndarray]:
        """The points of each path."""
        return np.split(self.points, np.cumsum(self.lengths)[:-1])

    def take(self, chosen: np.ndarray) -> Paths:
        """The chosen paths, in that order."""
        lengths = self.lengths[chosen]
        shifts = np.cumsum(self.lengths)[chosen] - np.cumsum(lengths)
        places = np.repeat(shifts, lengths) + np.arange(lengths.sum())
        return Paths(self.points.take(places, axis=0), lengths)

    def extents(self, directions: np.ndarray) -> np.ndarray:
        """A row per path: both its ends, and its least and greatest reach in each direction."""
        ends = np.cumsum(self.lengths)
        reaches = self.points @ directions.T
        starts = ends - self.lengths
        extremes = [
            extreme.reduceat(reaches, starts) for extreme in (np.minimum, np.maximum)
        ]
        return np.hstack([self.points[starts], self.points[ends - 1], *extremes])

    def stops(self, share: float) -> np.ndarray:
        """Each path's point after this share of its points."""
        starts = np.cumsum(self.lengths) - self.lengths
        return self.points[starts + (share * self.lengths).astype(int)]

    def chords_to(self, stops: np.ndarray) -> np.ndarray:
        """How close each path comes to the stop that is given for it."""
        gaps = self.points - np.repeat(stops, self.lengths, axis=0)
        starts = np.cumsum(self.lengths) - self.lengths
        return np.sqrt(np.minimum.reduceat(np.einsum("ij,ij->i", gaps, gaps), starts))

    def padded(self, chosen: np.ndarray, width: int) -> np.ndarray:
        """A column of ``width`` points per chosen path, filled up with its last point."""
        ends = np.cumsum(self.lengths)[chosen]
        places = ends - self.lengths[chosen] + np.arange(width)[:, None]
        return self.points[np.minimum(places, ends - 1)]


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """One row of x, y and z per position in degrees."""
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1
    )


def angular_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The angles between unit vectors, accurate for close ones too."""
    return 2 * np.arctan2(
        np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1)
    )


def angular_distances_to_arcs(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """From each point to the shorter arc between two ends; infinite if those are antipodes."""
    normals = np.cross(starts, ends - starts)
    sines = np.linalg.norm(normals, axis=1)
    normals /= np.maximum(sines, 1e-300)[:, None]
    after_start = (np.cross(starts, points) * normals).sum(axis=1) > 0
    before_end = (np.cross(points, ends) * normals).sum(axis=1) > 0
    across = np.arcsin(np.abs((points * normals).sum(axis=1)).clip(max=1))
    to_an_end = np.minimum(
        angular_distances(points, starts), angular_distances(points, ends)
    )
    found = np.where(after_start & before_end & (sines > 1e-9), across, to_an_end)
    return np.where((sines <= 1e-9) & ((starts * ends).sum(axis=1) < 0), np.inf, found)


def simplify_polylines(
    points: np.ndarray, is_fixed: np.ndarray, max_angle: float
) -> np.ndarray:
    """Which points to keep, so that all others lie near the line and no further one could go.

    Paths lie end to end, with their ends marked in ``is_fixed``. Every second kept point is tried
    at once, since each then has its own stretch between its neighbours.
    """
    kept = np.arange(len(points))
    parity = 0
    n_idle = 0
    while n_idle < 2:
        ends = kept[parity::2]
        tried = np.arange(parity + 1, len(kept) - 1, 2)
        if len(tried):
            stretch = np.repeat(np.arange(len(tried)), np.diff(ends))
            between = points[ends[0] : ends[-1]]
            away = angular_distances_to_arcs(
                between, points[ends[stretch]], points[ends[stretch + 1]]
            )
            is_near = np.maximum.reduceat(away, ends[:-1] - ends[0]) <= max_angle
            tried = tried[is_near & ~is_fixed[kept[tried]]]
        kept = np.delete(kept, tried)
        parity = 1 - parity
        n_idle = 0 if len(tried) else n_idle + 1
    return np.isin(np.arange(len(points)), kept)


def frechet_tile_boundary(
    separations: np.ndarray, seeds: Iterable[Coupling], limit: float
) -> list[Coupling]:
    """The discrete Fréchet recurrence over one tile, for its cells within ``limit``.

    ``seeds`` are the values in row -1 and column -1 as (row, column, value). Returns those that can
    be reached in the last row and the last column. That column starts at row -1, which is the
    corner of the next tile.
    """
    rows: dict[int, dict[int, float]] = defaultdict(dict)
    for row, column, value in seeds:
        rows[row][column] = value
    close = np.nonzero(separations <= limit)
    n_rows, n_columns = separations.shape
    edges = [
        (-1, column, value)
        for column, value in rows[-1].items()
        if column == n_columns - 1
    ]
    for row, column, separation in zip(
        *[part.tolist() for part in (*close, separations[close])]
    ):
        above, here = rows[row - 1], rows[row]
        before = (above, column), (above, column - 1), (here, column - 1)
        ways = [cells.get(place, math.inf) for cells, place in before]
        if min(ways) <= limit:
            here[column] = max(min(ways), separation)
            if row == n_rows - 1 or column == n_columns - 1:
                edges.append((row, column, here[column]))
    return edges


def frechet_distances(ours: Paths, theirs: Paths) -> np.ndarray:
    """The discrete Fréchet distance of each pair of short paths, for many pairs in every step.

    Pairs of about the same length are padded alike by repeating their last points, which changes no
    distance. The recurrence then runs along the diagonals of all their tables at once.
    """
    found = np.empty(len(ours.lengths))
    widths = 4 * -(-np.maximum(ours.lengths, theirs.lengths) // 4)
    for width in np.unique(widths).tolist():
        alike = np.flatnonzero(widths == width)
        for pairs in np.array_split(
            alike, -(-len(alike) * width**2 // _CELLS_PER_BATCH)
        ):
            a = ours.padded(pairs, width)
            b = theirs.padded(pairs, width)
            squared_chords = ((a[:, None] - b) ** 2).sum(axis=-1)
            best = np.full((width + 1, width + 1, len(pairs)), np.inf)
            best[0, 0] = 0
            for diagonal in range(2 * width - 1):
                i = np.arange(max(0, diagonal - width + 1), min(diagonal + 1, width))
                j = diagonal - i
                before = np.minimum.reduce([best[i, j], best[i + 1, j], best[i, j + 1]])
                best[i + 1, j + 1] = np.maximum(before, squared_chords[i, j])
            found[pairs] = 2 * np.arcsin((np.sqrt(best[-1, -1]) / 2).clip(max=1))
    return found
