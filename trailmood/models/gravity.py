"""Doubly constrained gravity model of distance decay in travel between cities.

Expected moves are origin factor * destination factor * (1 + km) ** -decay, fitted by Poisson
maximum likelihood. Given the other parameters, an origin's factor follows from its own total, so
tasks process origins in blocks and no pair table is stored or shuffled while fitting. Only the
model is sent to executors: a few numbers per destination, although the result has a row per pair.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, zeroifnull

from trailmood.functions.geo import EARTH_RADIUS_KM, haversine_km
from trailmood.functions.polylines import angular_distances, unit_vectors
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.travel import city_moves
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.settings import n_tasks

# At this limit the model takes 40 MB and the result has a trillion pairs.
MAX_DESTINATIONS = 1_000_000

_CITY_PAIR_KEYS = ["from_city_ord", "to_city_ord"]
_CITY_COORD_COLUMNS = ["city_lat", "city_lon"]
_PAIRS_PER_BATCH = 1 << 18
_LBFGS_HISTORY_SIZE = 50
_MAX_EVALUATIONS = 2000


def fit_gravity(
    checkins: DataFrame, gazetteer: Gazetteer, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``distance_km``, ``n_moves``, ``expected_moves`` and ``decay`` for each city pair.

    Origins are cities with an outgoing move and destinations are those with an incoming move.
    Self-pairs are excluded. Expected and observed moves agree within ``tolerance`` on each origin
    total, each destination total and the total log distance.
    """
    flows = materialize(
        city_moves(checkins, gazetteer).groupBy(*_CITY_PAIR_KEYS).count(), "flows"
    )
    origins, destinations = (_totals(flows, key, gazetteer) for key in _CITY_PAIR_KEYS)
    dest_table = destinations.limit(MAX_DESTINATIONS + 1).toArrow().sort_by("city_ord")
    if len(dest_table) > MAX_DESTINATIONS:
        raise ValueError(
            f"over {MAX_DESTINATIONS} destinations make too many pairs to list"
        )
    n_blocks = min(
        math.ceil(len(dest_table) ** 2 / _PAIRS_PER_BATCH),
        n_tasks(checkins.sparkSession),
    )
    origins = materialize(origins.repartition(max(n_blocks, 1), "city_ord"), "origins")

    arrivals = dest_table["n_moves"].to_numpy()
    initial_params = np.append(np.log(arrivals), 1.0)
    model = _Model(
        dest_table["city_ord"].to_numpy(), _to_unit_vectors(dest_table), initial_params
    )
    if len(dest_table):
        observed = np.append(arrivals, -_total_log_distance(flows, gazetteer))
        model = _fit_model(model, origins, observed, tolerance)

    schema = "from_city_ord bigint, to_city_ord bigint, distance_km double, expected_moves double"
    return join_lookup(
        origins.mapInArrow(model.pairs, schema), flows, _CITY_PAIR_KEYS, "left"
    ).select(
        *_CITY_PAIR_KEYS,
        "distance_km",
        zeroifnull("count").alias("n_moves"),
        "expected_moves",
        lit(float(model.parameters[-1])).alias("decay"),
    )


@dataclass(frozen=True)
class _Model:
    """Destinations and model ``parameters``: the log destination factors, then the decay."""

    city_ords: np.ndarray
    positions: np.ndarray
    parameters: np.ndarray

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the origin-destination rows for the given batches of origins."""
        for origins, km, expected, _ in self._spread(batches):
            rows, columns = np.nonzero(origins[:, None] != self.city_ords)
            clipped_moves = expected[rows, columns].clip(np.finfo(float).tiny)
            values = [
                origins[rows],
                self.city_ords[columns],
                km[rows, columns],
                clipped_moves,
            ]
            yield pa.record_batch(
                values, [*_CITY_PAIR_KEYS, "distance_km", "expected_moves"]
            )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial sums of the log partition function's gradient, followed by its value."""
        total = np.zeros(len(self.parameters) + 1)
        for _, km, expected, log_partition in self._spread(batches):
            total += [
                *expected.sum(axis=0),
                -(expected * np.log1p(km)).sum(),
                log_partition,
            ]
        yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    def _spread(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the origins, distances, expected moves and log partition value of each block."""
        for batch in batches:
            step = math.ceil(_PAIRS_PER_BATCH / len(self.city_ords))
            for block in (
                batch.slice(offset, step) for offset in range(0, len(batch), step)
            ):
                origins = block["city_ord"].to_numpy()
                n_moves = block["n_moves"].to_numpy()
                km = EARTH_RADIUS_KM * angular_distances(
                    _to_unit_vectors(block)[:, None], self.positions
                )
                logits = self.parameters[:-1] - self.parameters[-1] * np.log1p(km)
                logits[origins[:, None] == self.city_ords] = -np.inf
                log_norms = np.logaddexp.reduce(logits, axis=1)
                expected = n_moves[:, None] * np.exp(logits - log_norms[:, None])
                yield origins, km, expected, n_moves @ log_norms


def _fit_model(
    initial: _Model, origins: DataFrame, observed: np.ndarray, tolerance: float
) -> _Model:
    """Fit by maximum likelihood, which matches the model's totals to the ``observed`` totals."""

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = replace(initial, parameters=parameters)
        sums = origins.mapInArrow(model.sums, "place bigint, part double").groupBy(
            "place"
        )
        *totals, log_partition = (
            sums.sum("part").toArrow().sort_by("place")[1].to_numpy()
        )
        return log_partition - parameters @ observed, totals - observed

    scales = np.abs(observed).clip(1e-9)
    return replace(
        initial,
        parameters=_minimize(loss_and_gradient, initial.parameters, scales, tolerance),
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS until ``abs(gradient) <= tolerance * scales``.

    ``scales`` also approximates the Hessian diagonal, so the first step is proportional fitting.
    """
    (value, grad), history, step_size = (
        objective(point),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(_MAX_EVALUATIONS):
        if (np.abs(grad) <= tolerance * scales).all():
            return point
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / scales
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step = step_size * direction
        new_value, new_grad = objective(point + step)
        if not new_value <= value + 1e-4 * (grad @ step):
            step_size /= 4
            continue
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        point = point + step
        value = new_value
        grad = new_grad
        step_size = 1.0
    raise RuntimeError("the gravity model did not converge")


def _total_log_distance(flows: DataFrame, gazetteer: Gazetteer) -> float:
    for key, prefix in zip(_CITY_PAIR_KEYS, ("from", "to")):
        with_coords = gazetteer.describe(
            flows.withColumn("city_ord", col(key)), *_CITY_COORD_COLUMNS
        )
        flows = with_coords.withColumnsRenamed(
            {c: c.replace("city", prefix) for c in _CITY_COORD_COLUMNS}
        )
    km = haversine_km("from_lat", "from_lon", "to_lat", "to_lon")
    return flows.agg(F.sum(col("count") * log1p(km))).first()[0]


def _totals(flows: DataFrame, city_key: str, gazetteer: Gazetteer) -> DataFrame:
    """Sum flows by ``city_key`` into ``n_moves`` and add each city's centre coordinates."""
    return gazetteer.describe(
        flows.groupBy(city_key).sum("count").toDF("city_ord", "n_moves"),
        *_CITY_COORD_COLUMNS,
    )


def _to_unit_vectors(cities: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unit_vectors(*[cities[name].to_numpy() for name in _CITY_COORD_COLUMNS])
