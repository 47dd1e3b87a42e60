"""Nearest-city lookup by unbounded great-circle distance. Ties go to the lowest ``city_ord``."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, get, lit, posexplode

from trailmood.functions.geo import has_valid_coordinates
from trailmood.primitives.joins import fits_broadcast, join_lookup
from trailmood.primitives.proximity import join_nearest_sites
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import materialize
from trailmood.settings import INLINE_GAZETTEER_ENTRIES


class Gazetteer:
    """Nearest-city lookup over a city table with ``city_ord``, ``lat`` and ``lon``.

    Entries with invalid coordinates are ignored. A small gazetteer is inlined in the UDF closure
    to avoid a shuffle. A larger one is searched with a grid join, with the same results.
    """

    def __init__(self, cities: DataFrame):
        self.entries = cities.filter(has_valid_coordinates())

    def require_entries(self) -> Gazetteer:
        """Return the gazetteer, or raise ``ValueError`` if it has no valid entries."""
        if self._is_empty:
            raise ValueError("the gazetteer has no entry with a valid position")
        return self

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``city_ord``, dropping rows that cannot be matched to a city."""
        return self.tag(df.filter(has_valid_coordinates() & lit(not self._is_empty)))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ``city_ord`` nearest to ``lat`` and ``lon``; null for invalid coordinates."""
        if self._inline is None:
            places = df.filter(has_valid_coordinates()).select("lat", "lon").distinct()
            nearest = self.candidates(places, 1).select("lat", "lon", "city_ord")
            with_city = join_lookup(
                df, materialize(nearest, "place-cities"), ["lat", "lon"], "left"
            )
            return with_city.select(*df.columns, "city_ord")
        return df.withColumn(
            "city_ord", get(_make_knn_udf(self._inline, 1)("lat", "lon"), 0)
        )

    def candidates(self, places: DataFrame, k: int) -> DataFrame:
        """Add ``city_rank`` and ``city_ord`` of the ``k`` entries nearest each distinct place."""
        if self._inline is not None:
            nearest = posexplode(_make_knn_udf(self._inline, k)("lat", "lon"))
            ranked = places.select("*", nearest.alias("city_rank", "city_ord"))
            return ranked.withColumn("city_rank", col("city_rank") + 1)
        sites = top_per_group(
            self.entries, ["lat", "lon"], ["city_ord"], k, "_nth"
        ).select("city_ord", col("lat").alias("site_lat"), col("lon").alias("site_lon"))
        nearest = join_nearest_sites(
            materialize(places, "places"),
            materialize(sites, "cities"),
            ["city_ord"],
            k=k,
        )
        return nearest.select(
            *places.columns, col("site_rank").alias("city_rank"), "city_ord"
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join city ``columns`` on ``city_ord``; coordinates are ``city_lat`` and ``city_lon``."""
        entries = self.entries.withColumnsRenamed(
            {"lat": "city_lat", "lon": "city_lon"}
        )
        entries = entries.select("city_ord", *columns)
        if self.travels_with_tasks:
            return df.join(broadcast(entries), "city_ord", "left")
        return join_lookup(df, entries, ["city_ord"], "left")

    @cached_property
    def travels_with_tasks(self) -> bool:
        """True if the measured size allows inlining and broadcasting, so lookups need no shuffle."""
        return self._inline is not None and fits_broadcast(self.entries)

    @property
    def _is_empty(self) -> bool:
        return self._inline is not None and self._inline.num_rows == 0

    @cached_property
    def _inline(self) -> pa.Table | None:
        """City coordinates sorted by ``city_ord``, or ``None`` if they exceed the inline limit."""
        limit = INLINE_GAZETTEER_ENTRIES.of(self.entries.sparkSession)
        head = self.entries.select("city_ord", "lat", "lon").limit(limit + 1).toArrow()
        return head.sort_by("city_ord") if head.num_rows <= limit else None


def _make_knn_udf(cities: pa.Table, k: int) -> Callable[..., Column]:
    """Build a vectorized UDF that returns the ``k`` nearest ``city_ord`` values, nearest first.

    A single-precision matrix product selects candidates, which are ranked by haversine distance.
    """
    city_ords, city_lat, city_lon = (
        cities[name].to_numpy() for name in ("city_ord", "lat", "lon")
    )
    k = min(k, len(city_ords))
    batch_size = max(1, 200_000 // max(1, len(city_ords)))
    float32_tolerance = np.float32(2e-6)

    def to_unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        phi, lam = np.radians(lat), np.radians(lon)
        components = [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
        return np.stack(components, axis=1).astype(np.float32)

    city_vectors = np.ascontiguousarray(to_unit_vectors(city_lat, city_lon).T)

    def find_nearest(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        similarity = to_unit_vectors(lat, lon) @ city_vectors
        kth_largest = (
            similarity.max(axis=1)
            if k == 1
            else np.partition(similarity, -k, axis=1)[:, -k]
        )
        candidates = np.flatnonzero(
            similarity >= kth_largest[:, None] - float32_tolerance
        )
        row_idx, city_idx = np.divmod(candidates, len(city_ords))
        lat_term = np.sin(np.radians(city_lat[city_idx] - lat[row_idx]) / 2) ** 2
        lon_term = np.sin(np.radians(city_lon[city_idx] - lon[row_idx]) / 2) ** 2
        haversine = (
            lat_term
            + np.cos(np.radians(lat[row_idx]))
            * np.cos(np.radians(city_lat[city_idx]))
            * lon_term
        )
        by_row_then_distance = city_idx[np.lexsort((haversine, row_idx))]
        row_starts = np.searchsorted(row_idx, np.arange(len(lat)))
        return city_ords[by_row_then_distance[row_starts[:, None] + np.arange(k)]]

    @arrow_udf("array<bigint>")
    def nearest_cities(lat: pa.Array, lon: pa.Array) -> pa.Array:
        lat = lat.to_numpy(zero_copy_only=False)
        lon = lon.to_numpy(zero_copy_only=False)
        is_valid = (np.abs(lat) <= 90) & (np.abs(lon) <= 180) & (k > 0)
        lat, lon = lat[is_valid], lon[is_valid]
        nearest = np.empty((len(lat), k), np.int64)
        for start in range(0, len(lat), batch_size):
            batch = slice(start, start + batch_size)
            nearest[batch] = find_nearest(lat[batch], lon[batch])
        offsets = np.concatenate([[0], np.cumsum(is_valid) * k]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, nearest.ravel())

    return nearest_cities
