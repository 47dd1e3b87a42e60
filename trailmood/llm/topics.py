"""Unsupervised topic modeling using k-means on feature-hashed term counts (sketches).

A sketch sums the square roots of a text's term counts into 512 buckets with hash-derived signs,
which approximately preserves cosine similarity. Each language's mean direction is projected out so
that texts do not simply cluster by language. Every k-means iteration scans all documents and
collects only per-topic sums to the driver. Vectors are integer-valued, so sums are
order-independent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, struct, xxhash64
from xxhash import xxh3_64_intdigest

from trailmood.llm.batches import RaggedArray, map_texts
from trailmood.llm.corpus import text_or_empty
from trailmood.llm.terms import count_terms

_SKETCH_DIM = 512
_QUANTIZATION_SCALE = 1000
_TEXT_BYTES_PER_BATCH = 4 << 20
_VECTORS_PER_BATCH = 512
_MAX_STRATA = 255
_N_STARTS, _ROUNDS_PER_START = 10, 20
_MIN_GAIN = 0.01


@dataclass(frozen=True)
class TopicModelConfig:
    """Configuration for fitting up to ``n_topics`` topics, numbered from 0.

    ``apart_from`` is the stratification column to control for; values outside its 255 most frequent
    share one stratum. About ``n_seed_documents`` texts are sampled to initialize k-means. Ties,
    such as for a text with no terms, resolve to the lowest topic id.
    """

    n_topics: int = 8
    apart_from: str | None = "lang"
    n_seed_documents: int = 4096

    def features(self) -> Column:
        """Return a compact struct column holding each document's stratum and sketch."""

        @arrow_udf("binary")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return map_texts(_compute_sketches, texts, _TEXT_BYTES_PER_BATCH)

        stratum = (col(self.apart_from) if self.apart_from else lit(None)).cast(
            "string"
        )
        return struct(
            stratum.alias("stratum"), sketch_texts(text_or_empty()).alias("sketch")
        )

    def fit(self, docs: DataFrame, features: Column) -> Column:
        """Fit on all ``features`` of a materialized table with ``doc_id``; return a topic column."""
        features_df = docs.select(
            xxhash64("doc_id").alias("draw"), features.alias("features")
        )
        stratum_counts = (
            features_df.groupBy("features.stratum")
            .count()
            .orderBy(desc("count"), "stratum")
        )
        strata = [row.stratum for row in stratum_counts.take(_MAX_STRATA)]
        space = _TopicSpace(pa.array(strata, pa.string()))
        space = replace(
            space,
            common=_normalize_and_quantize(
                _sums(features_df, space.stratified, len(strata) + 1)[:, 1:]
            ),
        )

        stride = features_df.count() // self.n_seed_documents + 1
        sample = (
            features_df.filter(col("draw") % stride == 0)
            .toArrow()
            .sort_by("draw")["features"]
        )
        centroids = _init_centroids(
            space.vectors(sample.combine_chunks()), self.n_topics
        )
        objective, prev_objective = 0.0, -1.0
        while objective > prev_objective * (1 + _MIN_GAIN):
            sums = _sums(
                features_df, replace(space, centres=centroids).assigned, len(centroids)
            )
            centroids = _compute_centroids(sums)
            prev_objective = objective
            objective = _explained_sum_of_squares(sums)
        space = replace(space, centres=centroids)

        @arrow_udf("bigint")
        def predict_topic(batch: pa.Array) -> pa.Array:
            return pa.array(space.assigned(batch)[0])

        return predict_topic(features)


@dataclass(frozen=True)
class _TopicSpace:
    """The strata, their mean directions (``common``), and the topic centroids (``centres``)."""

    strata: pa.Array
    common: np.ndarray | None = None
    centres: np.ndarray | None = None

    def stratified(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stratum, sketch = features.flatten()
        stratum_ids = (
            pc.index_in(stratum, self.strata).fill_null(len(self.strata)).to_numpy()
        )
        return stratum_ids, RaggedArray.of_bytes(sketch).values.view("i1").reshape(
            -1, _SKETCH_DIM
        ).astype(float)

    def vectors(self, features: pa.Array) -> np.ndarray:
        stratum_ids, sketches = self.stratified(features)
        directions = self.common[stratum_ids]
        projection_coefs = np.vecdot(sketches, directions) / np.vecdot(
            directions, directions
        ).clip(1)
        return _normalize_and_quantize(
            np.rint(sketches - projection_coefs[:, None] * directions)
        )

    def assigned(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors(features)
        return _find_nearest_centroids(vectors, self.centres), vectors


def _compute_sketches(texts: pa.Array) -> pa.Array:
    counts = count_terms(texts)
    terms = counts.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64).view(np.int64)[
        counts.term
    ]
    buckets = counts.text * _SKETCH_DIM + hashes % _SKETCH_DIM
    weights = np.sqrt(counts.count)
    sums = np.bincount(
        buckets, np.copysign(np.rint(16 * weights), hashes), len(texts) * _SKETCH_DIM
    )
    sums = sums.reshape(-1, _SKETCH_DIM)
    quantized = np.rint(
        127 * sums / np.abs(sums).max(axis=1, keepdims=True).clip(1)
    ).astype(np.int8)
    return RaggedArray(
        quantized.ravel(), _SKETCH_DIM * np.arange(len(texts) + 1)
    ).to_binary()


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_SCALE
        * vectors
        / np.sqrt(np.vecdot(vectors, vectors)).clip(1)[:, None]
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.vecdot(centroids, centroids) - 2 * np.einsum("ij,kj->ik", vectors, centroids)
    ).argmin(1)


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return one row per group: the vector count followed by the element-wise sum."""
    columns = [
        np.bincount(group_ids, column, n_groups) for column in (None, *vectors.T)
    ]
    return np.stack(columns, axis=1)


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    """Return the centroids of the non-empty clusters."""
    sums = sums[sums[:, 0] > 0]
    return np.rint(sums[:, 1:] / sums[:, :1])


def _explained_sum_of_squares(sums: np.ndarray) -> float:
    """Return the part of the vectors' total squared norm explained by their cluster centroids."""
    return float((sums[:, 1:] ** 2 / sums[:, :1].clip(1)).sum())


def _sums(
    features_df: DataFrame,
    assign_groups: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_groups: int,
) -> np.ndarray:
    """Apply ``_sum_by_group`` across all rows. Each task emits one partial sum per group."""
    size = n_groups * (1 + _SKETCH_DIM)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                group_ids, vectors = assign_groups(
                    batch["features"].slice(start, _VECTORS_PER_BATCH)
                )
                sums += (
                    _sum_by_group(group_ids, vectors, n_groups).astype(np.int64).ravel()
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = features_df.select("features").mapInArrow(
        aggregate_partition, "place bigint, part bigint"
    )
    indices, totals = partial_sums.groupBy("place").sum("part").toArrow().columns
    sums = np.zeros(size)
    sums[indices.to_numpy()] = totals.to_numpy()
    return sums.reshape(n_groups, -1)


def _init_centroids(vectors: np.ndarray, n_topics: int) -> np.ndarray:
    """Return the centroids of the best of several k-means++ runs on the top, least noisy components."""
    if not vectors.any():
        return np.zeros((1, _SKETCH_DIM))
    points = np.rint(vectors @ np.linalg.eigh(vectors.T @ vectors)[1][:, -n_topics:])
    rng, runs = np.random.default_rng(0), []
    for _ in range(_N_STARTS):
        centroids = []
        distances = np.full(len(points), 5.0 * _QUANTIZATION_SCALE**2)
        while len(centroids) < n_topics and distances.any():
            centroids.append(rng.choice(points, p=distances / distances.sum()))
            distances = np.minimum(
                distances, ((points - centroids[-1]) ** 2).sum(axis=1)
            )
        for _ in range(_ROUNDS_PER_START):
            topics = _find_nearest_centroids(points, np.array(centroids))
            centroids = _compute_centroids(
                sums := _sum_by_group(topics, points, n_topics)
            )
        runs.append((_explained_sum_of_squares(sums), topics))
    return _compute_centroids(
        _sum_by_group(max(runs, key=lambda run: run[0])[1], vectors, n_topics)
    )
