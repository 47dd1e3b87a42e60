"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.corpora import collect_by_id, reference_components
from trailmood.llm.embedding_dedup import block_count, find_embedding_duplicates
from trailmood.llm.int8_tiles import find_candidate_pairs, quantise, l2_normalize
from trailmood.llm.sphere_cells import select_centroids, place


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def run_embedding_dedup(
    spark, rows, schema="vec_id long, embedding array<double>", **options
):
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, schema), **options
    )
    return collect_by_id(result_df, "n_links", "component_id", "kept", key="vec_id")


@pytest.mark.parametrize("n_dimensions", [3, 64, 1100])
def test_candidate_pairs_include_all_matches_and_prune_dissimilar_pairs(n_dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.standard_t(3, (400, n_dimensions))
    vectors = np.vstack(
        [
            vectors,
            [make_vector_at_cosine(vector, 0.95 + 1e-9, rng) for vector in vectors],
        ]
    )
    quantised = quantise(vectors)
    similarities = cosine_similarity_matrix(vectors)
    candidates = [
        pair
        for a, b in find_candidate_pairs(quantised, quantised, 0.95)
        for pair in zip(a, b)
    ]
    assert len(candidates) == len(set(candidates))
    assert set(zip(*np.nonzero(np.triu(similarities >= 0.95, 1)))) <= set(candidates)
    assert min(similarities[pair] for pair in candidates) > 0.8


@pytest.mark.parametrize("block_vectors", [8192, 90])
def test_matches_brute_force_with_dense_clusters_chains_and_near_threshold_pairs(
    spark, block_vectors
):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(150, 32)))
    vectors += [
        make_vector_at_cosine(v, 0.95 + rng.choice([-1e-9, 1e-9]), rng) * 7
        for v in vectors[:80]
    ]
    vectors += [vectors[100]] * 60 + [
        make_vector_at_cosine(vectors[100], 0.975, rng) for _ in range(150)
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.96, rng))
    vectors = rng.permutation(vectors)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_components(
        range(len(vectors)), list(zip(*np.nonzero(adjacency)))
    )
    assert run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), block_vectors=block_vectors
    ) == {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    }


def test_zero_and_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows = [(*row, 5, 5) for row in [*rows, rows[-2], (None, [1.0, 1.0])]]
    actual = run_embedding_dedup(
        spark, rows, "vec_id long, embedding array<double>, node int, n_links int"
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(12), 22]}
    assert actual == singletons | {20: (1, 20, True), 21: (1, 20, False)}


def test_within_option_restricts_comparisons_to_same_group(spark):
    rows = [
        (n, [1.0, n // 2 / 100], label) for n, label in enumerate([1, None, 1, None, 2])
    ]
    schema = "vec_id long, embedding array<double>, label int"
    actual = run_embedding_dedup(spark, rows, schema, within=col("label"))
    assert [actual[n][:2] for n in range(5)] == [(1, 0), (1, 1), (1, 0), (1, 1), (0, 4)]


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_dedup(spark, []) == {}


def test_block_size_grows_before_block_count_within_memory_limit(spark):
    shapes = [
        (100, 64),
        (40_000, 64),
        (200_000, 64),
        (800_000, 64),
        (10**7, 64),
        (8192, 4096),
    ]
    counts = [
        block_count(lit(n), lit(n_dimensions), 8, 8192, 1 << 23)
        for n, n_dimensions in shapes
    ]
    assert spark.range(1).select(array(*counts)).first()[0] == [1, 5, 8, 8, 96, 5]


@pytest.mark.parametrize(
    "n_dimensions, threshold", [(3, 0.95), (64, 0.95), (16, 0.5), (8, -0.2)]
)
def test_cross_cell_match_replicates_one_vector_to_the_other_cell(
    n_dimensions, threshold
):
    rng = np.random.default_rng(0)
    left = l2_normalize(rng.normal(size=(3000, n_dimensions)))
    right = np.array([make_vector_at_cosine(vector, threshold, rng) for vector in left])
    a, b = (place(side, left[:200], threshold) for side in (left, right))
    left_replicas, right_replicas = (
        set(zip(side.visitor, side.cell)) for side in (a, b)
    )
    cross_cell_indices = np.flatnonzero(a.home != b.home)
    assert len(cross_cell_indices) > 500
    assert all(
        (n, b.home[n]) in left_replicas or (n, a.home[n]) in right_replicas
        for n in cross_cell_indices
    )


def test_clustered_vectors_need_few_comparisons_and_unclustered_vectors_use_one_cell():
    rng = np.random.default_rng(0)
    cluster_centres = rng.normal(size=(50, 64))
    unit_vectors = l2_normalize(
        rng.choice(cluster_centres, 20_000) + rng.normal(size=(20_000, 64))
    )
    centroids, _ = select_centroids(unit_vectors[:2240], 200_000, 140, 100_000, 0.95)
    assignments = place(unit_vectors, centroids, 0.95)
    cell_sizes = np.bincount(assignments.home)
    n_comparisons = (
        cell_sizes[assignments.home].sum() / 2 + cell_sizes[assignments.cell].sum()
    )
    assert n_comparisons < 0.1 * len(unit_vectors) ** 2 / 2

    unclustered_vectors = l2_normalize(rng.normal(size=(800, 1024)))
    assert len(select_centroids(unclustered_vectors, 200_000, 50, 8000, 0.95)[0]) == 1


def test_edges_are_counted_once_when_dense_vectors_span_many_cells(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 5))
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    actual = run_embedding_dedup(
        spark, list(enumerate(vectors.tolist())), block_vectors=200
    )
    assert [actual[n][0] for n in range(len(vectors))] == adjacency.sum(axis=1).tolist()
