"""Tests that results are unchanged after task failures and shuffle recomputation."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.outages import lost_executors
from trailmood.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passage_removal,
        queries.stored_token_ids,
        queries.exact_copies,
        queries.hilbert_shards,
        queries.packed_sequences,
        queries.near_duplicate_groups,
        queries.source_mixture,
        queries.document_languages,
        queries.similar_embeddings,
        queries.document_secrets,
        queries.benchmark_matches,
        queries.infilling_examples,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = Counter(query(spark, data_dir).collect())
    with lost_executors(spark):
        actual = Counter(query(spark, data_dir).collect())
    assert actual == expected
