"""Tests that sequence packing matches the brute-force optimum and keeps all tokens in order."""

from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    library_tokenizer,
    generate_text,
    encode_text,
    unpack_token_ids,
)
from trailmood.llm import queries
from trailmood.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = dict(zip(positions, [0, *[penalty for _, penalty in segments]]))

    def compute_cost(splits):
        return sum(
            6 - (b - a) + penalties[b] if b - a <= 6 else 10**6
            for a, b in pairwise(splits)
        )

    interior = positions[1:-1]
    candidates = [
        c for n in range(len(interior) + 1) for c in combinations(interior, n)
    ]
    actual = find_optimal_splits(positions, list(penalties.values()), 6)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *splits, positions[-1]]) for splits in candidates
    )


def test_sequences_end_at_sentence_boundaries_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    docs = documents(
        spark, ["We go home. You stay here. They run off.", "It is very late."]
    )
    packed_df = pack_documents(docs, end_id=50256, max_length=12)
    first, second = sorted(
        build_padded_sequences(packed_df, pad_id=7, max_length=12).collect()
    )
    assert (
        library_tokenizer().decode(unpack_token_ids(first.ids))
        == "We go home. You stay here."
    )
    remaining_ids = encode_text(" They run off.", 50256) + encode_text(
        "It is very late.", 50256
    )
    assert (second.n_tokens, second.offsets, unpack_token_ids(second.ids)) == (
        11,
        [0, 5],
        [*remaining_ids, 7],
    )


@pytest.mark.parametrize("max_length", [20, 1024])
def test_chunks_reconstruct_documents_in_order_regardless_of_partitioning(
    spark, max_length
):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(i, 7 * i) for i in range(60)]]
    options = {"end_id": 0, "max_length": max_length, "run_bytes": 30_000}
    packed_df = pack_documents(documents(spark, texts), **options)
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_documents(documents(spark, texts, 7), **options)
    )

    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert chunks == sorted(chunks, key=lambda chunk: (chunk.doc_id, chunk.start))
    expected = [encode_text(text, 0) for text in texts]
    actual = [[] for _ in texts]
    seq_lengths = [0] * (chunks[-1].sequence_id + 1)
    for chunk in chunks:
        assert (chunk.start, chunk.offset) == (
            len(actual[chunk.doc_id]),
            seq_lengths[chunk.sequence_id],
        )
        assert (chunk.doc_tokens, 4 * chunk.length) == (
            len(expected[chunk.doc_id]),
            len(chunk.ids),
        )
        actual[chunk.doc_id] += unpack_token_ids(chunk.ids)
        seq_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected
    assert 0 < min(seq_lengths) <= max(seq_lengths) <= max_length


def test_query_padding_is_under_two_percent(spark, data_root):
    chunks = queries.packed_sequences(spark, str(data_root / "sf0.01")).collect()
    n_sequences = len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.98 * 1024 * n_sequences
