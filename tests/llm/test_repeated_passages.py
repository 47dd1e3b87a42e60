"""Tests for passage removal against a brute-force reference, and for its merge sort components."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from trailmood.llm import queries
from trailmood.llm.batches import RaggedArray, lengths_to_offsets
from trailmood.llm.loser_tree import merge_runs
from trailmood.llm.repeated_passages import remove_repeated_passages
from trailmood.llm.suffix_runs import SuffixRun
from trailmood.llm.suffix_sampling import SuffixSampler


def reference_passage_removal(texts, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        windows = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (len(data), sum(removal_mask), spans, retained_bytes)
    return results


def run_passage_removal(spark, texts, **options):
    result_df = remove_repeated_passages(documents(spark, texts), **options)
    return collect_by_id(result_df, "n_bytes", "n_removed", "spans", "kept")


def make_sorted_run(sampler, texts):
    batches = sampler.records(
        np.arange(len(texts)), RaggedArray.of_bytes(pa.array(texts))
    )
    return SuffixRun.sort(sampler, sampler.join(list(batches)))


def reference_lcp_array(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(spark):
    passage = generate_text(1, 30)[:50]
    texts = [
        (5, f"<{passage}>"),
        (-3, passage),
        (9, f"{passage[:49]}#"),
        (7, passage * 2),
    ]
    assert run_passage_removal(spark, texts) == {
        -3: (50, 0, [], passage.encode()),
        5: (52, 50, [(1, 51)], b"<>"),
        7: (100, 100, [(0, 100)], b""),
        9: (50, 0, [], f"{passage[:49]}#".encode()),
    }


@pytest.mark.parametrize(
    "sizes", [{}, {"run_records": 400, "fan_out": 4}], ids=["one", "three"]
)
def test_matches_brute_force_at_any_merge_depth(spark, sizes):
    rng = random.Random(0)
    source = generate_text("source", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b" + "a" * 70 + "b",
        "ab " * 17,
        "\0" * 60,
        "\0" * 80,
        EDGE_CASE_TEXTS[-1][9:],
    ]
    for i in range(450):
        start = rng.randrange(len(source))
        passage = (
            source[:120] if i % 3 == 0 else source[start : start + rng.randint(40, 90)]
        )
        texts.append(generate_text(i, 8, "de") + passage + generate_text(i, 8, "fr"))
    texts = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert run_passage_removal(spark, texts, **sizes) == reference_passage_removal(
        texts, 50
    )


@pytest.mark.parametrize("length", [1, 12])
def test_matches_brute_force_with_custom_min_bytes_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        (n, "".join(rng.choices("a\0", [4, 1], k=rng.randint(0, 90))))
        for n in range(150)
    ]
    assert run_passage_removal(
        spark, texts, min_bytes=length, run_records=200
    ) == reference_passage_removal(texts, length)


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = reference_passage_removal(zip(table["doc_id"], table["text"]), 50)
    result_df = queries.repeated_passage_removal(spark, str(data_root / "sf0.001"))
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, n_removed, spans, retained_bytes) in expected.items()
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=5, max_size=5)), min_size=1, max_size=9)
)
def test_loser_tree_merges_without_reading_common_prefixes(runs):
    runs = [sorted(text.encode() for text in run) for run in runs]
    strings = [string for run in runs for string in run]
    lcps = [lcp for run in runs for lcp in reference_lcp_array(run)]
    rows = np.frombuffer(bytearray(b"".join(strings)), np.uint8).reshape(-1, 5)
    # Overwrite the prefix bytes that front coding omits with random values.
    prefix_mask = np.arange(5) < np.array(lcps)[:, None]
    rows[prefix_mask] = np.random.default_rng(0).integers(0, 256, prefix_mask.sum())
    run_starts = lengths_to_offsets([len(run) for run in runs]).tolist()
    order, merged_lcps = merge_runs(rows, np.array(lcps, np.uint8), run_starts)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == sorted(strings)
    assert merged_lcps.tolist() == reference_lcp_array(sorted(strings))


def test_front_coding_round_trips():
    sampler = SuffixSampler(50)
    run = make_sorted_run(
        sampler, [generate_text(i % 5, 300) + "\0" * i for i in range(20)]
    )
    decoded = SuffixRun.decode(sampler, run.front_coded()).restored()
    assert decoded.records.tobytes() == run.records.tobytes()


def test_duplicate_and_periodic_texts_leave_few_unresolved_records():
    sampler = SuffixSampler(50)
    text = generate_text(0, 100)
    _, is_unresolved = make_sorted_run(sampler, [text] * 50).repeats()
    assert is_unresolved.sum() == len(make_sorted_run(sampler, [text]).records)
    assert len(make_sorted_run(sampler, ["-=" * 500_000]).records) < 100
