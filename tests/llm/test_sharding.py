"""Tests for Hilbert curve indexing, shard balance, and shard pruning."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from trailmood.llm import queries
from trailmood.llm.sharding import assign_shards, hilbert_index, compute_shard_stats


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return slots


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    cells_df = spark.createDataFrame(list(product(range(2**bits), repeat=n_axes)))
    index = hilbert_index([col(name) for name in cells_df.columns], bits)
    path = sorted(map(tuple, cells_df.select(index, "*").collect()))
    assert [step[0] for step in path] == list(range(len(path)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_query_balances_bytes_across_40_shards(spark, data_root):
    rows = queries.hilbert_shards(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1000))
    assert sorted(slots_by_shard(rows)) == list(range(40))
    mean_shard_size = sum(row.size for row in rows) / 40
    max_doc_size = max(row.size for row in rows)
    for shard in range(40):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - mean_shard_size)
            <= max_doc_size
        )


def test_filter_on_either_dimension_prunes_most_shards_despite_skew(spark):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randint(1, 400), None, f"s{rng.randrange(40):02}")
        for n in range(2000)
    ]
    rows += [(n, "x" * 200, None, "s20") for n in range(2000, 3001)]
    dimensions = ["source", "n_chars"]
    options = {"dimensions": dimensions, "balance": "rows", "range_bytes": 50_000}
    sharded_df = assign_shards(documents(spark, rows), 64, **options)
    assert {len(slots) for slots in slots_by_shard(sharded_df.collect()).values()} == {
        46,
        47,
    }
    bounds = compute_shard_stats(sharded_df, dimensions).collect()
    assert sum(b.source.min <= "s07" <= b.source.max for b in bounds) <= 16
    assert sum(b.n_chars.min <= 333 <= b.n_chars.max for b in bounds) <= 16


def test_oversized_document_does_not_cause_empty_shards(spark):
    sharded_df = assign_shards(
        documents(spark, ["a", "b" * 100_000, None, "c", "d", "e"]), 5
    )
    assert sorted(slots_by_shard(sharded_df.collect())) == [0, 1, 2, 3, 4]


def test_shards_are_contiguous_ranges_of_reference_hilbert_curve(spark):
    curve = [(0, 0)]
    for half in (1, 2, 4):
        curve = [
            *[(y, x) for x, y in curve],
            *[(x, y + half) for x, y in curve],
            *[(x + half, y + half) for x, y in curve],
            *[(2 * half - 1 - y, half - 1 - x) for x, y in curve],
        ]
    rows = [(index, "same size", f"s{x}", 10**y) for index, (x, y) in enumerate(curve)]
    docs = spark.createDataFrame(
        rows[::-1], "doc_id long, text string, a string, b long"
    )
    sharded_df = assign_shards(docs, 16, dimensions=["a", "b"], bits=3)
    assert collect_by_id(sharded_df, "shard", "slot") == {
        index: divmod(index, 4) for index in range(64)
    }


def test_query_reports_size_and_checksum_of_each_stored_text(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    actual = collect_by_id(
        queries.hilbert_shards(spark, str(tmp_path)), "size", "text_crc32"
    )
    assert actual == {
        n: (len(data) + 16, zlib.crc32(data)) for n, data in enumerate(encoded_texts)
    }
