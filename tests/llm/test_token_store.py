"""Test token IDs against the tokenizer library, and round trips through the codec and store."""

import io
import os
import pickle
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    library_tokenizer,
    generate_text,
    encode_text,
    unpack_token_ids,
)
from trailmood.llm import queries
from trailmood.llm.addressable_codes import AddressableCodes, encode
from trailmood.llm.batches import RaggedArray
from trailmood.llm.token_store import Segment, TokenStore, write_token_store
from trailmood.llm.tokenizer import TextEncoder, BroadcastWrapper


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"aZs't 1.!\n\t\r\x0b\x0c\x1c\x85\xa0é×汉😀\0",
        "'ll",
        "'re",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5000)]
    texts += filter(None, EDGE_CASE_TEXTS)
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 2)
    expected = library_tokenizer(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
        [*e.ids, 2] for e in expected
    ]


def test_broadcast_encoder_works_without_package_installed():
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules['trailmood'] = None; "
        "print(*pickle.load(sys.stdin.buffer).encode(pyarrow.array(['two words']), 2).values)"
    )
    payload = pickle.dumps(BroadcastWrapper(TextEncoder()))
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=payload
    )
    assert list(map(int, stdout.split())) == encode_text("two words", 2)


def test_empty_texts_encode_to_end_ids_only():
    ids, offsets = TextEncoder().encode(pa.array(["", ""]), 2)
    assert (ids.tolist(), offsets.tolist()) == ([2, 2], [0, 1, 2])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_codec_round_trips_uint32_values(values):
    codes = AddressableCodes(encode(np.array(values, np.uint32)))
    assert codes.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_codec_compresses_skewed_values_and_supports_random_access():
    rng = np.random.default_rng(0)
    values = np.minimum(rng.zipf(1.3, 400_000), 50_000).astype(np.uint32)
    encoded = encode(values)
    positions = rng.integers(0, len(values), 50_000)
    assert len(encoded) < 1.2 * len(values)
    assert np.array_equal(AddressableCodes(encoded).take(positions), values[positions])
    with pytest.raises(IndexError):
        AddressableCodes(encoded).take([len(values)])


def test_multi_segment_store_contains_all_tokens_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(i, 200) for i in range(60)]]
    texts = dict(
        zip(random.Random(0).sample(range(-(2**62), 2**62, 2**50), len(texts)), texts)
    )
    path = tmp_path / "token store"
    write_token_store(
        documents(spark, texts.items()), str(path), end_id=2, segment_bytes=20_000
    )
    # Simulate an orphaned segment file left by a failed task.
    (path / "segments" / "00000-00000-lost.dac").write_bytes(b"TOKD")
    store = TokenStore(spark, str(path))
    assert store.manifest.count() > 3

    stream, docs_by_id = [], collect_by_id(
        store.documents(), "start", "n_tokens", "ids"
    )
    for doc_id in sorted(texts):
        ids, (start, n_tokens, packed_ids) = encode_text(
            texts[doc_id], 2
        ), docs_by_id.pop(doc_id)
        assert (start, n_tokens, unpack_token_ids(packed_ids)) == (
            len(stream),
            len(ids),
            ids,
        )
        stream += ids
    assert not docs_by_id

    valid_positions = [
        0,
        0,
        len(stream) - 1,
        *random.Random(1).sample(range(len(stream)), 300),
    ]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*valid_positions, -1, len(stream), None]], "position long"
    )
    assert collect_sorted_tuples(store.tokens_at(positions_df)) == sorted(
        (p, stream[p]) for p in valid_positions
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["again"]), str(path), end_id=2)


def test_stored_token_ids_reports_offsets_counts_and_checksums(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")
    expected, start = {}, 0
    for row in table.to_pylist():
        ids = np.array(encode_text(row["text"], 2), "<u4")
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    result = queries.stored_token_ids(spark, str(data_root / "sf0.001"))
    assert collect_by_id(result, "start", "n_tokens", "ids_crc32") == expected


def test_remote_token_lookup_reads_only_a_few_pages(tmp_path):
    class CountingFile(io.BytesIO):
        n_bytes = 0

        def read(self, size):
            self.n_bytes += size
            return super().read(size)

    rng = np.random.default_rng(0)
    ids = np.minimum(rng.zipf(1.2, 3_000_000), 50_000).astype("<u4")
    path = tmp_path / "segment.dac"
    Segment.write(
        path.as_uri(), np.arange(30_000), RaggedArray(ids, np.arange(30_001) * 100)
    )
    remote_file = CountingFile(path.read_bytes())
    position = 2_000_000 + ids[2_000_000:].argmax()
    segment = Segment(pa.PythonFile(remote_file, mode="r"))
    assert segment.codes.take([position]).tolist() == [50_000]
    assert remote_file.n_bytes < 0.03 * path.stat().st_size
    assert (
        np.array_equal(segment.read(0, len(ids)), ids) and segment.doc_ids[-1] == 29_999
    )
    assert remote_file.n_bytes <= path.stat().st_size


def test_output_path_unreachable_from_tasks_fails_before_reading_input(
    spark, tmp_path, monkeypatch
):
    unreachable_uri = (tmp_path / "not-mounted").as_uri()
    monkeypatch.setattr(
        "trailmood.llm.token_store._segment_folder", lambda *_: unreachable_uri
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "raise_error('read') AS text"
    )
    with pytest.raises(Exception, match="cannot reach"):
        write_token_store(unreadable_df, str(tmp_path / "store"), end_id=2)
