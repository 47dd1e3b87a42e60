"""Test segment-tree BPE merging against a naive reference, and text encoding against tiktoken."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, collect_by_id, documents
from trailmood.llm import queries
from trailmood.llm.batches import RaggedArray
from trailmood.llm.byte_bpe import (
    SPLIT_PATTERN,
    RankVocabulary,
    decode_documents,
    encode_documents,
)
from trailmood.llm.merge_trees import PairRanks, merge_pieces

RANK_FILE = Path(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def load_tiktoken_encoder(path=RANK_FILE):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def write_ranks(path, tokens):
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    ]
    path.write_bytes(b"".join(lines))
    return path


def reference_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("n_pieces", [20, 2000], ids=["alone", "in-step"])
@pytest.mark.parametrize("seed", range(3))
def test_merge_pieces_matches_reference_with_random_ranks(seed, n_pieces):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)}
    )
    tokens += SINGLE_BYTES
    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [
        bytes(rng.choices(b"aabc", k=rng.randint(0, 70))) for _ in range(n_pieces)
    ]
    ids, offsets = merge_pieces(
        RaggedArray.of_bytes(pa.array(pieces)), PairRanks(ranks)
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging(tmp_path):
    vocabulary = RankVocabulary(
        write_ranks(tmp_path / "ranks", [*SINGLE_BYTES, b"aa", b"xyz"])
    )
    actual = vocabulary.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist()
    assert actual == [[256, 97], [257], [*b"xyzz"]]


def test_pretokenization_matches_tiktoken_across_code_points(tmp_path):
    # Any byte merges with these three, unless the split pattern separates them.
    pairs = [first + byte for first in (b"a", b"1", b"!") for byte in SINGLE_BYTES]
    path = write_ranks(tmp_path / "ranks", SINGLE_BYTES + pairs)
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{c}1{c}!{c}" for c in chars[i : i + 64]) for i in range(0, 2**18, 64)
    ]
    actual = RankVocabulary(path).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(load_tiktoken_encoder(path), texts))


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(0)
    parts = [*" \n\t\x1c\x85\u00a0'stré汉😀٣1.", "  ", "'ll", "the", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        "".join(rng.choices("汉字语言文", k=30_000)),
        " " * 9000,
    ]
    vocabulary = RankVocabulary(RANK_FILE)
    encode = load_tiktoken_encoder()
    encoded_df = encode_documents(documents(spark, texts), vocabulary)
    decoded_df = decode_documents(
        encoded_df.withColumn("kept_ids", encoded_df.ids), vocabulary
    )
    assert collect_by_id(decoded_df, "kept_ids", "decoded") == {
        doc_id: (encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_unknown_ids_decode_to_null_and_extra_columns_are_preserved(spark, tmp_path):
    vocabulary = RankVocabulary(write_ranks(tmp_path / "ranks", SINGLE_BYTES))
    extra_columns = [name for name in CLASHING_NAMES if name != "ids"]
    id_lists = [[104, 0xC3], [], None, [104, None], [256], [-1]]
    rows = [(doc_id, ids, "old", *extra_columns) for doc_id, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame(
        rows, ["doc_id", "ids", "decoded", *extra_columns]
    )
    decoded_df = decode_documents(encoded_df, vocabulary)
    assert collect_by_id(decoded_df, "decoded") == dict(
        enumerate([b"h\xc3", b"", None, None, None, None])
    )
    assert list(decoded_df.first()[1:-1]) == decoded_df.columns[1:-1] == extra_columns


def test_token_round_trip_query_digests_match_tiktoken(spark, data_root):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode, expected = load_tiktoken_encoder(), {}
    for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        ids = encode(text := row["text"] or "")
        expected[row["doc_id"]] = (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
    result_df = queries.token_round_trip(spark, str(data_root / "sf0.01"))
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
