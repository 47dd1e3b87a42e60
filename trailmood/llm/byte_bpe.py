"""Byte-level BPE using a token rank file: encodes text to token IDs and decodes IDs to bytes.

Both operations map over the input partitions without a shuffle. Each task pre-tokenizes a batch of
texts into pieces and applies BPE merges once per distinct piece (see ``merge_trees``).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BinaryType, StructField, StructType

from trailmood.llm.batches import RaggedArray, rebatch_by_text_bytes, lengths_to_offsets
from trailmood.llm.corpus import text_or_empty
from trailmood.llm.merge_trees import PairRanks, merge_pieces
from trailmood.llm.tokenizer import BroadcastWrapper

# Pre-tokenization regex for the common 50k byte-level vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers that Unicode added after version 16. tiktoken still splits them as symbols.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_IS_NEWER = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CHARACTERS).split()) + "]"
)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"

_TEXT_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_DECODE_BATCH = 512


class RankVocabulary:
    """BPE vocabulary from a rank file, read on the driver and parsed lazily once per worker.

    Each line holds a base64-encoded token and its rank, which is also its ID. Every single byte
    must be a token. When broadcast, the vocabulary is the same size as the file.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self._lines = Path(path).read_bytes()
        self._pattern = pattern

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text. Pieces already in the vocabulary skip merging."""
        pieces, text_offsets = self._split(texts)
        matched_ids = pc.index_in(pieces.dictionary, self._tokens)
        is_token = matched_ids.is_valid().to_numpy(zero_copy_only=False)
        merged = merge_pieces(
            RaggedArray.of_bytes(pieces.dictionary.filter(~is_token)), self._pairs
        )

        lengths = np.ones(len(is_token), np.int64)
        lengths[~is_token] = np.diff(merged.offsets)
        ids = np.repeat(matched_ids.fill_null(0).to_numpy(), lengths)
        ids[np.repeat(~is_token, lengths)] = merged.values
        ids_by_piece = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
            pieces.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes, or null if the list is null or has an unknown ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(masked_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts; return a flat array of byte pieces and each text's offset into it."""
        splitter = regex.compile(self._pattern)
        pieces = []
        for text, has_newer_chars in zip(
            texts, pc.match_substring_regex(texts, _IS_NEWER).to_pylist()
        ):
            if has_newer_chars:
                masked, original = pc.replace_substring_regex(
                    text, _IS_NEWER, _PLACEHOLDER_SYMBOL
                ), str(text)
                text_pieces = [
                    original[slice(*match.span())]
                    for match in splitter.finditer(str(masked))
                ]
            else:
                text_pieces = splitter.findall(text.as_py())
            pieces.append(pa.array(text_pieces, pa.binary(), from_pandas=False))
        encoded = (
            pa.chunked_array(pieces, pa.binary()).combine_chunks().dictionary_encode()
        )
        return encoded, lengths_to_offsets([len(text_pieces) for text_pieces in pieces])

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self._lines.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @cached_property
    def _pairs(self) -> PairRanks:
        return PairRanks(self._ranks)


def encode_documents(
    docs: DataFrame, vocabulary: RankVocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``, without special tokens.

    Pairs of equal rank are merged leftmost first. Null or empty text yields an empty list. All rows
    are encoded, including duplicates and null IDs. Text is never truncated, and an n-byte piece
    takes O(n log n) time. Other columns are ignored, and empty input produces an empty result.

    ``round_trip`` adds the ``decoded`` column of ``decode_documents`` without a second worker.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        BroadcastWrapper(vocabulary)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": broadcast_vocab.value.encode(batch["text"]),
            }
            if round_trip:
                columns["decoded"] = broadcast_vocab.value.decode(columns["ids"])
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, ids array<int>"
    return texts.mapInArrow(
        encode_partition, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded: DataFrame, vocabulary: RankVocabulary) -> DataFrame:
    """Decode token IDs to bytes, replacing the ``ids`` column with ``decoded``.

    The bytes are valid UTF-8 if the IDs encode a complete text. An empty list yields empty bytes; a
    null list, or one with a null or unknown ID, yields null. All rows are decoded in full, including
    duplicates. Other columns are preserved, except that an existing ``decoded`` is overwritten.
    Empty input produces an empty result.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        BroadcastWrapper(vocabulary)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE_BATCH):
                chunk = batch.slice(start, _ROWS_PER_DECODE_BATCH)
                decoded = broadcast_vocab.value.decode(chunk["ids"])
                yield pa.record_batch({"others": chunk["others"], "decoded": decoded})

    # The struct prevents column names from being parsed as expressions, and is never empty.
    passthrough = struct("*").withField("ids", lit(0)).alias("others")
    wrapped = encoded.drop("decoded").select(
        passthrough, col("ids").cast("array<int>").alias("ids")
    )
    schema = StructType(
        [wrapped.schema["others"], StructField("decoded", BinaryType())]
    )
    return (
        wrapped.mapInArrow(decode_partition, schema)
        .select("others.*", "decoded")
        .drop("ids")
    )
