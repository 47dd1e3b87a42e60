"""Packs documents in order into training sequences, preferring document and sentence boundaries."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from trailmood.functions.columns import long_array
from trailmood.llm.batches import (
    RaggedArray,
    rebatch_by_text_bytes,
    indices_within_rows,
)
from trailmood.llm.corpus import store
from trailmood.llm.ranges import compute_partition_offsets, sort_texts_by_id
from trailmood.llm.tokenizer import ID_TYPE, TextEncoder, BroadcastWrapper

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_TERMINATORS = tuple(".!?…。！？")
_CLOSING_PUNCTUATION = "\"')]”’»"


@dataclass(frozen=True)
class SplitCosts:
    """Penalties for ending a sequence inside a document, measured in padding tokens.

    A sentence may be truncated at any multiple of ``truncation_step`` tokens.
    """

    sentence: int = 8
    truncation: int = 40
    truncation_step: int = 32


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    max_length: int = 1024,
    costs: SplitCosts = SplitCosts(),
    tokenizer_path: str | None = None,
    run_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``max_length`` tokens, returning one row per piece.

    Each piece has ``doc_id``, ``start`` within the document, ``length``, the document's
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and token ``ids`` (32-bit
    little-endian). Sequence IDs are consecutive from 0. Concatenating the sequences in that order
    reproduces the documents in ``doc_id`` order, each followed by ``end_id``.

    The corpus is split at document boundaries into batches of about ``run_bytes`` of text,
    regardless of cluster configuration. Within each batch, the splits exactly minimise padding plus
    ``costs``. Null or empty text yields only ``end_id``. Rows with a null ID are dropped, and the
    rest are deduplicated by ID. Texts of any length are read in full, other columns are ignored,
    and empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError(f"a sequence must have room for a token, not {max_length}")
    encoder = docs.sparkSession.sparkContext.broadcast(
        BroadcastWrapper(_SentenceEncoder(tokenizer_path))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in rebatch_by_text_bytes(batches, run_bytes * 5 // 4):
            tokens = encoder.value.encode(batch["text"], end_id)
            positions, penalties = _find_split_candidates(
                tokens, encoder.value, costs, max_length
            )
            splits = np.array(
                find_optimal_splits(positions.tolist(), penalties.tolist(), max_length)
            )
            yield _build_pieces_batch(
                batch["doc_id"].to_numpy(), tokens, splits, n_sequences
            )
            n_sequences += len(splits) - 1

    pieces = sort_texts_by_id(docs, run_bytes).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )
    pieces = store(pieces.withColumn("part", spark_partition_id()), "pieces")
    partition_offset = long_array(
        compute_partition_offsets(pieces, "part", F.max("sequence_id") + 1)
    )[col("part")]
    return pieces.withColumn("sequence_id", partition_offset + col("sequence_id")).drop(
        "part"
    )


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, max_length: int = 1024
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids`` for each sequence.

    Sequences whose length is already a power of two are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    pad_bytes = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded_ids = call_function(
        "rpad", ids, (ID_TYPE.itemsize * padded_length).cast("int"), pad_bytes
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    Positions must ascend in steps of at most ``max_length``. The cost of reaching j from i is
    ``cost[i] + positions[i]`` plus terms that depend only on j, so the best i is a sliding-window
    minimum of that sum, tracked with a monotonic queue. Ties go to the later split.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[index] - positions[queue[0][1]] > max_length:
            queue.popleft()
        window_min, predecessors[index] = queue[0]
        cost = window_min + max_length - positions[index] + penalties[index]
        queue_key = cost + positions[index]
        while queue and queue[-1][0] >= queue_key:
            queue.pop()
        queue.append((queue_key, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _SentenceEncoder(TextEncoder):
    """Encoder that detects sentence boundaries: a newline, or a terminator followed by a space."""

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of sentence-ending tokens, for all tokens except the last."""
        ends_line, has_terminator, starts_with_space = self._traits.take(
            ids, axis=1, mode="clip"
        )
        return ends_line[:-1] | (has_terminator[:-1] & starts_with_space[1:])

    @cached_property
    def _traits(self) -> np.ndarray:
        token_texts = self.spellings()
        ends_line = [text.endswith("\n") for text in token_texts]
        has_terminator = [
            text.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
            for text in token_texts
        ]
        return np.array(
            [ends_line, has_terminator, [text.startswith(" ") for text in token_texts]]
        )


def _find_split_candidates(
    tokens: RaggedArray, encoder: _SentenceEncoder, costs: SplitCosts, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions and their penalties."""
    penalties = np.full(len(tokens.values) + 1, -1, np.int32)
    penalties[1:-1][encoder.ends_sentence(tokens.values)] = costs.sentence
    penalties[tokens.offsets[1:] - 1] = -1
    penalties[tokens.offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = min(costs.truncation_step, max_length)
    n_truncations = (np.diff(boundaries) - 1) // step
    truncation_points = np.repeat(boundaries[:-1], n_truncations) + step * (
        indices_within_rows(n_truncations) + 1
    )
    penalties[truncation_points] = costs.truncation
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def _build_pieces_batch(
    doc_ids: np.ndarray, tokens: RaggedArray, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    boundaries = np.union1d(splits, tokens.offsets)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    columns = {
        "doc_id": doc_ids[doc_indices],
        "start": starts - tokens.offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(tokens.offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": RaggedArray(tokens.values, boundaries).to_binary(),
    }
    return pa.record_batch(columns)
