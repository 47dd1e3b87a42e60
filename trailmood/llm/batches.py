"""Executor-side helpers for Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array; row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build a ragged byte array from an Arrow string or binary array that has no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return large_binary.cast(pa.binary())


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each n in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which its text reaches ``target_bytes``.

    Output boundaries are independent of the input batching. Each row counts as one extra byte.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while offsets[-1] - offsets[start] >= remaining_bytes:
            end = int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, target_bytes: int
) -> pa.Array:
    """Apply ``func`` to a non-empty array of texts in batches of about ``target_bytes``."""
    batches = rebatch_by_text_bytes([pa.record_batch({"text": texts})], target_bytes)
    return pa.concat_arrays([func(batch["text"]) for batch in batches])
