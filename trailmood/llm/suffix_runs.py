"""Sorted runs of suffix records: sorting, front coding, merging and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from trailmood.llm.batches import lengths_to_offsets
from trailmood.llm.loser_tree import merge_runs
from trailmood.llm.suffix_sampling import SuffixSampler

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])


@dataclass(frozen=True)
class SuffixRun:
    """Records sorted by suffix, with their longest common prefix (LCP) array in ``shared``.

    After decoding or merging, the bytes that each suffix shares with the previous one are missing
    until ``restored`` is called.
    """

    sampler: SuffixSampler
    records: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(cls, sampler: SuffixSampler, records: np.ndarray) -> SuffixRun:
        """Build a run from unsorted records."""
        order = pc.sort_indices(_to_binary_array(records["suffix"])).to_numpy()
        return cls.of_sorted(sampler, records.take(order))

    @classmethod
    def of_sorted(cls, sampler: SuffixSampler, records: np.ndarray) -> SuffixRun:
        """Build a run from already sorted records with their prefixes intact."""
        mismatches = np.ones((len(records), sampler.length + 1), bool)
        np.not_equal(
            records["suffix"][1:], records["suffix"][:-1], out=mismatches[1:, :-1]
        )
        return cls(sampler, records, mismatches.argmax(axis=1).astype(np.uint8))

    @classmethod
    def merge(cls, runs: Sequence[SuffixRun]) -> SuffixRun:
        """Merge sorted runs into one using a loser tree."""
        sampler = runs[0].sampler
        records = sampler.join([run.records for run in runs])
        lcp = np.concatenate([run.shared for run in runs])
        run_starts = lengths_to_offsets([len(run.records) for run in runs]).tolist()
        order, lcp = merge_runs(
            np.ascontiguousarray(records["suffix"]), lcp, run_starts
        )
        return cls(sampler, records.take(order), lcp)

    def front_coded(self) -> bytes:
        """Serialize and compress the run, omitting shared prefixes and unused bytes."""
        sampler = self.sampler
        compressor = zstandard.ZstdCompressor(level=1)
        headers = sampler.as_bytes(self.records)[:, : sampler.header_bytes]
        metadata = compressor.compress(np.vstack([self.shared, headers.T]).tobytes())
        text = compressor.compress(
            sampler.contexts(self.records)[self._bytes_sent()].tobytes()
        )
        return len(metadata).to_bytes(4, "little") + metadata + text

    @classmethod
    def decode(cls, sampler: SuffixSampler, encoded: bytes) -> SuffixRun:
        """Deserialize a run from the output of ``front_coded``."""
        text_start = 4 + int.from_bytes(encoded[:4], "little")
        metadata, text = (
            np.frombuffer(zstandard.decompress(frame), np.uint8)
            for frame in (encoded[4:text_start], encoded[text_start:])
        )
        metadata = metadata.reshape(1 + sampler.header_bytes, -1)
        run = cls(sampler, np.zeros(metadata.shape[1], sampler.record), metadata[0])
        sampler.as_bytes(run.records)[:, : sampler.header_bytes] = metadata[1:].T
        sampler.contexts(run.records)[run._bytes_sent()] = text
        return run

    def restored(self) -> SuffixRun:
        """Return a copy of the run with all shared prefixes restored."""
        records = self.sampler.join([self.records])
        missing = np.arange(len(self.records))
        for depth, column in enumerate(records["suffix"].T):
            # Forward-fill this byte into each block of consecutive rows that are missing it.
            missing = missing[self.shared[missing] > depth]
            is_block_start = self.shared[missing - 1] <= depth
            column[missing] = column[
                np.maximum.accumulate((missing - 1) * is_block_start)
            ]
        return SuffixRun(self.sampler, records, self.shared)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of duplicate windows and a mask of the records to keep.

        A window is a duplicate if it also occurs in this run under a smaller document id. A record
        is kept if any of its windows is a first occurrence. Two windows starting ``lookback`` bytes
        before their suffixes are equal if those bytes match and the suffixes' common prefix, known
        from the sort order, covers the rest of the window.
        """
        length = self.sampler.length
        max_lookback = self.sampler.reach
        near, far, doc_ids = (
            self.records[field].copy() for field in ("near", "far", "doc_id")
        )
        max_lcp = np.maximum(self.shared, np.roll(self.shared, -1))
        n_duplicates, nearest, farthest = np.zeros((3, len(near)), np.int64)

        rows = np.arange(len(near))
        for lookback in reversed(range(max_lookback + 1)):
            rows = rows[max_lcp[rows] >= length - lookback]
            prefix_groups = np.cumsum(
                self.shared[rows] < length - lookback, dtype=np.int32
            )
            window_indices = np.flatnonzero(
                (near[rows] <= lookback) & (lookback <= far[rows])
            )
            candidates = rows[window_indices]
            keys = [
                prefix_groups[window_indices].view(np.uint8).reshape(-1, 4),
                self.records["before"][candidates, max_lookback - lookback :],
            ]
            group_ids = (
                _to_binary_array(np.hstack(keys)).dictionary_encode().indices.to_numpy()
            )
            min_doc_ids = np.full(len(candidates), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
            duplicates = candidates[doc_ids[candidates] > min_doc_ids[group_ids]]
            farthest[duplicates] = np.maximum(farthest[duplicates], lookback)
            nearest[duplicates] = lookback
            n_duplicates[duplicates] += 1

        # A record's windows overlap, so its duplicate windows form a single span.
        rows = np.flatnonzero(n_duplicates)
        spans = np.empty(len(rows), SPAN_DTYPE)
        positions = self.records["position"][rows]
        spans["doc_id"], spans["start"] = doc_ids[rows], positions - farthest[rows]
        spans["end"] = positions - nearest[rows] + length + self.records["echo"][rows]
        return spans, n_duplicates <= far - near

    def _bytes_sent(self) -> np.ndarray:
        offsets = np.arange(-self.sampler.reach, self.sampler.length)
        unshared_masks = (offsets < 0) | (
            offsets >= np.arange(self.sampler.length + 1)[:, None]
        )
        return self.sampler.used_bytes(self.records) & unshared_masks.take(
            self.shared, axis=0
        )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, data])
