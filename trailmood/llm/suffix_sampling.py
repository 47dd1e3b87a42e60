"""Sample the suffixes that must be sorted to find every duplicate window of a given length.

Each text window is assigned an anchor: its leftmost short substring with the minimum hash (a
minimizer; see Roberts et al.). The anchor depends only on the window's bytes, so identical windows
select the same offset and no duplicate is missed, while adjacent windows usually share an anchor.
With 50-byte windows, one suffix in twenty is enough to cover all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trailmood.llm.batches import RaggedArray, indices_within_rows, splitmix64_mix

_WINDOWS_PER_BATCH = 1 << 15
_POSITIONS_PER_KEY = 1 << 16
_FRAGMENT_BYTES = 4


class SuffixSampler:
    """Builds suffix records for windows of ``length`` bytes. Each record has these fields:

    - ``doc_id``, ``position``: the document and byte offset where the suffix starts.
    - ``near``, ``far``: the min and max number of bytes before the suffix that its windows start.
    - ``before``, ``suffix``: the bytes of those windows on each side of the position, zero-padded.
    - ``echo``: in periodic text, the number of additional bytes over which the same windows repeat.
    - ``alone``: whether this is a single window, partitioned by all its bytes, not by its anchor.
    """

    def __init__(self, length: int):
        if not 1 <= length <= 255:
            raise ValueError(f"windows can have 1 to 255 bytes, not {length}")
        self.length = length
        self.anchor = max(1, length // 3)
        self.reach = length - self.anchor
        self.bytes_per_record = 1 + 0.57 * self.reach
        self.record = np.dtype(
            [
                ("doc_id", "<i8"),
                ("position", "<u4"),
                ("echo", "<u4"),
                ("near", "u1"),
                ("far", "u1"),
                ("alone", "?"),
                ("before", "u1", (self.reach,)),
                ("suffix", "u1", (length,)),
            ]
        )
        self.header_bytes = self.record.itemsize - self.reach - length

    def records(
        self,
        doc_ids: np.ndarray,
        texts: RaggedArray,
        partition: int = 0,
        n_partitions: int = 1,
    ) -> Iterator[np.ndarray]:
        """Yield batches of records that together cover every text window exactly once.

        The output can be split into ``n_partitions``; identical windows always share a partition.
        """
        data, offsets = texts
        is_valid_window = np.ones(len(data) + self.length, bool)
        is_valid_window[offsets[1:, None] + np.arange(1, self.length)] = False
        is_valid_window = is_valid_window[self.length :]
        padded = np.pad(data, (self.reach, self.length + 8))
        contexts = sliding_window_view(padded, self.reach + self.length)

        for batch_start in range(0, len(data), _WINDOWS_PER_BATCH):
            valid = is_valid_window[batch_start : batch_start + _WINDOWS_PER_BATCH]
            keys = self._least_keys(padded[self.reach + batch_start :], len(valid))
            changes = (keys[1:] != keys[:-1]) | (valid[1:] != valid[:-1])
            bounds = np.flatnonzero(np.concatenate([[True], changes, [True]]))
            hashes, local_anchors = np.divmod(keys[bounds[:-1]], _POSITIONS_PER_KEY)
            mask = valid[bounds[:-1]] & (hashes % n_partitions == partition)
            starts = bounds[:-1][mask]
            ends = bounds[1:][mask]
            local_anchors = local_anchors[mask].astype(int)
            anchors = batch_start + local_anchors
            row_indices = np.searchsorted(offsets, anchors, "right") - 1

            records = np.zeros(len(anchors), self.record)
            records["doc_id"], records["position"] = (
                doc_ids[row_indices],
                anchors - offsets[row_indices],
            )
            records["near"], records["far"] = (
                local_anchors - ends + 1,
                local_anchors - starts,
            )
            self.contexts(records)[:] = contexts[anchors] * self.used_bytes(records)
            if len(records):
                yield self._fold_echoes(records)

    def routes(self, records: np.ndarray) -> np.ndarray:
        """Return each record's partitioning hash, which is equal for records sharing a window."""
        routes = hash_rows(records["suffix"][:, : self.anchor])
        routes[records["alone"]] = hash_rows(records["suffix"][records["alone"]])
        return routes

    def split_up(self, records: np.ndarray, hot_routes: np.ndarray) -> np.ndarray:
        """Explode records matching ``hot_routes`` (must be sorted) into one record per window."""
        if not len(hot_routes):
            return records
        routes = self.routes(records)
        is_hot = (
            hot_routes.take(np.searchsorted(hot_routes, routes), mode="clip") == routes
        )
        hot_records = records.compress(is_hot)
        n_windows = hot_records["far"].astype(np.int64) - hot_records["near"] + 1
        hot_records = hot_records.repeat(n_windows)
        lookback = hot_records["near"] + indices_within_rows(n_windows)

        exploded = np.zeros(len(hot_records), self.record)
        exploded["doc_id"], exploded["position"] = (
            hot_records["doc_id"],
            hot_records["position"] - lookback,
        )
        exploded["echo"], exploded["alone"] = hot_records["echo"], True
        windows = sliding_window_view(self.contexts(hot_records), self.length, axis=1)
        exploded["suffix"] = windows[np.arange(len(hot_records)), self.reach - lookback]
        return self.join([records.compress(~is_hot), exploded])

    def join(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Concatenate record arrays by copying their raw bytes."""
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.record
        )

    def as_bytes(self, records: np.ndarray) -> np.ndarray:
        """Return a view with one row of bytes per record."""
        return records.view(np.uint8).reshape(len(records), self.record.itemsize)

    def contexts(self, records: np.ndarray) -> np.ndarray:
        """Return a byte view spanning each record's ``before`` and ``suffix`` fields."""
        return self.as_bytes(records)[:, self.header_bytes :]

    def used_bytes(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of the ``contexts`` bytes covered by each record's windows."""
        offsets = np.arange(-self.reach, self.length)
        lookback = np.arange(self.reach + 1)[:, None]
        start_mask = (offsets >= -lookback).take(records["far"], axis=0)
        return start_mask & (offsets < self.length - lookback).take(
            records["near"], axis=0
        )

    def _least_keys(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the packed anchor hash and position for the first ``n_windows`` windows."""
        n_anchors = n_windows + self.reach
        keys = np.zeros(n_anchors, "<u8")
        for offset in range(0, self.anchor, 8):
            words = np.ndarray(n_anchors, "<u8", data, offset, strides=(1,))
            keys += words & np.uint64(256 ** min(8, self.anchor - offset) - 1)
            keys ^= keys >> np.uint64(29)
            keys *= np.uint64(0x9E3779B97F4A7C15)
        # Prefer anchors whose minimum-hash fragment is in the middle (open syncmers). They are
        # spaced further apart, so fewer are needed.
        n_fragments = self.anchor - _FRAGMENT_BYTES + 1
        if n_fragments > 1:
            fragments = np.ndarray(
                n_anchors + n_fragments - 1, "<u4", data, strides=(1,)
            )
            fragments = fragments * np.uint32(0x9E3779B1)
            middle_fragments = fragments[n_fragments // 2 :][:n_anchors]
            keys.view(np.uint8)[7::8] = (
                _sliding_min(fragments, n_fragments) != middle_fragments
            )
        # Store the position in the low bits so the sliding minimum breaks ties to the left.
        keys.view("<u2")[::4] = np.arange(n_anchors, dtype=np.uint16)
        return _sliding_min(keys, self.reach + 1)

    def _fold_echoes(self, records: np.ndarray) -> np.ndarray:
        """Collapse consecutive repeated records into the first, storing the extent in ``echo``."""
        period = records["far"][1:].astype(np.int64) - records["near"][1:] + 1
        positions = records["position"].astype(np.int64)
        is_repeat = np.diff(positions) == period
        for field in ("doc_id", "near", "far"):
            is_repeat &= records[field][1:] == records[field][:-1]
        candidates = np.flatnonzero(is_repeat)
        contexts = self.contexts(records)
        is_repeat[candidates] = (contexts[candidates] == contexts[candidates + 1]).all(
            axis=1
        )

        bounds = np.flatnonzero(np.concatenate([[True], ~is_repeat, [True]]))
        collapsed = records.take(bounds[:-1])
        collapsed["echo"] = positions[bounds[1:] - 1] - positions[bounds[:-1]]
        return collapsed


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8)), "<u8")
    words.view(np.uint8)[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for column in words.T:
        hashes = splitmix64_mix(hashes + column + np.uint64(1))
    return hashes
