"""Directly addressable codes (Brisaboa, Ladra and Navarro): compact integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every
value, level 1 the second chunk of those that have one, and so on. Each level has a bitmap of
continuation bits. A value's rank (the number of set bits before it) is its index in the next level.

Binary layout (little-endian, with every array padded to a multiple of eight bytes)::

    u64 number of levels
    per level: u64 chunk width, u64 number of chunks
    per level: the bit-packed chunks, followed by eight bytes of padding
               except the last level: u64[] bitmap, u64[] rank of each 1024-word superblock (span),
                                      u16[] rank of each word relative to its superblock
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trailmood.llm.paged_files import Items, Source, view_items, read_items

_SPAN_WORDS = 1024
_VALUES_PER_BATCH = 1 << 16
_BITS_PER_FLAG = 1 + 16 / 64


class _Level(NamedTuple):
    width: int
    chunks: Items
    bitmap: Items | None = None
    span_ranks: Items | None = None
    word_ranks: Items | None = None


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values using the chunk widths that minimize the encoded size."""
    widths = _optimal_bit_widths(values)
    header, arrays = [len(widths)], []
    for level, width in enumerate(widths):
        header += [width, len(values)]
        arrays.append(b"".join([*_pack_low_bits(values, width), bytes(8)]))
        if level < len(widths) - 1:
            high_bits = values >> width
            arrays += _build_rank_bitmap(high_bits > 0)
            values = high_bits[high_bits > 0]
    return b"".join(
        map(_pad_to_word_boundary, [np.array(header, "<u8").tobytes(), *arrays])
    )


class AddressableCodes:
    """Reads encoded values in place from byte offset ``start``, accessing pages only on demand."""

    def __init__(self, source: Source, start: int = 0):
        n_levels = int(read_items(source, start, "<u8", 1)[0])
        level_headers = (
            read_items(source, start + 8, "<u8", 2 * n_levels).reshape(-1, 2).tolist()
        )
        self._source = source
        self._at = start + 8 + 16 * n_levels
        self._length = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers):
            # View a 64-bit word at every byte offset, so reading a chunk takes one load and a shift.
            chunks = self._next("<u8", -(-width * count // 8) + 1, stride=1)
            n_words = -(-count // 64)
            array_specs = [
                ("<u8", n_words),
                ("<u8", -(-n_words // _SPAN_WORDS)),
                ("<u2", n_words),
            ]
            rank_index = (
                [self._next(*spec) for spec in array_specs]
                if level < len(level_headers) - 1
                else []
            )
            self._levels.append(_Level(width, chunks, *rank_index))

    def __len__(self) -> int:
        return self._length

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each value costs a few loads per level it occupies."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._length:
            raise IndexError(f"positions must lie in [0, {self._length})")
        values = np.zeros(len(indices), "<u4")
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            bit_offsets = indices * level.width
            raw_bits = level.chunks[bit_offsets >> 3] >> (bit_offsets & 7).astype(
                np.uint64
            )
            values[pending] |= ((raw_bits & (2**level.width - 1)) << shift).astype(
                "<u4"
            )
            if level.bitmap is None:
                break
            bit_masks = np.uint64(1) << (indices & 63).astype(np.uint64)
            continuing = np.flatnonzero(level.bitmap[indices >> 6] & bit_masks)
            word_idx = indices[continuing] >> 6
            pending = pending[continuing]
            indices = (
                level.span_ranks[word_idx // _SPAN_WORDS].astype(np.int64)
                + level.word_ranks[word_idx]
            )
            indices += np.bitwise_count(
                level.bitmap[word_idx] & (bit_masks[continuing] - 1)
            )
            shift += level.width
        return values

    def _next(self, dtype: str, count: int, stride: int = 0) -> Items:
        items = view_items(self._source, self._at, dtype, count, stride)
        itemsize = np.dtype(dtype).itemsize
        n_bytes = (count - 1) * (stride or itemsize) + itemsize
        self._at += n_bytes + -n_bytes % 8
        return items


def _optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Choose chunk widths by dynamic programming, high bit first, on the values needing each bit."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        count = np.count_nonzero(values >= 2**low) if low else len(values)
        best[low] = min(
            (
                count * (high - low + _BITS_PER_FLAG * (high < n_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _pack_low_bits(values: np.ndarray, width: int) -> Iterator[bytes]:
    for start in range(0, len(values), _VALUES_PER_BATCH):
        le_bytes = (
            values[start : start + _VALUES_PER_BATCH].astype("<u4").view(np.uint8)
        )
        bits = np.unpackbits(
            le_bytes.reshape(-1, 4), axis=1, count=width, bitorder="little"
        )
        yield np.packbits(bits, bitorder="little").tobytes()


def _build_rank_bitmap(flags: np.ndarray) -> list[bytes]:
    bitmap = _pad_to_word_boundary(np.packbits(flags, bitorder="little").tobytes())
    popcounts = np.bitwise_count(np.frombuffer(bitmap, "<u8"))
    ranks = np.cumsum(popcounts, dtype=np.int64) - popcounts
    span_ranks = ranks[::_SPAN_WORDS]
    word_ranks = ranks - span_ranks[np.arange(len(ranks)) // _SPAN_WORDS]
    return [
        bitmap,
        span_ranks.astype("<u8").tobytes(),
        word_ranks.astype("<u2").tobytes(),
    ]


def _pad_to_word_boundary(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)
