"""SWAR (SIMD within a register) rank and select over UTF-8 bytes packed into 64-bit words.

A byte is marked by setting its high bit in a mask word. No operation loops over individual bytes.
"""

from __future__ import annotations

import numpy as np

from trailmood.llm.batches import lengths_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
_LOW_BITS = ~_HIGH_BITS


def as_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into little-endian 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(data) // 8 + 1, _WORD_DTYPE)
    words.view(np.uint8)[: len(data)] = data
    return words


def mark_equal(words: np.ndarray, byte: int) -> np.ndarray:
    """Mark the bytes equal to ``byte``. Adding only the low 7 bits avoids carries between bytes."""
    diff_bits = words ^ (_ONES * np.uint64(byte))
    return ~(((diff_bits & _LOW_BITS) + _LOW_BITS) | diff_bits) & _HIGH_BITS


def mark_character_starts(words: np.ndarray) -> np.ndarray:
    """Mark the first byte of each code point, i.e. all but continuation bytes (10xxxxxx)."""
    return (~words | (words << np.uint64(1))) & _HIGH_BITS


class MarkIndex:
    """Rank/select index over mask words, backed by a prefix sum of their popcounts."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of marked bytes before each position."""
        word_idx, byte_idx = np.divmod(positions, 8)
        prefix_mask = (np.uint64(1) << (8 * byte_idx).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the marked byte with each zero-based rank."""
        word_idx = np.searchsorted(self._before, ranks, side="right") - 1
        local_ranks = (ranks - self._before[word_idx]).astype(np.uint64) * _ONES
        # Byte i of the product counts the marks in bytes 0 to i. Subtracting it leaves the high
        # bit set where that count is at most the rank, i.e. in the bytes before the target byte.
        prefix_counts = (self._words[word_idx] >> np.uint64(7)) * _ONES
        return 8 * word_idx + np.bitwise_count(
            ((local_ranks | _HIGH_BITS) - prefix_counts) & _HIGH_BITS
        )
