"""Byte-pair encoding (BPE) merges using a segment tree over each text piece's byte positions.

The leaf at a token's first byte stores rank * width + position for the pair formed with the next
token, and each internal node stores the minimum of its children. The root is therefore the leftmost
pair with the lowest rank. Merging it updates three leaves, each in logarithmic time: those of the
pair's left and right tokens and that of the preceding live token.

Each tree is wider than its piece. The padding positions hold no token and act as sentinel
neighbours for the first and last tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from trailmood.llm.batches import RaggedArray, lengths_to_offsets

_NO_TOKEN = -1
_NO_RANK = 2**30

# Approximate batch size at which vectorized merging outperforms a Python loop per tree.
_MIN_TREES_PER_BATCH = 32
_LEAVES_PER_BATCH = 1 << 16


class PairRanks:
    """Lookup from a token pair to its merged token's rank, or ``_NO_RANK`` if it cannot merge."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self._by_key = {
            ranks[token[:split]] * _NO_RANK + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._keys = pd.Index(np.fromiter(self._by_key, np.int64))
        self._ranks = np.array([*self._by_key.values(), _NO_RANK])

    def of_pair(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair."""
        return self._by_key.get(left * _NO_RANK + right, _NO_RANK)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return element-wise merge ranks, with the same shape as the inputs."""
        indices = self._keys.get_indexer((left * _NO_RANK + right).ravel())
        return self._ranks[indices].reshape(left.shape)


def merge_pieces(pieces: RaggedArray, ranks: PairRanks) -> RaggedArray:
    """Tokenize each piece of bytes by applying BPE merges until no adjacent pair can merge."""
    starts = pieces.offsets[:-1]
    lengths = np.diff(pieces.offsets)
    tokens = ranks.of_byte[pieces.values]
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(depths == depth)
        width = 1 << depth
        n_batches = min(
            len(piece_indices), -(-len(piece_indices) * width // _LEAVES_PER_BATCH)
        )
        for batch in np.array_split(piece_indices, n_batches):
            is_byte = np.arange(width) < lengths[batch, None]
            byte_indices = (starts[batch, None] + np.arange(width))[is_byte]
            rows = np.full(is_byte.shape, _NO_TOKEN)
            rows[is_byte] = tokens[byte_indices]
            if len(batch) >= _MIN_TREES_PER_BATCH:
                rows = _merge_batch(rows, ranks)
            else:
                rows = np.array([_merge_single(row, ranks) for row in rows])
            tokens[byte_indices] = rows[is_byte]
    is_live = tokens != _NO_TOKEN
    return RaggedArray(tokens[is_live], lengths_to_offsets(is_live)[pieces.offsets])


def _build_trees(rows: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Build a segment tree per token row. Node 1 is the root; node i has children 2i and 2i + 1."""
    width = rows.shape[1]
    pair_ranks = np.full(rows.shape, _NO_RANK)
    is_pair = rows[:, 1:] != _NO_TOKEN
    pair_ranks[:, :-1][is_pair] = ranks.of_pairs(
        rows[:, :-1][is_pair], rows[:, 1:][is_pair]
    )
    levels = [pair_ranks * width + np.arange(width)]
    while levels[-1].shape[1] > 1:
        levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
    return np.hstack([levels[-1], *reversed(levels)])


def _merge_single(row: np.ndarray, ranks: PairRanks) -> list[int]:
    """Merge one piece, storing each token at its first byte and ``_NO_TOKEN`` elsewhere."""
    width = len(row)
    tokens = row.tolist()
    tree = _build_trees(row[None], ranks)[0].tolist()
    next_links = list(range(1, width + 1))
    prev_links = [width - 1, *range(width - 1)]

    def update_leaf(position: int, rank: int) -> None:
        node = width + position
        min_key = rank * width + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    while tree[1] < _NO_RANK * width:
        rank, left_pos = divmod(tree[1], width)
        prev_pos = prev_links[left_pos]
        right_pos = next_links[left_pos]
        next_pos = next_links[left_pos] = next_links[right_pos]
        prev_links[next_pos] = left_pos
        tokens[left_pos], tokens[right_pos] = rank, _NO_TOKEN
        update_leaf(right_pos, _NO_RANK)
        update_leaf(prev_pos, ranks.of_pair(tokens[prev_pos], rank))
        update_leaf(left_pos, ranks.of_pair(rank, tokens[next_pos]))
    return tokens


def _merge_batch(rows: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Vectorized ``_merge_single``: each iteration applies one merge to every unfinished piece."""
    n_rows, width = rows.shape
    tokens = rows.flatten()
    trees = _build_trees(rows, ranks).ravel()
    next_links = np.tile(np.arange(1, width + 1), n_rows)
    prev_links = np.tile(np.roll(np.arange(width), 1), n_rows)

    def update_leaves(
        tree_starts: np.ndarray, positions: np.ndarray, new_ranks: np.ndarray | int
    ) -> None:
        nodes = width + positions
        min_keys = new_ranks * width + positions
        for _ in range(width.bit_length() - 1):
            indices = tree_starts + nodes
            trees[indices] = min_keys
            np.minimum(min_keys, trees[indices ^ 1], out=min_keys)
            nodes >>= 1
        trees[tree_starts + 1] = min_keys

    row_starts = np.arange(n_rows) * width
    while len(row_starts := row_starts[trees[2 * row_starts + 1] < _NO_RANK * width]):
        tree_starts = 2 * row_starts
        rank, left_pos = np.divmod(trees[tree_starts + 1], width)
        prev_pos = prev_links[row_starts + left_pos]
        right_pos = next_links[row_starts + left_pos]
        next_pos = next_links[row_starts + left_pos] = next_links[
            row_starts + right_pos
        ]
        prev_links[row_starts + next_pos] = left_pos
        tokens[row_starts + left_pos], tokens[row_starts + right_pos] = rank, _NO_TOKEN
        update_leaves(tree_starts, right_pos, _NO_RANK)
        update_leaves(
            tree_starts, prev_pos, ranks.of_pairs(tokens[row_starts + prev_pos], rank)
        )
        update_leaves(
            tree_starts, left_pos, ranks.of_pairs(rank, tokens[row_starts + next_pos])
        )
    return tokens.reshape(rows.shape)
