"""Splits text into terms on ASCII whitespace, control characters and punctuation.

Only A to Z are lowercased. Non-ASCII bytes are always part of a term, so texts can be split
without being decoded.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmood.llm.batches import RaggedArray, lengths_to_offsets

_CASE_FOLD_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()


class TermCounts(NamedTuple):
    """In-memory inverted index of term frequencies for a batch of texts.

    ``term``, ``text`` and ``count`` have one entry per (term, text) pair, sorted by term and then
    by text. ``term`` indexes into ``vocabulary``. ``lengths`` is the number of terms in each text.
    """

    vocabulary: pa.Array
    term: np.ndarray
    text: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_terms(texts: pa.Array, target_terms: pa.Array | None = None) -> TermCounts:
    """Count terms in non-null texts. ``target_terms`` filters the counts but not ``lengths``."""
    data, offsets = RaggedArray.of_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = folded != 0
    continues_term = np.zeros(len(folded) + 1, bool)
    continues_term[1:-1] = in_term[:-1] & in_term[1:]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    terms = RaggedArray(
        folded[in_term], lengths_to_offsets(ends + 1 - starts)
    ).to_binary()
    lengths = np.diff(np.searchsorted(starts, offsets))

    if target_terms is None:
        encoded = terms.dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
    else:
        vocabulary = target_terms
        term_ids = pc.index_in(terms, target_terms).fill_null(-1).to_numpy()
    pairs = term_ids.astype(np.int64) << 32 | np.repeat(
        np.arange(len(lengths)), lengths
    )
    pairs, counts = np.unique(pairs[term_ids >= 0], return_counts=True)
    return TermCounts(vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts, lengths)
