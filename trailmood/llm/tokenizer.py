"""Encodes full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import pickle
import string
import unicodedata
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers

from trailmood.llm.batches import RaggedArray, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 100
_BYTES_PER_CALL = 1 << 12

# Character classes. The byte-level regex always splits where the class decreases to a known one.
_UNKNOWN, _WHITESPACE, _VISIBLE, _LETTER = range(4)


class BroadcastWrapper:
    """Serializes a broadcast value with its class definition; unpickles as the unwrapped value.

    Spark pickles broadcast classes by reference, which fails on workers without this package.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class TextEncoder:
    """Reads a vocabulary file on the driver and builds the tokenizer lazily on first use.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. As a broadcast
    variable the encoder is the size of that file, and each worker loads it once.
    """

    def __init__(self, path: str | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")

    def spellings(self) -> list[str]:
        """Return the decoded text of each token, indexed by token id."""
        ids = range(self._tokenizer.get_vocab_size())
        return [self._tokenizer.decode([token_id]) for token_id in ids]

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Encode each text as ``tokenizers`` would without special tokens, then append ``end_id``.

        Most words recur, so with a byte-level vocabulary each distinct word is encoded only once.
        """
        data, offsets = RaggedArray.of_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        words = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        # The worker is reused after this task, and Arrow's pool would otherwise retain the memory.
        del words, encoded
        pa.default_memory_pool().release_unused()
        return RaggedArray(ids, token_offsets + np.arange(len(token_offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark gives each task one core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_tokenizer(self) -> Tokenizer | None:
        """A tokenizer for NUL-separated words that skips the expensive pre-tokenization regex.

        ``None`` unless the tokenizer is plain byte-level BPE in which NUL never merges.
        """
        base_tokenizer = self._tokenizer
        pre_tokenizer = base_tokenizer.pre_tokenizer
        model = base_tokenizer.model
        if not (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(model, models.BPE)
        ):
            return None
        unsupported = [
            base_tokenizer.normalizer is not None,
            pre_tokenizer.add_prefix_space,
            model.ignore_merges,
        ]
        unsupported += [
            model.continuing_subword_prefix,
            model.end_of_word_suffix,
            model.dropout,
        ]
        nul_tokens = [text for text in self.spellings() if "\0" in text]
        if any(unsupported) or not pre_tokenizer.use_regex or nul_tokens != ["\0"]:
            return None
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that are guaranteed to be token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._word_tokenizer:
            classes = _classify_bytes(data)
            is_boundary[1:-1] = (classes[:-1] > classes[1:]) & (classes[1:] != _UNKNOWN)
            # Whitespace right before a visible character is its own pre-token, unless it is a space.
            is_standalone = (
                (classes[:-1] == _WHITESPACE)
                & (classes[1:] >= _VISIBLE)
                & (data[:-1] != 0x20)
            )
            is_standalone[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
            is_boundary[:-2] |= is_standalone
            is_boundary[1:-1] |= is_standalone
            for added_token in self._tokenizer.get_added_tokens_decoder().values():
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, added_token.content)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, spans: pa.Array) -> pa.Array:
        """Encode non-empty text spans. Letters with an optional leading space count as one word."""
        data, offsets = RaggedArray.of_bytes(spans)
        is_word_byte = _classify_bytes(data) == _LETTER
        is_word_byte[offsets[:-1]] |= data[offsets[:-1]] == 0x20
        is_word = np.logical_and.reduceat(is_word_byte, offsets[:-1]) & bool(
            self._word_tokenizer
        )
        words, non_words = (
            spans.filter(mask).cast(pa.string()) for mask in (is_word, ~is_word)
        )
        if not len(words):
            return self._encode_each(non_words)
        encoded = pa.concat_arrays(
            [self._encode_words(words), self._encode_each(non_words)]
        )
        return encoded.take(
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        def encode_text(text: str) -> np.ndarray:
            return np.array(
                self._word_tokenizer.encode_batch_fast([text])[0].ids, ID_TYPE
            )

        texts = words.to_numpy(zero_copy_only=False)
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [encode_text("\0".join(batch) + "\0") for batch in batches]
        )
        separator_idx = np.flatnonzero(ids == encode_text("\0"))
        lengths = np.diff(separator_idx, prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(ids, separator_idx)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        batch_size = max(1, _BYTES_PER_CALL * len(texts) // max(texts.nbytes, 1))
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths += map(len, batch_ids)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text."""
    class_by_byte = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_by_code_point = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_by_code_point)
    class_by_code_point[unique_code_points] = [
        _classify_character(chr(cp)) for cp in unique_code_points
    ]
    classes[non_ascii] = class_by_code_point[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_character(character: str) -> int:
    # ``tokenizers`` has its own Unicode version, so only count letters already in Unicode 3.2.
    if character.isalpha() and unicodedata.ucd_3_2_0.category(character).startswith(
        "L"
    ):
        return _LETTER
    if character in string.digits + string.punctuation:
        return _VISIBLE
    return _WHITESPACE if character in string.whitespace else _UNKNOWN
