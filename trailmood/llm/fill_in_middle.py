"""Fill-in-the-middle (FIM) transform: moves a span of each text to its end to train infilling.

Follows Bavarian et al., "Efficient training of language models to fill in the middle". Split points
are computed for a whole batch at once using rank and select on 64-bit words (``swar``). The Python
worker returns only the offsets; Spark assembles the output, and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from trailmood.llm.batches import RaggedArray
from trailmood.llm.corpus import text_or_empty
from trailmood.llm.swar import MarkIndex, as_words, mark_character_starts, mark_equal

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Delimiter bytes for each unit type. A character ends where the next one starts.
UNIT_DELIMITERS = {"line": b"\n", "word": b" \t\n", "character": None}

_CUT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle.

    A sentinel must not contain or overlap another, or overlap itself. Otherwise a sentinel and the
    adjacent text could form a second sentinel, making the original text unrecoverable.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(a in b for a, b in permutations(tokens, 2))
        pairs = product(tokens, repeat=2)
        if is_nested or any(
            b.startswith(a[offset:]) for a, b in pairs for offset in range(1, len(a))
        ):
            raise ValueError(f"the sentinels {tokens} hold or overlap one another")


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
    seed: int = 0,
) -> DataFrame:
    """Apply the FIM transform to each row.

    Returns ``doc_id``, ``n`` (the unit count), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.

    Two split points are sampled from the text's n + 1 unit boundaries using the SHA-256 of the seed
    and id, so the output is deterministic. ``percent`` of the rows are rearranged, and
    ``suffix_first_percent`` of those use the form ``spm`` (suffix, prefix, middle) instead of
    ``psm``. The rest are ``plain``: the text is unchanged and the code point lengths are null.

    Null or empty texts give plain, empty output, and texts containing a sentinel stay plain. Equal
    split points give an empty middle. Every row is processed, duplicate rows give identical output,
    and a null id is hashed as an empty string. Texts are never truncated, and other columns are
    ignored. Empty input gives an empty result.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(
            f"the unit must be one of {', '.join(UNIT_DELIMITERS)}, not {unit}"
        )
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percentages lie between 0 and 100")

    @arrow_udf(", ".join(f"{name} bigint" for name in _CUT_FIELDS))
    def compute_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
        split_fields = find_split_points(RaggedArray.of_bytes(texts), draws, unit)
        return pa.StructArray.from_arrays(split_fields, _CUT_FIELDS)

    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    df = docs.select(
        "doc_id", text_or_empty().alias("text"), sha2(hash_key, 256).alias("digest")
    )
    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    text, splits = col("text"), col("cuts")
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = when(is_plain, PLAIN).when(
        draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST
    )
    df = df.withColumns(
        {"form": form.otherwise(PREFIX_FIRST), "cuts": compute_splits(text, *draws[:2])}
    )
    return df.select(
        "doc_id",
        "cuts.n",
        "form",
        *[
            when(col("form") != PLAIN, splits[name]).alias(name)
            for name in _CUT_FIELDS[-2:]
        ],
        _format_fim_text(text, splits, col("form"), sentinels).alias("output"),
    )


def restored(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``fill_in_middle``."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    from_psm = concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_spm = concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    text = when(form == PREFIX_FIRST, from_psm).when(form == SUFFIX_FIRST, from_spm)
    return text.otherwise(output)


def find_split_points(
    texts: RaggedArray, draws: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Return the ``_CUT_FIELDS`` of each text, split at its two random draws modulo n + 1."""
    words = as_words(texts.values)
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    if UNIT_DELIMITERS[unit]:
        unit_ends = MarkIndex(
            sum(mark_equal(words, byte) for byte in UNIT_DELIMITERS[unit])
        )
    else:
        next_bytes = np.append(texts.values[1:], np.uint8(0))
        unit_ends = MarkIndex(mark_character_starts(as_words(next_bytes)))

    start_ranks = unit_ends.rank(starts)
    # The last byte of a text always ends a unit, even if it is not marked.
    n_units = (
        unit_ends.rank(np.maximum(ends - 1, starts)) - start_ranks + (ends > starts)
    )
    split_indices = np.sort(draws % (n_units + 1), axis=0)
    split_offsets = np.where(split_indices == 0, starts, ends)
    is_interior = (split_indices > 0) & (split_indices < n_units)
    split_offsets[is_interior] = (
        unit_ends.select((start_ranks + split_indices - 1)[is_interior]) + 1
    )

    byte_offsets = np.vstack([starts, split_offsets])
    char_offsets = MarkIndex(mark_character_starts(words)).rank(byte_offsets)
    return [n_units, *np.diff(byte_offsets, axis=0), *np.diff(char_offsets, axis=0)]


def _format_fim_text(
    text: Column, splits: Column, form: Column, sentinels: Sentinels
) -> Column:
    def build_segment(sentinel: str, start: Column, length: Column) -> Column:
        content = substring(
            text.cast("binary"), (start + 1).cast("int"), length.cast("int")
        )
        return concat(lit(sentinel), content.cast("string"))

    middle_end = splits.prefix_bytes + splits.middle_bytes
    prefix = build_segment(sentinels.prefix, lit(0), splits.prefix_bytes)
    middle = build_segment(sentinels.middle, splits.prefix_bytes, splits.middle_bytes)
    suffix = build_segment(
        sentinels.suffix, middle_end, octet_length(text) - middle_end
    )
    return (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )
