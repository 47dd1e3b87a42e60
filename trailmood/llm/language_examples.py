"""Samples a bounded set of labelled texts, and byte windows from it, for language ID training.

The full texts stay in a scratch table. Only the windows, which are resampled during training, are
collected to the training process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from trailmood.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    indices_within_rows,
    splitmix64_mix,
)
from trailmood.llm.byte_gru import PAD
from trailmood.llm.corpus import store, text_or_empty
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import get_first_per_group, top_per_group
from trailmood.scratch import discard

WINDOW_BYTES = 64

_VALIDATE_EVERY = 5
# Labels with fewer texts than this are down-weighted, since they may be label noise.
_MIN_TEXTS_FOR_FULL_WEIGHT = 20


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return text.rlike(r"\p{L}")


def sample_examples(
    docs: DataFrame, max_per_language: int, max_total: int, seed: int
) -> DataFrame:
    """Sample labelled texts per language and materialize them in a scratch table.

    Returns ``lang``, ``text``, ``draw``, ``weight``, ``trains`` and ``validates``.

    For each language, selects the ``max_per_language`` distinct texts with the smallest hashes
    among those containing a letter, so nulls and duplicates never use up the quota. If the total
    exceeds ``max_total``, the largest languages are trimmed. Every fifth text is held out for
    validation; languages with fewer than five texts use them for both training and validation.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    eligible = labelled.filter(col("lang").isNotNull() & has_letter(col("text")))
    eligible = eligible.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    )
    text_hashes = store(eligible.select("lang", "draw").distinct(), "text-draws")
    candidates = _approx_smallest_draws(text_hashes, max_per_language)
    sampled = top_per_group(candidates, ["lang"], ["draw"], max_per_language, "rank")
    sampled = sampled.orderBy("rank", "lang").limit(max_total)
    n_texts = count("*").over(Window.partitionBy("lang"))
    is_holdout = col("rank") % _VALIDATE_EVERY == 0
    sampled = sampled.select(
        "lang",
        "draw",
        (least(n_texts, lit(_MIN_TEXTS_FOR_FULL_WEIGHT)) / n_texts).alias("weight"),
        (~is_holdout).alias("trains"),
        (is_holdout | (n_texts < _VALIDATE_EVERY)).alias("validates"),
    )
    sampled = store(sampled, "chosen-texts")
    texts = join_lookup(eligible, sampled, ["lang", "draw"])
    examples = store(
        get_first_per_group(texts, ["lang", "draw"], ["text"]), "language-examples"
    )
    discard(text_hashes, sampled)
    return examples


def sample_windows(
    examples: DataFrame, languages: list[str], n_windows: int, turn: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at least ``n_windows`` shuffled windows from random offsets, and their labels.

    Rounding adds at most one extra window per text. ``turn`` seeds the sampling, so each value
    gives different windows that are reproducible across runs.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = RaggedArray.of_bytes(batch["text"])
            counts = batch["n_windows"].to_numpy()
            row_indices = np.repeat(np.arange(len(batch)), counts)
            keys = splitmix64_mix(
                (
                    batch["draw"].to_numpy()[row_indices] + indices_within_rows(counts)
                ).view("u8")
            )
            length_draws = (keys % 252).view("i8")
            start_draws = (splitmix64_mix(keys) >> 1).view("i8")
            # Include some short windows to represent short texts and the last window of a text.
            text_lengths = np.diff(offsets)[row_indices]
            lengths = np.minimum(
                text_lengths, (4 + length_draws).clip(max=WINDOW_BYTES)
            )
            starts = offsets[row_indices] + start_draws % (text_lengths - lengths + 1)
            content = data[np.repeat(starts, lengths) + indices_within_rows(lengths)]
            windows = RaggedArray(content, lengths_to_offsets(lengths)).to_binary()
            columns = [keys.view("i8"), batch["lang"].take(row_indices), windows]
            yield pa.record_batch(columns, ["key", "lang", "window"])

    windows_per_weight = (
        n_windows / examples.agg(F.round(F.sum("weight"), 6)).first()[0]
    )
    window_quotas = examples.select(
        "lang",
        "text",
        xxhash64("draw", "lang", lit(turn)).alias("draw"),
        ceil(col("weight") * windows_per_weight).alias("n_windows"),
    )
    sampled = window_quotas.mapInArrow(
        extract_windows, "key bigint, lang string, window binary"
    )
    sampled = sampled.toArrow().sort_by("key")
    data, offsets = RaggedArray.of_bytes(sampled["window"].combine_chunks())
    labels = pc.index_in(sampled["lang"], pa.array(languages)).to_numpy()
    return build_window_matrix(data, offsets[:-1], offsets[1:]), labels


def build_window_matrix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of ``WINDOW_BYTES`` bytes per start offset, padded from its end offset."""
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip").astype(np.intp), PAD
    )


def _approx_smallest_draws(text_hashes: DataFrame, n: int) -> DataFrame:
    """Return each language's ``n`` smallest hashes plus about 20% more, without a full sort."""
    bucketed = text_hashes.withColumn("step", floor(4 * log2(col("draw") + 1.0)))
    n_before = F.sum("count").over(Window.partitionBy("lang").orderBy("step")) - col(
        "count"
    )
    histogram = (
        bucketed.groupBy("lang", "step").count().withColumn("n_before", n_before)
    )
    selected_buckets = store(histogram.filter(col("n_before") < n), "draw-steps")
    return join_lookup(bucketed, selected_buckets, ["lang", "step"], "left_semi")
