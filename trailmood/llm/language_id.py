"""Language identification with a byte-level GRU trained on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, median, struct, when

from trailmood.llm.batches import RaggedArray, indices_within_rows
from trailmood.llm.byte_gru import Weights, init_weights, label_probabilities, train
from trailmood.llm.corpus import text_or_empty
from trailmood.llm.language_examples import (
    WINDOW_BYTES,
    build_window_matrix,
    sample_windows,
    has_letter,
    sample_examples,
)
from trailmood.scratch import discard

UNDETERMINED = "und"

_WINDOWS_PER_SAMPLE = 1 << 15
_WINDOWS_PER_SWEEP = 1024
_LANGUAGES_PER_SWEEP = 32
_VALIDATION_WINDOWS = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its labels and network weights (tens of kilobytes).

    ``typical`` holds each language's pooled probability on a typical monolingual text and is used
    to calibrate scores. It decreases as languages are added, because short byte sequences become
    more ambiguous.
    """

    languages: Sequence[str]
    weights: Weights
    typical: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the text's most probable ``lang`` and a ``score`` from 0 to 1.

        The network classifies every byte, window by window, and the probabilities are averaged.
        The score is that mean divided by ``typical``, so it estimates the fraction of the text
        written in the language, regardless of the number of languages. Ties go to the first
        language in sort order. Null texts and texts without letters get ``und`` with score 0, as
        do all texts if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        weights = self.weights
        typical_probs = np.append(self.typical, 1.0)

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = pooled_probabilities(weights, RaggedArray.of_bytes(texts))
            probs = np.column_stack([probs, np.zeros(len(probs))])
            label_ids = np.where(probs.any(axis=1), probs.argmax(axis=1), -1)
            scores = (probs.max(axis=1) / typical_probs[label_ids]).clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels[label_ids].tolist(), scores], ["lang", "score"]
            )

        is_classifiable = has_letter(text) & lit(bool(self.languages))
        return predict_language(when(is_classifiable, text).otherwise(""))


def fit_language_model(
    docs: DataFrame,
    *,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    n_hidden: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, using labelled rows that contain a letter.

    Training uses a bounded sample of full texts: up to ``examples_per_language`` per language and
    ``max_examples`` in total. Rows and texts are deduplicated, and rows without letters are
    dropped. Languages with at least twenty texts are weighted equally. A fifth of the sample is
    held out for early stopping and score calibration. By default, ``n_hidden`` grows with the
    number of languages.

    Input without usable rows, including empty input, yields a model with no languages. Ids and
    other columns are ignored.
    """
    examples = sample_examples(docs, examples_per_language, max_examples, seed)
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    n_hidden = n_hidden or 4 * math.ceil(1.5 * math.log2(max(len(languages), 4)))
    weights = init_weights(len(languages), n_hidden, np.random.default_rng(seed))
    model = LanguageModel(languages, weights, np.ones(len(languages)))
    if len(languages) > 1:
        holdout = examples.filter("validates")
        validation = sample_windows(holdout, languages, _VALIDATION_WINDOWS, turn=0)
        weights = train(
            weights,
            _iter_training_batches(examples.filter("trains"), languages),
            validation,
        )
        model = _calibrate_model(replace(model, weights=weights), holdout)
    discard(examples)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see ``LanguageModel.predict``.

    Null or empty texts get ``und``. Every row is scored, including duplicates and null ids.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    predictions = docs.select("doc_id", model.predict(text_or_empty()).alias("best"))
    return predictions.select(
        "doc_id", col("best.lang").alias("lang_pred"), "best.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. Texts without letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(has_letter(text_or_empty()))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    scored = docs.select(
        struct("*").alias("row"), model.predict(text_or_empty()).alias("best")
    )
    is_accepted = col("best.lang").isin(*sorted(allowed)) & (
        col("best.score") >= min_score
    )
    return scored.filter(is_accepted).select("row.*")


def pooled_probabilities(weights: Weights, texts: RaggedArray) -> np.ndarray:
    """Return the mean per-byte probability for each text and language."""
    lengths = np.diff(texts.offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    text_ids = np.repeat(np.arange(len(lengths)), n_windows)
    starts = texts.offsets[text_ids] + WINDOW_BYTES * indices_within_rows(n_windows)
    prob_sums = np.zeros((len(lengths), len(weights.bias)))
    batch_size = math.ceil(
        _WINDOWS_PER_SWEEP / max(1, len(weights.bias) / _LANGUAGES_PER_SWEEP)
    )
    for offset in range(0, len(text_ids), batch_size):
        batch = slice(offset, offset + batch_size)
        windows = build_window_matrix(
            texts.values, starts[batch], texts.offsets[text_ids[batch] + 1]
        )
        np.add.at(
            prob_sums,
            text_ids[batch],
            label_probabilities(weights, windows).sum(axis=1).T,
        )
    return prob_sums / np.maximum(lengths, 1)[:, None]


def _iter_training_batches(
    examples: DataFrame, languages: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield resampled (windows, labels) batches indefinitely, with a few windows per language."""
    batch_size = min(max(64, 3 * len(languages)), 512)
    for sample_round in count(1):
        windows, labels = sample_windows(
            examples, languages, _WINDOWS_PER_SAMPLE, sample_round
        )
        for offset in range(0, len(labels) - batch_size + 1, batch_size):
            yield windows[:, offset : offset + batch_size], labels[
                offset : offset + batch_size
            ]


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Return the model with ``typical`` set to the median probability per predicted language."""
    by_language = examples.select(model.predict(col("text")).alias("best")).groupBy(
        "best.lang"
    )
    medians = dict(by_language.agg(median("best.score")).collect())
    fallback = np.median(list(medians.values()))
    return replace(
        model,
        typical=np.array([medians.get(lang, fallback) for lang in model.languages]),
    )
