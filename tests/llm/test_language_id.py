"""Tests for byte GRU gradients, held-out language ID accuracy, and the language filter."""

import random
import string
import zlib
from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit, when

from corpus_pipeline import filter_languages
from tests.llm.corpora import SYLLABLES, collect_by_id, documents, generate_text
from trailmood.llm import queries
from trailmood.llm.batches import RaggedArray
from trailmood.llm.byte_gru import (
    PAD,
    Weights,
    compute_gradients,
    init_weights,
    label_probabilities,
    mean_loss,
    train,
)
from trailmood.llm.corpus import read_documents
from trailmood.llm.language_examples import sample_examples
from trailmood.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    pooled_probabilities,
)


def generate_synthetic_text(language, seed, n_words):
    """Generate text in an arbitrary synthetic language. All languages share one alphabet."""
    language_rng = random.Random(f"language {language}")
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=k))
        for k in [2, 2, 3] * 10
    ]
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id in range(20)
        for lang in SYLLABLES
    ]
    rows += [(1, "123", "xx"), (2, "no label")]
    return fit_language_model(documents(spark, rows))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(3, 2, rng)
    weights = Weights(
        *[param + rng.normal(0, 0.4, param.shape) for param in initial_weights]
    )
    windows = np.array([[0, 1, 2, 1, 0], [2, 2, 1, PAD, PAD]]).T
    labels = np.array([2, 0])

    def compute_loss():
        target_probs = label_probabilities(weights, windows)[labels, :, np.arange(2)]
        return -np.log(target_probs[windows.T != PAD]).mean()

    for param, gradient in zip(weights, compute_gradients(weights, windows, labels)):
        for index in np.ndindex(*[min(size, 3) for size in param.shape]):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_padding_does_not_affect_label_probabilities():
    weights = init_weights(3, 4, np.random.default_rng(0))
    unpadded = label_probabilities(weights, np.array([[5, 6, 7]]).T)
    padded = label_probabilities(weights, np.array([[5, 6, 7, PAD, PAD]]).T)
    assert np.allclose(padded[:, :3], unpadded) and not padded[:, 3:].any()


def test_classifies_held_out_documents_accurately(spark, data_root):
    ground_truth = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    predictions_df = queries.document_languages(spark, str(data_root / "sf0.01"))
    actual = collect_by_id(predictions_df, "held_out", "lang_pred")
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in actual if actual[doc_id][0]
    }
    assert (
        np.mean([actual[row["doc_id"]][1] == row["lang"] for row in held_out]) >= 0.97
    )


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    texts = [
        generate_text("a", 3000) + " " + generate_text("b", 9000, "de"),
        None,
        "",
        "12 + 30 😀",
    ]
    actual = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert actual[0] == ("de", pytest.approx(0.79, abs=0.08))
    assert [actual[doc_id] for doc_id in (1, 2, 3)] == [("und", 0.0)] * 3
    assert model.languages == ["de", "en", "fr"]


def test_filter_drops_excluded_languages_and_mixed_or_non_alphabetic_texts(
    spark, model
):
    monolingual = [generate_text("new", 300, lang) for lang in ("en", "de", "fr")]
    docs = documents(spark, [*monolingual, " ".join(monolingual), "404", None])
    assert set(collect_by_id(filter_by_language(docs, model), "text")) == {0, 1, 2}
    assert collect_by_id(filter_by_language(docs, model, languages=["de"]), "text") == {
        1: monolingual[1]
    }


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    docs = documents(spark, ["some words", "42"])
    model = fit_language_model(docs)
    assert collect_by_id(identify_languages(docs, model), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert collect_by_id(filter_by_language(docs, model), "text") == {0: "some words"}


def test_pooled_probabilities_match_reference_gru():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(3, 5, rng)
    weights = Weights(
        *[param + rng.normal(0, 0.4, param.shape) for param in initial_weights]
    )

    def iter_states(direction, window):
        state = np.zeros(5)
        for byte in window:
            input_proj = weights.inputs[direction, :, byte]
            hidden_proj = state @ weights.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def iter_label_probs(window):
        for forward, backward in zip(
            iter_states(0, window), [*iter_states(1, window[::-1])][::-1]
        ):
            logits = (
                weights.outputs[0] @ forward
                + weights.outputs[1] @ backward
                + weights.bias
            )
            yield np.exp(logits) / np.exp(logits).sum()

    texts = [generate_text(n_words, n_words, "fr").encode() for n_words in (1, 12, 60)]
    expected = [
        np.mean(
            [
                p
                for i in range(0, len(text), 64)
                for p in iter_label_probs(text[i : i + 64])
            ],
            axis=0,
        )
        for text in texts
    ]
    assert np.allclose(
        pooled_probabilities(weights, RaggedArray.of_bytes(pa.array(texts))), expected
    )


def test_early_stopping_triggers_sooner_on_noise_than_on_learnable_labels():
    def run_training(label_fn):
        rng, steps = np.random.default_rng(0), count()

        def make_batch(size):
            windows = rng.integers(0, 12, (2, size))
            return windows, label_fn(windows, rng)

        validation = make_batch(2000)
        weights = train(
            init_weights(6, 24, rng), (make_batch(64) for _ in steps), validation
        )
        return next(steps), mean_loss(weights, *validation)

    noise_steps, _ = run_training(
        lambda windows, rng: rng.integers(0, 6, windows.shape[1])
    )
    learnable_steps, loss = run_training(lambda windows, _: windows.sum(axis=0) // 4)
    assert noise_steps <= 250 < learnable_steps and loss < 0.05


def test_sample_includes_all_distinct_usable_texts_up_to_limits(spark):
    rows = [(n, generate_text(n, 5), "en") for n in range(60)] + [
        (1, generate_text("long", 9000, "de"), "de")
    ]
    rows += [
        (2, text, "de") for text in ["eins", "zwei", *[None, "", "123", "ja"] * 500]
    ]
    docs = documents(spark, rows)
    sample = sample_examples(docs, 10, 100, seed=0).collect()
    assert Counter(row.lang for row in sample) == {"en": 10, "de": 4}
    assert {row.text for row in sample if row.lang == "de"} == {
        rows[60][1],
        "eins",
        "zwei",
        "ja",
    }
    assert (
        Counter(row.lang for row in sample_examples(docs, 10, 9, 0).collect())["de"]
        == 4
    )


def test_per_language_accuracy_is_robust_to_many_null_and_duplicate_texts(
    spark, data_root
):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    skewed_df = spark.range(1_200_000).select(
        when(col("id") % 2 == 0, "hola").alias("text"), lit("es").alias("lang")
    )
    model = fit_language_model(
        docs.filter("doc_id % 2 = 0").select("text", "lang").union(skewed_df)
    )
    is_correct = model.predict(col("text")).lang == col("lang")
    accuracy_df = (
        docs.filter("doc_id % 2 = 1").groupBy("lang").agg(avg(is_correct.cast("int")))
    )
    assert (
        len(accuracies := dict(accuracy_df.collect())) == 4
        and min(accuracies.values()) >= 0.97
    )


def test_training_uses_full_length_of_long_texts(spark):
    dialects = {"one": range(4), "two": range(4, 8)}
    rows = [
        (
            0,
            " ".join(
                generate_synthetic_text(dialect, 0, 3000) for dialect in dialect_ids
            ),
            language,
        )
        for language, dialect_ids in dialects.items()
    ]
    model = fit_language_model(documents(spark, rows))
    held_out_df = documents(
        spark, [generate_synthetic_text(dialect, 1, 200) for dialect in range(8)]
    )
    actual = collect_by_id(identify_languages(held_out_df, model), "lang_pred")
    assert actual == {
        dialect: language
        for language, dialect_ids in dialects.items()
        for dialect in dialect_ids
    }


@pytest.mark.parametrize("n_languages", [4, 40])
def test_stage_keeps_monolingual_and_drops_mixed_language_texts(spark, n_languages):
    rng = random.Random(0)
    languages = list(range(n_languages))
    monolingual = [
        (i, generate_synthetic_text(language, i, rng.randint(8, 120)), f"l{language}")
        for i, language in enumerate(languages * 60)
    ]
    mixed = [
        (
            -i,
            " ".join(
                generate_synthetic_text(language, 0, 80)
                for language in rng.sample(languages, 3)
            ),
        )
        for i in range(1, 50)
    ]
    retained = collect_by_id(
        filter_languages(spark, documents(spark, monolingual + mixed), ""), "lang"
    )
    assert min(retained) >= 0 and len(retained) >= 0.98 * len(monolingual)
