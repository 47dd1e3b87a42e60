"""Tests that raking meets target margins, preserves odds ratios, and agrees on both code paths."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, substring_index

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    encode_text,
)
from trailmood.llm import queries
from trailmood.llm.mixing import (
    Margin,
    RakingConfig,
    mix_documents,
    mixture_report,
    sample_documents,
    word_count,
)
from trailmood.llm.topics import TopicModelConfig


def sum_tokens_by(rows, column, weight_col="rate"):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row[weight_col]
    return dict(totals)


def test_rates_and_sampled_tokens_match_three_target_margins(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.choice(["copyright", "plain", "plain"]) + " word" * rng.randint(0, 30),
            rng.choice(["en", "en", "de", None]),
            rng.choice(["web", "web", "web", "books", "news"]),
        )
        for doc_id in range(9000)
    ]
    margins = {
        "source": Margin(col("source"), {"web": 2, "books": 1, "news": 1}),
        "lang": Margin(col("lang"), {"en": 0.4, "de": 0.3, None: 0.3}),
        "topic": Margin(substring_index("text", " ", 1), exponent=0),
    }
    docs = documents(spark, rows)
    mixed_rows = mix_documents(
        docs, margins, token_share=0.3, n_tokens=word_count()
    ).collect()
    budget = 0.3 * sum(len(row[1].split()) for row in rows)
    targets = {
        "source": {"web": 0.5, "books": 0.25, "news": 0.25},
        "lang": {"en": 0.4, "de": 0.3, None: 0.3},
        "topic": {"copyright": 0.5, "plain": 0.5},
    }
    for column, shares in targets.items():
        expected = {value: share * budget for value, share in shares.items()}
        assert sum_tokens_by(mixed_rows, column) == pytest.approx(expected, rel=1e-4)
        assert sum_tokens_by(mixed_rows, column, "n_copies") == pytest.approx(
            expected, rel=0.1
        )
    assert {row.n_copies for row in mixed_rows} == {0, 1}


def test_two_by_two_table_matches_closed_form_on_both_code_paths(spark, either_scale):
    cells = [("en", "a", 40), ("de", "a", 10), ("en", "b", 20), ("de", "b", 20)]
    docs = documents(
        spark, [(n, "w " * size, *cell) for n, (*cell, size) in enumerate(cells)]
    )
    margins = {name: Margin(col(name), exponent=0) for name in ("lang", "source")}
    raking = RakingConfig(tolerance=1e-2)
    mixed_df = mix_documents(
        docs, margins, token_share=0.2, n_tokens=word_count(), raking=raking
    )
    # Raking preserves the odds ratio of 4, so the 18 tokens are split 6, 3, 3 and 6.
    assert collect_by_id(mixed_df, "rate") == pytest.approx(
        {0: 0.15, 1: 0.3, 2: 0.15, 3: 0.3}, rel=0.01
    )


def test_caps_small_source_at_max_epochs_and_excludes_unlisted_source(spark):
    sources = ["big"] * 90 + ["small"] * 5 + ["unnamed"] * 5
    docs = documents(
        spark, [(n, "word", "en", s) for n, s in enumerate(sources)] + [(100, None)]
    )
    margins = {"source": Margin(col("source"), {"big": 1, "small": 1, "absent": 1})}
    mixed_df = mix_documents(docs, margins, token_share=0.5)
    rates = collect_by_id(mixed_df, "rate")
    assert [rates[n] for n in (0, 90, 95, 100)] == pytest.approx([0.5, 1, 0, 0])
    shares = collect_by_id(
        mixture_report(mixed_df, margins), "wanted", "reached", key="value"
    )
    assert (shares["small"], shares["unnamed"]) == (pytest.approx((1 / 3, 0.1)), (0, 0))

    upsampled_df = sample_documents(
        docs, margins, token_share=0.5, raking=RakingConfig(max_epochs=3)
    )
    assert upsampled_df.filter("source = 'small'").count() == 15


def test_conflicting_margins_warn(spark):
    docs = documents(spark, [(0, "one", "en", "a"), (1, "eins", "de", "b")])
    margins = {
        "lang": Margin(col("lang"), {"en": 9, "de": 1}),
        "source": Margin(col("source"), {"a": 1, "b": 9}),
    }
    with pytest.warns(UserWarning, match="conflict"):
        mixed_df = mix_documents(docs, margins, token_share=0.5, n_tokens=word_count())
    assert collect_by_id(mixed_df, "rate") == pytest.approx({0: 0.1, 1: 0.9})
    assert collect_by_id(mixed_df, "lang_wanted", "lang_reached")[0] == pytest.approx(
        (0.9, 0.1)
    )


@pytest.mark.filterwarnings("error:the margins conflict")
def test_slow_fit_converges_without_conflict_warning(spark):
    cells = [
        ("en", "a", 10**7),
        ("de", "a", 10**3),
        ("en", "b", 10**3),
        ("de", "b", 10**5),
    ]
    rows = [(doc_id, str(size), *cell) for doc_id, (*cell, size) in enumerate(cells)]
    margins = {name: Margin(col(name), exponent=0) for name in ("lang", "source")}
    mixed_df = mix_documents(
        documents(spark, rows), margins, token_share=0.01, n_tokens=col("text")
    )
    assert list(collect_by_id(mixed_df, "lang_reached").values()) == pytest.approx(
        [0.5] * 4, abs=1e-6
    )


def test_default_token_counts_match_tokenizer(spark):
    margins = {"source": Margin(col("source"))}
    counts = collect_by_id(
        mix_documents(documents(spark, EDGE_CASE_TEXTS), margins, token_share=1),
        "n_tokens",
    )
    assert counts == {
        n: len(encode_text(text, 0)) - 1 for n, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_recovers_and_balances_synthetic_topics_across_languages(spark):
    rng = random.Random(0)
    vocabularies = [[f"{rng.getrandbits(40):x}" for _ in range(150)] for _ in range(5)]
    true_topics = rng.choices(range(5), weights=[10, 5, 3, 2, 1], k=3000)
    rows = []
    for doc_id, topic in enumerate(true_topics):
        lang = rng.choice(list(SYLLABLES))
        n_words = rng.randint(80, 300)
        words = [
            generate_text(doc_id, n_words, lang),
            *rng.choices(vocabularies[topic], k=n_words // 2),
        ]
        rows.append((doc_id, " ".join(words), lang))
    margins = {
        "lang": Margin(col("lang")),
        "topic": Margin(TopicModelConfig(5), exponent=0),
    }
    mixed_rows = mix_documents(
        documents(spark, rows), margins, token_share=0.2
    ).collect()
    agreement = Counter(
        (true_topics[row.doc_id], row.topic) for row in mixed_rows
    ).most_common(5)
    assert sum(count for _, count in agreement) >= 0.97 * len(rows)
    assert len({topic for (topic, _), _ in agreement}) == 5
    assert [row.topic_reached for row in mixed_rows] == pytest.approx(
        [0.2] * len(rows), abs=1e-5
    )


def test_query_rates_match_reference_raking(spark, data_root):
    rows = (
        queries.source_mixture(spark, str(data_root / "sf0.01"))
        .filter("n_tokens > 0")
        .collect()
    )
    budget, weights = 0.6 * sum(row.n_tokens for row in rows), [0.3] * len(rows)
    margins = []
    for name in ("source", "lang", "topic"):
        tokens = Counter()
        for row in rows:
            tokens[row[name]] += row.n_tokens
        total = sum(count**0.7 for count in tokens.values())
        target_shares = {value: count**0.7 / total for value, count in tokens.items()}
        assert all(
            row[f"{name}_wanted"] == pytest.approx(target_shares[row[name]])
            for row in rows
        )
        scale = budget
        for _ in range(100):
            target_tokens = {
                value: min(scale * target_shares[value], tokens[value])
                for value in tokens
            }
            scale *= budget / sum(target_tokens.values())
        margins.append(([row[name] for row in rows], target_tokens))

    sizes = [row.n_tokens for row in rows]
    for values, target_tokens in margins * 600:
        weighted_tokens = Counter()
        for value, size, weight in zip(values, sizes, weights):
            weighted_tokens[value] += size * min(weight, 1)
        weights = [
            weight * target_tokens[value] / weighted_tokens[value]
            for value, weight in zip(values, weights)
        ]
    assert [row.rate for row in rows] == pytest.approx(
        [min(w, 1) for w in weights], abs=1e-3
    )
