"""Tests for secret patterns against Python regexes, and for randomness scores against NumPy.

All keys, tokens and passwords in this file are synthetic test data.
"""

import base64
import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pyspark
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from trailmood.llm import queries
from trailmood.llm.randomness import (
    ENCODINGS,
    RANDOMNESS_TESTS,
    compute_fdr_thresholds,
    with_randomness_scores,
)
from trailmood.llm.secret_scan import find_secrets

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

NON_SECRET_TOKENS = [
    "getElementsByTagNameAndAttribute",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/Settings2024",
    "00000000000000000000000000000001",
    "0123456789ABCDEF0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "release-notes-for-version-12-final",
    "Donaudampfschifffahrtsgesellschaft",
]


def reference_pattern_spans(text):
    matches = [
        (0, m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [(1, m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    matches += [(2, m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    sorted_spans = sorted((match.start(), kind, match.end()) for kind, match in matches)
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted_spans
    ]


def detect_random_tokens(spark, texts):
    spans = collect_by_id(find_secrets(documents(spark, texts)), "spans")
    return {
        texts[n][s.start : s.end] for n in spans for s in spans[n] if s.kind == "random"
    }


def test_query_reports_pattern_matches_as_code_point_offsets(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["Token", "API_KEY", "apikey", "paſſwd", "secret=", " = ", *":\"'\n😀é"]
    fragments += ["AKIA", "ABCDEFG1234567", "0123456789abcde", "f", "x.y/z+"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefghijklmnop",
        "😀 deadbeefdeadbeef" * 3000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pattern_spans(texts[row.doc_id] or "")
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_randomness_scores_match_reference_formulas(spark):
    token = "9F04C7A1E55B2D8306FA"
    values = np.array([int(symbol, 16) for symbol in token])
    n = len(token)
    counts = np.bincount(values, minlength=16)
    class_counts = np.array([counts[:10].sum(), counts[10:].sum()])
    expected = np.array([10, 6]) * n / 16
    centred = values - 7.5
    scored_df = with_randomness_scores(
        spark.createDataFrame([(token,)], "token string")
    )
    assert scored_df.select("encoding", *RANDOMNESS_TESTS).first().asDict() == {
        "encoding": "upper_hex",
        "symbols": pytest.approx(
            np.sqrt(2 * ((counts - n / 16) ** 2).sum() / (n / 16)) - 29**0.5
        ),
        "classes": pytest.approx(
            np.sqrt(2 * ((class_counts - expected) ** 2 / expected).sum()) - 1
        ),
        "runs": pytest.approx(
            (2 * np.diff(values < 8).sum() - (n - 1)) / np.sqrt(n - 1)
        ),
        "serial": pytest.approx(
            centred[1:] @ centred[:-1] / np.var(range(16)) / np.sqrt(n - 1)
        ),
    }


def test_detects_keys_in_every_encoding_without_false_positives(spark):
    rng = random.Random(0)
    alphabets = ["".join(classes) for classes in ENCODINGS.values()]
    keys = {
        "".join(rng.choices(a, k=k))
        for a in alphabets
        for k in [24, 32, 40, 64, 200] * 4
    }
    texts = [
        f"{generate_text(token, 9, 'fr')} {token} end"
        for token in [*sorted(keys), *NON_SECRET_TOKENS * 10]
    ]
    detected = detect_random_tokens(spark, texts)
    assert detected <= keys
    assert len(detected) >= 0.95 * len(keys)


def test_fdr_thresholds_match_reference_benjamini_hochberg(spark):
    rng, tokens = random.Random(0), []
    for stratum in range(40):
        length, n_non_secrets = rng.choice([16, 20, 40]), rng.choice([0, 3, 100, 2000])
        steps = [rng.gauss(38, 14) for _ in range(rng.choice([0, 1, 10, 200]))]
        steps += [rng.gauss(rng.choice([100, 130]), 20) for _ in range(n_non_secrets)]
        tokens += [
            (stratum, length, min(max(math.ceil(step), 1), 101)) for step in steps
        ]

    expected = {}
    for stratum, length in {token[:2] for token in tokens}:
        steps = sorted(
            step for token_stratum, _, step in tokens if token_stratum == stratum
        )
        n_inner, n_outer = (
            sum(low < step <= low + 20 for step in steps) for low in (80, 100)
        )
        exponent = 1 + max(math.log((n_outer + 15) / (n_inner + 10), 5.5 / 4.5), 0)
        for rank, step in enumerate(steps, 1):
            z = step / 20 - math.sqrt(1.4 * length + 3)
            prior = 1 / (1 + math.exp(-1.5976 * z - 0.07056 * z**3))
            fitted_count = (
                n_inner * (step / 20) ** exponent / (5**exponent - 4**exponent)
            )
            p_value = (fitted_count + 10 * prior) / (len(steps) + 10)
            if step <= 80 and p_value <= 0.05 * rank / len(steps):
                expected[stratum] = step
    tokens_df = spark.createDataFrame(tokens, "stratum int, length int, step int")
    assert dict(compute_fdr_thresholds(tokens_df, 0.05).collect()) == expected
    assert len(set(expected.values())) > 5


def test_borderline_token_is_suppressed_only_by_near_random_tokens_in_same_stratum(
    spark,
):
    tokens = [(stratum, 20, 50) for stratum in "ab"] + [
        ("a", 20, 101),
        ("b", 20, 90),
    ] * 3000
    tokens_df = spark.createDataFrame(tokens, "stratum string, length int, step int")
    assert dict(compute_fdr_thresholds(tokens_df, 0.05).collect()) == {"a": 50}


def test_controls_false_discovery_rate_on_real_source_code_and_numbers(spark):
    rng = random.Random(0)
    alphabet = "".join(ENCODINGS["base62"])
    keys = {"".join(rng.choices(alphabet, k=k)) for k in [20, 24, 32, 40] * 50}
    code = [
        path.read_text()
        for path in sorted(Path(pyspark.__file__).parent.glob("ml*/**/*.py"))
    ]
    numbers = [
        f"{rng.random()} {rng.random() / 1e7} {rng.getrandbits(63)}" for _ in range(900)
    ]
    detected = detect_random_tokens(spark, [*code, *numbers, *sorted(keys)])
    assert len(detected - keys) <= 0.05 * len(detected)
    assert len(detected & keys) >= 0.9 * len(keys)


def test_scores_full_length_of_two_megabyte_token(spark):
    key = base64.b64encode(random.Random(0).randbytes(1_500_000)).decode()
    corrupted_key = key[:-3000] + "A" * 3000
    assert detect_random_tokens(spark, [f"blob {key} end", corrupted_key]) == {key}
