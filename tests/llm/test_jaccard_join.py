"""Test near-duplicate grouping against brute-force Jaccard, and the signature overlap guarantee."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    reference_components,
)
from trailmood.llm import crowds
from trailmood.llm.crowds import JaccardVerifier
from trailmood.llm.jaccard_join import similar_documents
from trailmood.llm.partenum import SignatureGenerator, SimilarityConfig

STRICT_SIMILARITY = SimilarityConfig(threshold=0.9, shingle_words=3, n_subparts=3)


def reference_shingles_and_edges(texts, similarity):
    shingle_sets, n = [], similarity.shingle_words
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + n]) for start in starts})
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (n_common := len(x & y))
        and Fraction(n_common, len(x) + len(y) - n_common)
        >= Fraction(str(similarity.threshold))
    ]
    return shingle_sets, edges


def reference_jaccard_components(texts, similarity):
    shingle_sets, edges = reference_shingles_and_edges(texts, similarity)
    component_ids = reference_components(range(len(texts)), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [
        STRICT_SIMILARITY,
        SimilarityConfig(),
        SimilarityConfig(0.5, 1, 5, 2),
        SimilarityConfig(1.0, 1, 1, 0),
    ],
)
def test_sets_at_threshold_meet_minimum_signature_overlap(similarity):
    rng = np.random.default_rng(0)
    generator = SignatureGenerator(similarity)
    threshold = Fraction(str(similarity.threshold))
    for n_common in range(1, 400):
        n_different = int(n_common / threshold) - n_common
        for n_left_only in {0, n_different // 2}:
            elements = rng.integers(0, 2**64, n_common + n_different, np.uint64)
            shingle_sets = elements[: n_left_only + n_common], elements[n_left_only:]
            left, right = (
                {band[0]: band[1:] for band in generator.sign(shingles)}
                for shingles in shingle_sets
            )
            parity = next(iter(left))
            n_shared = len(np.intersect1d(left[parity][1], right[parity][1]))
            assert n_shared >= max(left[parity][0], right[parity][0])
            assert min(left[parity][0], right[parity][0]) >= 1


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words), " ".join(words[:11]), " ".join(words[:10])]
    texts += ["Two  WORDS", "two\nwords", "É", "é", None, "", " "]
    actual = collect_by_id(
        similar_documents(documents(spark, texts), STRICT_SIMILARITY),
        "n_shingles",
        "component_id",
    )
    expected = [
        (10, 0),
        (9, 0),
        (8, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
        (0, 7),
        (0, 8),
        (0, 9),
    ]
    assert actual == dict(enumerate(expected))


@pytest.mark.parametrize(
    "similarity", [STRICT_SIMILARITY, SimilarityConfig()], ids=["strict", "default"]
)
def test_matches_brute_force_with_dense_clusters_chains_and_boilerplate(
    spark, either_scale, similarity
):
    rng = random.Random(0)
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 100)
    texts = [*EDGE_CASE_TEXTS, *[base] * 40]
    texts += [apply_random_edits(base, rng.randint(1, 5), rng) for _ in range(150)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-60:]]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randint(1, 40))}"
        for seed in range(100)
    ]
    texts.append(generate_text("chain", 120))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    result_df = similar_documents(
        documents(spark, texts), similarity, block_shingles=4000
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_jaccard_components(texts, similarity)


def test_edge_counts_match_brute_force_with_duplicates_and_many_blocks(spark):
    rng = random.Random(1)
    base = generate_text("base", 150)
    texts = [apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(120)]
    texts += [
        *texts[:15],
        *EDGE_CASE_TEXTS,
        None,
        generate_text("pair", 90),
        generate_text("pair", 91),
    ]
    rng.shuffle(texts)
    degrees = Counter(
        chain.from_iterable(reference_shingles_and_edges(texts, SimilarityConfig())[1])
    )
    result_df = similar_documents(
        documents(spark, texts), count_links=True, block_shingles=3000
    )
    assert collect_by_id(result_df, "n_links") == {
        doc_id: degrees[doc_id] for doc_id in range(len(texts))
    }


def test_empty_input_returns_no_edge_counts(spark):
    assert (
        collect_by_id(
            similar_documents(documents(spark, []), count_links=True), "n_links"
        )
        == {}
    )


def make_template_pages(n_pages, n_unique_words):
    template = generate_text("template", 200)
    suffixes = [
        " ".join(f"w{page}x{n}" for n in range(n_unique_words))
        for page in range(n_pages)
    ]
    return [f"{template} {suffix}" for suffix in suffixes]


@pytest.mark.parametrize(
    "similarity, n_own_words", [(STRICT_SIMILARITY, 15), (SimilarityConfig(), 30)]
)
def test_finds_all_injected_near_duplicates_among_template_pages(
    spark, similarity, n_own_words
):
    rng, texts = random.Random(2), make_template_pages(300, n_own_words)
    texts += [f"{text} and more" for text in texts[:20]]
    texts += [
        text.rsplit(" ", rng.randint(1, 4))[0] + " other end" for text in texts[20:80]
    ]
    template_words = generate_text("form", 200).split()
    for page in range(400):
        edit_positions = rng.sample(range(5, 200, 5), 3)
        texts.append(
            " ".join(
                f"v{page}" if n in edit_positions else word
                for n, word in enumerate(template_words)
            )
        )
    rng.shuffle(texts)
    expected = reference_jaccard_components(texts, similarity)
    assert 300 < len({component_id for _, component_id in expected.values()}) < 720
    result_df = similar_documents(
        documents(spark, texts), similarity, block_shingles=1000
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


def test_non_matching_template_pages_are_pruned_before_block_comparison(
    spark, monkeypatch
):
    original_links_in_blocks = JaccardVerifier._links_in_blocks
    member_counts = []

    def spy_links_in_blocks(verifier, members):
        member_counts.append(members.count())
        return original_links_in_blocks(verifier, members)

    monkeypatch.setattr(JaccardVerifier, "_links_in_blocks", spy_links_in_blocks)
    result_df = similar_documents(
        documents(spark, make_template_pages(5000, 15)), STRICT_SIMILARITY
    )
    assert result_df.filter("doc_id != component_id").isEmpty()
    assert sum(member_counts) < 1000


def test_large_bucket_with_few_comparisons_per_task_is_not_split(spark, monkeypatch):
    original_split_check = crowds._worth_dividing
    member_counts = []

    def spy_split_check(members):
        member_counts.append(members.count())
        return original_split_check(members)

    monkeypatch.setattr(crowds, "_worth_dividing", spy_split_check)
    monkeypatch.setattr(crowds, "n_tasks", lambda _: 200)
    monkeypatch.setattr(
        crowds, "divide_crowds", lambda *_: pytest.fail("a crowd was divided")
    )
    texts = make_template_pages(300, 30)
    texts += [f"{text} and more" for text in texts[-20:]]
    result_df = similar_documents(documents(spark, texts), block_shingles=5000)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_jaccard_components(texts, SimilarityConfig())
    assert sum(member_counts) > 0
