"""Tests for the shared-sum graph, and for BM25 ranking against a brute-force Python reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text
from trailmood.llm.lexical_search import BM25Scorer, search_documents
from trailmood.llm.shared_sums import evaluate_sum_graph, mine_shared_sets


def terms_of(text):
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def reference_bm25_search(texts, query_texts, top=10, k1=8, b=75):
    corpus = {
        doc_id: terms for doc_id, terms in enumerate(map(terms_of, texts)) if terms
    }
    n_documents = len(corpus)
    n_terms = sum(terms.total() for terms in corpus.values())
    doc_freqs = Counter(term for terms in corpus.values() for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    rows = []
    for item_id, query in enumerate(map(terms_of, query_texts)):
        scores = Counter()
        for doc_id, terms in corpus.items():
            length_norm = 100 - b + b * terms.total() * n_documents // n_terms
            for term in query.keys() & terms.keys():
                tf_weight = (
                    10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm)
                )
                scores[doc_id] += query[term] * idf[term] * tf_weight
        top_hits = sorted((+scores).items(), key=lambda hit: (-hit[1], hit[0]))[:top]
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return rows


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(st.lists(st.sets(st.integers(0, 11)), max_size=15))
def test_sum_graph_adds_each_leaf_once_per_sum(sums):
    def add_leaf(accumulator, leaf):
        accumulator[leaf] += 1

    graph = mine_shared_sets(sums, 12)
    actual = [
        totals.tolist()
        for totals in evaluate_sum_graph(graph, 12, len(sums), 12, add_leaf)
    ]
    assert actual == [[int(leaf in leaves) for leaf in range(12)] for leaves in sums]
    assert sum(map(len, graph)) <= sum(map(len, sums))


def test_overlapping_templates_are_each_evaluated_once():
    preamble = set(range(20))
    subjects = [set(range(20, 30)), set(range(30, 40))]
    sums = [preamble | subjects[i % 2] | {40 + i} for i in range(30)]
    visited = []
    list(
        evaluate_sum_graph(
            mine_shared_sets(sums, 70), 70, 30, 1, lambda _, leaf: visited.append(leaf)
        )
    )
    assert sorted(visited) == list(range(70))


@pytest.mark.parametrize("block_terms", [1 << 14, 300])
def test_matches_brute_force_with_ties_and_edge_case_texts(
    spark, either_scale, block_terms
):
    rng = random.Random(0)
    texts = [generate_text(i, rng.randint(1, 150)) for i in range(300)]
    texts += [
        *[texts[0]] * 40,
        *EDGE_CASE_TEXTS,
        "ÉA Éa éA snake_case 汉字",
        "A" * 3000,
    ]
    rng.shuffle(texts)
    query_texts = [generate_text(i, rng.randint(1, 40)) for i in range(40)]
    query_texts += [*EDGE_CASE_TEXTS, query_texts[0], "ÉA", "CASE case", "unheard of"]
    hits_df = search_documents(
        documents(spark, texts), items(spark, query_texts), block_terms=block_terms
    )
    assert collect_sorted_tuples(hits_df) == reference_bm25_search(texts, query_texts)


def test_matches_brute_force_with_many_segments_custom_params_and_zero_idf_term(spark):
    texts = [f"everywhere {generate_text(i % 5000, 4)}" for i in range(9000)]
    query_texts = [
        "everywhere",
        f"everywhere {generate_text(7, 4)}",
        generate_text("other", 30),
    ]
    docs = documents(spark, texts, n_partitions=1)
    hits_df = search_documents(
        docs, items(spark, query_texts), top=25, scoring=BM25Scorer(12, 40)
    )
    assert collect_sorted_tuples(hits_df) == reference_bm25_search(
        texts, query_texts, top=25, k1=12, b=40
    )
    assert hits_df.filter("item_id = 0").isEmpty()


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    extra_cols = [
        lit("extra").alias(name)
        for name in [*CLASHING_NAMES, "term", "rank", "segment"]
    ]
    docs = documents(
        spark, [(0, "a b"), (0, "a b"), (1, "a"), (1, "c c"), (None, "c"), (2, None)]
    )
    queries_df = items(spark, [(0, "a"), (0, "b c"), (1, None), (None, "a")])
    queries_df = queries_df.select("*", *extra_cols, lit(9).alias("doc_id"))
    hits_df = search_documents(docs.select("*", *extra_cols), queries_df)
    assert collect_sorted_tuples(hits_df) == reference_bm25_search(
        ["a b", "c c"], ["b c"]
    )


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), (["a"], []), (["?!", None], ["a"])]
)
def test_returns_no_hits_when_corpus_or_queries_have_no_terms(spark, texts, asked):
    hits_df = search_documents(documents(spark, texts), items(spark, asked))
    assert (hits_df.columns, hits_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_length_normalization_avoids_int64_overflow():
    assert BM25Scorer().damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * 7_500_025
    ]
