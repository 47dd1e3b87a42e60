"""Tests for all text operators and stages on nulls, duplicates, name collisions and empty input."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text
from trailmood.llm.byte_bpe import RankVocabulary, decode_documents, encode_documents
from trailmood.llm.exact_dedup import exact_duplicates
from trailmood.llm.fill_in_middle import fill_in_middle
from trailmood.llm.jaccard_join import similar_documents
from trailmood.llm.language_id import fit_language_model, identify_languages
from trailmood.llm.mixing import mix_documents, tempered_margins
from trailmood.llm.queries import MULTILINGUAL_RANKS
from trailmood.llm.repeated_passages import remove_repeated_passages
from trailmood.llm.secret_scan import find_secrets
from trailmood.llm.sharding import write_shards
from trailmood.llm.token_store import write_token_store
from trailmood.scratch import new_scratch_path

ROWS = [
    (n, t, [None, "en"][n % 2], [None, "", "web"][n % 3])
    for n, t in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [(50, generate_text(50, 40), "en", "web")] * 3 + [
    (51, "a first text"),
    (51, "a second text"),
]
ROWS += [(None, generate_text("no id", 40), "en", "web"), (None, None)]
ALL_ROW_IDS = [row[0] for row in ROWS]
DISTINCT_IDS = sorted(set(ALL_ROW_IDS) - {None})


def make_output_path(docs):
    return new_scratch_path(docs.sparkSession, "output")


def round_trip(docs):
    vocabulary = RankVocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
    return decode_documents(encode_documents(docs, vocabulary), vocabulary)


OPERATORS = {
    "passages": remove_repeated_passages,
    "tokens": lambda docs: write_token_store(
        docs, make_output_path(docs), end_id=2
    ).documents(),
    "copies": exact_duplicates,
    "mixture": lambda docs: mix_documents(docs, tempered_margins(1.0), token_share=0.5),
    "shards": lambda docs: write_shards(docs, make_output_path(docs), 4),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "secrets": find_secrets,
    "groups": similar_documents,
    "infilling": fill_in_middle,
    "round_trip": round_trip,
}
OPERATORS |= {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in STAGES
}

# Expected output IDs for operators that don't return each non-null ID exactly once.
EXPECTED_IDS = {
    "shards": ALL_ROW_IDS,
    "languages": ALL_ROW_IDS,
    "secrets": ALL_ROW_IDS,
    "infilling": ALL_ROW_IDS,
    "round_trip": ALL_ROW_IDS,
    "language_id": [row[0] for row in ROWS if any(map(str.isalpha, row[1] or ""))],
    "exact_dedup": [doc_id for doc_id in DISTINCT_IDS if doc_id not in (0, 1, 10)],
    "jaccard_join": [doc_id for doc_id in DISTINCT_IDS if doc_id != 10],
}

pytestmark = pytest.mark.filterwarnings("ignore:the margins conflict")


def run_operators(docs):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda fn: fn(docs).toArrow(), op)
            for name, op in OPERATORS.items()
        }


def to_sorted_rows(table, columns):
    return sorted(table.select(columns).to_pylist(), key=repr)


@pytest.fixture(scope="module")
def plain(spark):
    return run_operators(documents(spark, ROWS))


@pytest.fixture(scope="module")
def clashing(spark):
    extra_cols = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return run_operators(documents(spark, ROWS[::-1], 5).select(*extra_cols, "*"))


@pytest.fixture(scope="module")
def empty(spark):
    return run_operators(documents(spark, []))


@pytest.mark.parametrize("name", sorted(set(OPERATORS) - {"source_mixing", "packing"}))
def test_handles_null_and_duplicate_ids(plain, name):
    actual_ids = plain[name].result()["doc_id"].to_pylist()
    assert sorted(actual_ids, key=repr) == sorted(
        EXPECTED_IDS.get(name, DISTINCT_IDS), key=repr
    )


def test_each_id_is_packed_once_and_sampled_at_most_once(plain):
    chunks = plain["packing"].result().to_pylist()
    assert (
        sorted(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
        == DISTINCT_IDS
    )
    sampled_ids = plain["source_mixing"].result()["doc_id"].to_pylist()
    assert len(sampled_ids) == len(set(sampled_ids)) > 0
    assert set(sampled_ids) <= set(DISTINCT_IDS) - {0, 1, 2}


def test_duplicate_id_keeps_last_text_in_sort_order(plain):
    deduped_rows = plain["exact_dedup"].result().to_pylist()
    assert [row["text"] for row in deduped_rows if row["doc_id"] == 51] == [
        "a second text"
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_and_row_order_do_not_affect_results(plain, clashing, name):
    expected = plain[name].result()
    actual = clashing[name].result()
    assert to_sorted_rows(actual, expected.column_names) == to_sorted_rows(
        expected, expected.column_names
    )
    if "text" in expected.column_names:
        passthrough_cols = set(CLASHING_NAMES) - set(expected.column_names)
        assert all(
            set(actual[column].to_pylist()) == {"extra"} for column in passthrough_cols
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_columns(plain, empty, name):
    assert empty[name].result().num_rows == 0
    assert empty[name].result().column_names == plain[name].result().column_names
