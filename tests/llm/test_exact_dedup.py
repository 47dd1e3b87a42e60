"""Test exact deduplication with hand-written cases, hash collisions and skewed duplicate groups."""

import hashlib

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import collect_by_id, documents
from trailmood.llm.exact_dedup import exact_duplicates, sha256


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab", "a b", "a\tb", "a b", "AB", None, "", " \x0b\x0c\r\n", "é", " é"]
    result_df = exact_duplicates(documents(spark, texts))
    actual = collect_by_id(result_df, "keep_id", "group_size", "kept", "digest")
    assert [actual[doc_id][:3] for doc_id in range(10)] == [
        (1, 3, False),
        (1, 3, True),
        (1, 3, False),
        (3, 1, True),
        (4, 1, True),
        (7, 3, False),
        (7, 3, False),
        (7, 3, True),
        (9, 2, False),
        (9, 2, True),
    ]
    assert actual[9][3] == hashlib.sha256("é".encode()).hexdigest()


@pytest.mark.parametrize("digest", [sha256, length], ids=["strong", "colliding"])
def test_groups_by_content_regardless_of_hash_collisions(spark, either_scale, digest):
    texts = [
        "hot" if doc_id % 3 == 0 else str(doc_id % 200) for doc_id in range(900)
    ] + ["unique"]
    result_df = exact_duplicates(documents(spark, texts, 8), digest=digest, n_salts=3)
    assert collect_by_id(result_df, "keep_id", "group_size") == {
        doc_id: (texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    }
