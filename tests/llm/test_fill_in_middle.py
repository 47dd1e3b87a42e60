"""Test rank/select against a linear scan, and fill-in-the-middle against a Python reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from trailmood.llm.fill_in_middle import Sentinels, fill_in_middle, restored
from trailmood.llm.swar import MarkIndex, as_words, mark_character_starts, mark_equal

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+",
    "character": r"(?s).",
}


def reference_fill_in_middle(doc_id, text, unit, percent):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    outputs = {
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
    }
    form = "spm" if hash_values[3] % 100 < 50 else "psm"
    return doc_id, len(units), form, len(prefix), len(middle), outputs[form], text


@given(st.lists(st.sampled_from(b"\n\x0b\x09\x00\x8a\xff\x80\xc3a"), max_size=70))
def test_rank_and_select_match_linear_scan(values):
    data = np.array(values, np.uint8)
    words = as_words(data)
    for bitmask, expected in (
        (mark_equal(words, ord("\n")), data == ord("\n")),
        (mark_character_starts(words), data >> 6 != 2),
    ):
        index = MarkIndex(bitmask)
        assert index.rank(np.arange(len(data) + 1)).tolist() == [
            0,
            *np.cumsum(expected),
        ]
        assert (
            index.select(np.arange(expected.sum())).tolist()
            == np.flatnonzero(expected).tolist()
        )


@pytest.mark.parametrize(
    "unit, percent", [("line", 100), ("word", 60), ("character", 100)]
)
def test_matches_reference_and_round_trips_every_text(spark, unit, percent):
    rng = random.Random(0)
    parts = [*"\n\n\n\r \t<>PSMé汉😀\u2028\0", "word", "<S", "M>", "\n" * 9]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "a <M> b\nc", "line\n" * 200_000], -20)
    )
    rows += [rows[30], (None, "no\nid\nhere")]
    examples_df = fill_in_middle(
        documents(spark, rows), unit=unit, percent=percent, seed=7
    )
    actual = examples_df.withColumn(
        "restored", restored(col("output"), col("form"))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_fill_in_middle(*row, unit, percent) for row in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_round_trips_with_custom_sentinels(spark):
    sentinels = Sentinels("«before»", "«after»", "«gap»")
    texts = [f"<P>é\n«\nline {i}\n»" for i in range(40)]
    examples_df = fill_in_middle(documents(spark, texts), sentinels=sentinels).orderBy(
        "doc_id"
    )
    actual = examples_df.select(
        "form", restored(col("output"), col("form"), sentinels)
    ).collect()
    assert [row[1] for row in actual] == texts
    assert {row.form for row in actual} == {"psm", "spm"}


@pytest.mark.parametrize(
    "strings", [("<A>", "<A>", "<M>"), ("|P|", "<S>", "<M>"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinels(strings):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*strings)
