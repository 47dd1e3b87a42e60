"""Small test corpora and related helpers. All texts are synthetic."""

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ly wh ou ed".split(),
    "de": "sch ung keit ei ch ver ge ü ß lich be ö pf tz heit".split(),
    "fr": "eau oi é è ç ment que ai eux ier le tre ê aux ré".split(),
}

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "row best content digest salt kept kept_id keep_id shard slot position block place size key "
    "count cell n_tokens n_copies rate spans node component_id n_shingles score part ids col _rank"
).split() + ["a.b"]


def generate_text(seed, n_words, lang="en"):
    """Generate synthetic sentences deterministically from the arguments."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 !!!",
    "it's  two spaces\n\n and no-break 　 wide 'quoted' ends ",
    "nul\0byte " * 12,
    "😀 汉字 é́ " * 30,
    "an <|endoftext|> marker",
    "a" * 3000,
    "a" * 3000,
    "ab " * 900,
    generate_text("long", 40_000),
]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from texts (ids start at 0) or ``(doc_id, text, lang, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    return df.repartition(n_partitions) if rows else df


def collect_by_id(df, *columns, key="doc_id"):
    """Collect the given columns into a dict keyed by id, asserting that ids are unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


@cache
def library_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text, end_id):
    return [
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_components(nodes, edges):
    """Map each node to its connected component using minimum-label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
