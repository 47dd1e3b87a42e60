"""Batch BM25 search that reuses partial scores across queries with common terms.

1. The corpus is scanned once and split into segments of a few megabytes, each with its own inverted
   index, so posting lists stay short even for frequent terms. Document frequencies and lengths are
   aggregated across segments.
2. Queries are hash-partitioned into blocks, and each block's shared term sets are mined in one task
   (see ``shared_sums``).
3. Each (segment, block) pair is scored using only the postings for that block's terms. The task
   fills a per-document accumulator for every shared set, combines them along the sum graph and
   emits each query's local top-k. These are merged into the global top-k. Scoring is exhaustive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    xxhash64,
)

from trailmood.llm.batches import RaggedArray, rebatch_by_text_bytes, lengths_to_offsets
from trailmood.llm.corpus import select_texts_by_id, store
from trailmood.llm.shared_sums import evaluate_sum_graph, mine_shared_sets
from trailmood.llm.terms import count_terms
from trailmood.primitives.joins import fits_broadcast, join_lookup
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import discard
from trailmood.settings import n_tasks

_TEXT_BYTES_PER_SEGMENT = 4 << 20
_DOCUMENTS_PER_SEGMENT = 4096

# A posting references a document by its position in the segment. Each segment also has one row
# with a null term, which holds the document list instead of postings.
_POSTING_DTYPE = np.dtype([("place", "<u2"), ("count", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])
_INDEX_SCHEMA = "segment bigint, term binary, n_documents bigint, n_occurrences bigint, entries binary"
_GRAPH_SCHEMA = (
    "block bigint, item_ids array<bigint>, terms array<binary>, repeats array<bigint>, "
    "operands array<array<bigint>>"
)
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in fixed-point arithmetic, so scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation and ``b_percent`` controls document length
    normalization. Scores are roughly the standard BM25 scores scaled by 1e9 / (k1 + 1).
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return the inverse document frequency of a term, in thousandths."""
        return floor(1000 * ln(float(2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, k1 * (1 - b + b * dl / avgdl), in thousandths."""
        # Use Python integers because the product overflows 64 bits on a large corpus.
        length_penalty = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return self.k1_tenths * (100 - self.b_percent + length_penalty.astype(np.int64))

    def gain(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, tf / (tf + length norm), in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 10,
    scoring: BM25Scorer = BM25Scorer(),
    block_terms: int = 1 << 14,
) -> DataFrame:
    """Return the ``top`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    An item's ``text`` is its query, and each term is weighted by its frequency in the query; see
    ``terms``. Only positive scores are returned, with ties broken by ascending ``doc_id``. Null
    texts have no terms: such items match nothing, and such documents are excluded from corpus
    statistics. Both inputs are deduplicated by id, and rows with a null id are dropped.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.

    ``block_terms`` is the approximate number of query terms per graph. It does not affect results.
    """
    if top < 1:
        raise ValueError(f"at least one document must be wanted, not {top}")
    spark = docs.sparkSession
    query_terms = store(_count_query_terms(items), "item-terms")
    n_blocks = math.ceil(query_terms.count() / block_terms) or 1
    query_blocks = query_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks))
    )
    required_terms = store(
        query_blocks.select("term", "block").distinct(), "block-terms"
    )
    graphs = store(
        query_blocks.groupBy("block").applyInArrow(
            _build_shared_query_graph, _GRAPH_SCHEMA
        ),
        "graphs",
    )

    index = store(
        _build_inverted_index(select_texts_by_id(docs), required_terms.select("term")),
        "postings",
    )
    segments = index.filter("term IS NULL")
    totals = segments.agg(F.sum("n_documents"), F.sum("n_occurrences")).first()
    n_documents, n_terms = (total or 0 for total in totals)
    idf = scoring.weight(F.sum("n_documents"), n_documents).alias("weight")
    term_weights = (
        index.groupBy("term").agg(idf).filter("weight > 0").join(required_terms, "term")
    )
    term_weights = store(term_weights, "term-weights")

    def search_segment(segment_block: pa.Table, postings: pa.Table) -> pa.Table:
        documents = np.frombuffer(
            segment_block["entries"][0].as_buffer(), _DOCUMENT_DTYPE
        )
        length_norms = scoring.damping(documents["length"], n_documents, n_terms)
        scores = _score_items(segment_block, postings, length_norms, scoring)
        return _select_top_documents(
            segment_block["item_ids"][0].values, documents["doc_id"], scores, top
        )

    blocks = explode(sequence(lit(0), lit(n_blocks - 1).cast("bigint"))).alias("block")
    segment_blocks = segments.filter("n_documents > 0").select(
        "segment", blocks, "entries"
    )
    segment_blocks = join_lookup(segment_blocks, graphs, ["block"])
    postings = join_lookup(index, term_weights, ["term"]).drop("n_occurrences")
    # Both sides are small but expensive to process, so Spark must not coalesce their partitions.
    left, right = (
        side.toDF(*side.columns)
        .repartition(n_tasks(spark), "segment", "block")
        .groupBy("segment", "block")
        for side in (segment_blocks, postings)
    )
    hits = left.cogroup(right).applyInArrow(search_segment, _HITS_SCHEMA)
    top_hits = top_per_group(hits, ["item_id"], [desc("score"), "doc_id"], top, "rank")
    top_hits = store(
        top_hits.select("item_id", "rank", "doc_id", "score"), "search-results"
    )
    discard(query_terms, required_terms, graphs, index, term_weights)
    return top_hits


def _count_query_terms(items: DataFrame) -> DataFrame:
    """Return the term frequency (``repeats``) for each ``item_id`` and ``term``."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_SEGMENT):
            counts = count_terms(batch["text"])
            columns = (
                batch[0].take(counts.text),
                counts.vocabulary.take(counts.term),
                counts.count,
            )
            yield pa.record_batch(list(columns), ["item_id", "term", "repeats"])

    texts = select_texts_by_id(items.select(F.col("item_id").alias("doc_id"), "text"))
    return texts.mapInArrow(
        count_batch_terms, "item_id bigint, term binary, repeats bigint"
    )


def _build_shared_query_graph(asked: pa.Table) -> pa.Table:
    """Build a query block's sum graph as a single row. Each leaf is a (term, frequency) pair."""
    asked = asked.sort_by([("item_id", "ascending"), ("term", "ascending")])
    leaf_ids: dict[tuple[bytes, int], int] = {}
    item_leaves: dict[int, list[int]] = {}
    for item_id, *leaf in zip(
        *[asked[col].to_pylist() for col in ("item_id", "term", "repeats")]
    ):
        item_leaves.setdefault(item_id, []).append(
            leaf_ids.setdefault(tuple(leaf), len(leaf_ids))
        )
    terms, query_freqs = zip(*leaf_ids)
    graph = {
        "block": asked["block"][0].as_py(),
        "item_ids": list(item_leaves),
        "terms": terms,
        "repeats": query_freqs,
        "operands": mine_shared_sets(list(item_leaves.values()), len(leaf_ids)),
    }
    return pa.Table.from_pylist([graph])


def _build_inverted_index(texts: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Build a segmented index with ``_INDEX_SCHEMA``. A segment's id is its first ``doc_id``.

    If ``query_terms`` is small enough to broadcast, only those terms are indexed. Otherwise every
    term is indexed, and the later join with the term weights drops the unused ones.
    """
    term_filter = (
        query_terms.toArrow()["term"].unique() if fits_broadcast(query_terms) else None
    )
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(term_filter)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_SEGMENT):
            for offset in range(0, len(batch), _DOCUMENTS_PER_SEGMENT):
                yield _index_segment(
                    batch.slice(offset, _DOCUMENTS_PER_SEGMENT), broadcast_terms.value
                )

    return texts.mapInArrow(index_partition, _INDEX_SCHEMA)


def _index_segment(
    texts: pa.RecordBatch, term_filter: pa.Array | None
) -> pa.RecordBatch:
    counts = count_terms(texts["text"], term_filter)
    documents = np.rec.fromarrays(
        [texts["doc_id"].to_numpy(), counts.lengths], _DOCUMENT_DTYPE
    )
    postings = np.rec.fromarrays([counts.text, counts.count], _POSTING_DTYPE)
    term_ids, doc_freqs = np.unique(counts.term, return_counts=True)
    offsets = lengths_to_offsets(doc_freqs)
    entries = np.frombuffer(postings.tobytes() + documents.tobytes(), np.uint8)
    return pa.record_batch(
        {
            "segment": np.full(len(term_ids) + 1, documents["doc_id"][0]),
            "term": pa.concat_arrays(
                [counts.vocabulary.take(term_ids), pa.nulls(1, pa.binary())]
            ),
            "n_documents": np.append(doc_freqs, np.count_nonzero(counts.lengths)),
            "n_occurrences": np.append(
                np.diff(lengths_to_offsets(counts.count)[offsets]), counts.lengths.sum()
            ),
            "entries": RaggedArray(
                entries, np.append(offsets * _POSTING_DTYPE.itemsize, len(entries))
            ).to_binary(),
        }
    )


def _score_items(
    graph: pa.Table, postings: pa.Table, length_norms: np.ndarray, scoring: BM25Scorer
) -> Iterator[np.ndarray]:
    """Score all documents in a segment, yielding one array per item in the block."""
    entries = np.frombuffer(b"".join(postings["entries"].to_pylist()), _POSTING_DTYPE)
    doc_freqs = postings["n_documents"].to_numpy()
    doc_indices = entries["place"].astype(np.intp)
    term_scores = scoring.gain(entries["count"], length_norms[doc_indices])
    term_scores *= np.repeat(postings["weight"].to_numpy(), doc_freqs)

    offsets = lengths_to_offsets(doc_freqs).tolist()
    query_freqs = graph["repeats"][0].as_py()
    posting_rows = pc.index_in(graph["terms"][0].values, postings["term"]).to_pylist()

    def add_term(accumulator: np.ndarray, leaf: int) -> None:
        if (row := posting_rows[leaf]) is not None:
            term_slice = slice(offsets[row], offsets[row + 1])
            accumulator[doc_indices[term_slice]] += (
                query_freqs[leaf] * term_scores[term_slice]
            )

    operands = graph["operands"][0].as_py()
    n_items = len(graph["item_ids"][0])
    return evaluate_sum_graph(
        operands, len(posting_rows), n_items, len(length_norms), add_term
    )


def _select_top_documents(
    item_ids: pa.Array, doc_ids: np.ndarray, item_scores: Iterator[np.ndarray], top: int
) -> pa.Table:
    top_doc_ids = []
    top_scores = []
    k = min(top, len(doc_ids))
    for scores in item_scores:
        candidates = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], 1))
        top_indices = candidates[
            np.lexsort((doc_ids[candidates], -scores[candidates]))[:top]
        ]
        top_doc_ids.append(doc_ids[top_indices])
        top_scores.append(scores[top_indices])
    return pa.table(
        {
            "item_id": np.repeat(
                item_ids.to_numpy(), [len(ids) for ids in top_doc_ids]
            ),
            "doc_id": np.concatenate(top_doc_ids),
            "score": np.concatenate(top_scores),
        }
    )
