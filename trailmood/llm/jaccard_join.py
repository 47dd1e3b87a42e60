"""Clusters documents by word shingle similarity using PartEnum signatures, with no false negatives.

1. Compute signatures for every document (``partenum``) and deduplicate identical shingle sets.
2. Count signatures and apply prefix filtering: each document drops as many of its most frequent
   signatures as it safely can, which removes those that only represent boilerplate.
3. For each remaining signature, assign its documents to a pivot, the one with the smallest id.
4. Verify each pivot's candidate cluster exactly, using a template for large ones (``crowds``).
5. Optionally count links. All lie within a component, so its blocks are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from trailmood.llm.batches import rebatch_by_text_bytes
from trailmood.llm.corpus import select_texts_by_id, filter_documents_by_id, store
from trailmood.llm.crowds import JaccardVerifier
from trailmood.llm.partenum import (
    SignatureGenerator,
    SimilarityConfig,
    compute_shingle_hashes,
)
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import discard

# One row per document and band. The shingle set's ``digest`` is set only for its own band.
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "parity": pa.int64(),
        "n_shared": pa.int64(),
        "signatures": pa.list_(pa.int64()),
    }
)
_SIGNATURE_DDL = (
    "doc_id bigint, n_shingles bigint, digest binary, parity bigint, n_shared bigint, "
    "signatures array<bigint>"
)
_TEXT_BYTES_PER_BATCH = 4 << 20


def similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold, and
    ``component_id`` is the smallest id in the connected component. Shingles are compared by 64-bit
    hashes. Texts that are null or contain no words have no shingles and no links. Rows with a null
    id are dropped, and the rest are deduplicated by id. ``block_shingles`` only controls task size
    in the final steps. Texts are never truncated, and other columns are ignored. Empty input gives
    an empty result.

    ``count_links`` adds ``n_links``, the number of directly linked documents, including exact
    duplicates. Exact duplicates add no cost, but the work is quadratic in the number of distinct
    shingle sets in a component.
    """
    texts = select_texts_by_id(docs)
    signatures = store(_compute_signatures(texts, similarity), "signatures")
    documents = store(_with_representatives(signatures), "representatives")
    representative_ids = documents.filter("doc_id = node AND n_shingles > 0").select(
        "doc_id"
    )
    assignments = store(
        _assign_pivots(_prefix_filter_signatures(signatures, representative_ids)),
        "followers",
    )
    discard(signatures)

    candidate_ids = assignments.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    shingle_sets = store(
        _compute_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), similarity
        ),
        "sets",
    )
    verifier = JaccardVerifier(shingle_sets, similarity, block_shingles)
    components = verifier.groups(assignments)
    clustered = join_lookup(documents, components, ["node"], "left")
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("component", "node").alias("component_id"),
    ]
    if count_links:
        counts = store(_count_links(documents, components, verifier), "link-counts")
        clustered = join_lookup(clustered, counts, ["node"], "left")
        columns.append(coalesce("n_links", lit(0)).alias("n_links"))
    discard(assignments, shingle_sets)
    return clustered.select(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each ``similar_documents`` component."""
    return filter_documents_by_id(
        docs, similar_documents(docs, similarity).filter("doc_id = component_id")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    generator = SignatureGenerator(similarity)

    def generate_signature_rows(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = compute_shingle_hashes(text, similarity.shingle_words)
        digest = xxh3_128_digest(shingles)
        for band in generator.sign(shingles) if len(shingles) else [(0, 0, [])]:
            yield doc_id, len(shingles), digest, *band
            digest = None

    def generate_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
            contents = batch["text"].cast(pa.binary()).to_pylist()
            documents = zip(batch["doc_id"].to_pylist(), contents)
            rows = [
                row
                for document in documents
                for row in generate_signature_rows(*document)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_SIGNATURE_SCHEMA)

    return texts.mapInArrow(generate_signature_batches, _SIGNATURE_DDL)


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``node``, the lowest id with the same non-empty set."""
    documents = signatures.filter("digest IS NOT NULL").select(
        "doc_id", "n_shingles", "digest"
    )
    duplicates = documents.filter("n_shingles > 0").groupBy("digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("node"), count("*").alias("n")
    ).filter("n > 1")
    joined = join_lookup(
        documents, store(duplicates.drop("n"), "equal-sets"), ["digest"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
    )


def _prefix_filter_signatures(
    signatures: DataFrame, representative_ids: DataFrame
) -> DataFrame:
    """Prune to ``doc_id`` and ``signature`` rows such that similar documents still share one.

    Similar documents share at least ``n_shared`` signatures. The rarest of those cannot be among
    either document's ``n_shared`` - 1 most frequent. Signatures unique to one document are dropped.
    """
    entries = signatures.select("doc_id", explode("signatures").alias("signature"))
    counts = store(
        entries.groupBy("signature").count().filter("count > 1"), "signature-counts"
    )
    shared = store(join_lookup(entries, counts, ["signature"]), "shared-signatures")

    by_frequency_asc = sort_array(collect_list(struct("count", "signature")))[
        "signature"
    ]
    grouped = shared.groupBy("doc_id", col("signature").bitwiseAND(1).alias("parity"))
    min_overlaps = signatures.select("doc_id", "parity", "n_shared").join(
        representative_ids, "doc_id", "left_semi"
    )
    prefix_length = greatest(size("ranked") - col("n_shared") + 1, lit(0)).cast("int")
    prefix_signatures = (
        grouped.agg(by_frequency_asc.alias("ranked"))
        .join(min_overlaps, ["doc_id", "parity"])
        .select(
            "doc_id", explode(F.slice("ranked", 1, prefix_length)).alias("signature")
        )
    )
    prefix_signatures = store(prefix_signatures, "telling-signatures")
    discard(counts, shared)
    return prefix_signatures


def _assign_pivots(entries: DataFrame) -> DataFrame:
    """Pair each signature's smallest id, its ``pivot``, with every other ``doc_id`` sharing it."""
    pivots = entries.groupBy("signature")
    pivots = pivots.agg(F.min("doc_id").alias("pivot"), count("*").alias("n"))
    pivots = store(pivots.filter("n > 1").drop("n"), "pivots")
    assignments = join_lookup(entries, pivots, ["signature"]).filter(
        col("doc_id") != col("pivot")
    )
    return assignments.select("pivot", "doc_id").distinct()


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("binary")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            compute_shingle_hashes(text.as_py(), similarity.shingle_words)
            for text in batch
        )
        return pa.array([hashes.tobytes() for hashes in shingle_sets], pa.binary())

    return texts.select(
        "doc_id", hash_shingles(col("text").cast("binary")).alias("shingles")
    )


def _count_links(
    documents: DataFrame, components: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Return ``n_links`` for each ``node`` whose documents have at least one link."""
    copy_counts = documents.groupBy("node").agg(count("*").alias("n_copies"))
    duplicate_links = copy_counts.filter("n_copies > 1").select(
        "node", col("n_copies") - 1
    )
    partial_counts = verifier.link_counts(components, copy_counts).union(
        duplicate_links
    )
    return partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
