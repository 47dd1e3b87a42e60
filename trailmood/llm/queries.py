"""Queries that run each operator on a full input table, replacing large outputs with checksums."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from trailmood.llm.byte_bpe import RankVocabulary, encode_documents
from trailmood.llm.corpus import (
    read_benchmark,
    read_documents,
    read_embeddings,
    text_or_empty,
)
from trailmood.llm.embedding_dedup import find_embedding_duplicates
from trailmood.llm.exact_dedup import exact_duplicates
from trailmood.llm.fill_in_middle import fill_in_middle, restored
from trailmood.llm.jaccard_join import similar_documents
from trailmood.llm.language_id import fit_language_model, identify_languages
from trailmood.llm.lexical_search import search_documents
from trailmood.llm.mixing import mix_documents, tempered_margins
from trailmood.llm.packing import pack_documents
from trailmood.llm.partenum import SimilarityConfig
from trailmood.llm.repeated_passages import remove_repeated_passages
from trailmood.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from trailmood.llm.sharding import stored_size, write_shards
from trailmood.llm.token_store import write_token_store
from trailmood.scratch import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and summarise the remaining text."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and token checksum."""
    path = new_scratch_path(spark, "token-store")
    stored_docs = write_token_store(
        read_documents(spark, data_dir), path, end_id=2
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    duplicates = exact_duplicates(read_documents(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics; return each document's sampling rate and outcome."""
    mixture = mix_documents(
        read_documents(spark, data_dir), tempered_margins(), token_share=0.6
    )
    return mixture.withColumn("kept", col("n_copies") > 0)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards clustered by source, language and size, and read back document locations."""
    return write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards"), 40
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine threshold of 0.95."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir), threshold=0.95)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning match counts per pattern and all detected spans."""

    def filter_spans_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans_by_kind(RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, returning one row per piece."""
    return pack_documents(
        read_documents(spark, data_dir), end_id=0, max_length=1024
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    config = SimilarityConfig(threshold=0.9, shingle_words=3, n_subparts=3)
    return similar_documents(read_documents(spark, data_dir), config)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples and checksum the output and restored text."""
    examples = fill_in_middle(read_documents(spark, data_dir), unit="line", seed=7)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored(col("output"), col("form")), 256),
    }
    return examples.withColumns(digests).drop("output")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents with multilingual byte-level BPE and checksum the IDs and decoded bytes."""
    vocabulary = RankVocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
    return encode_documents(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
