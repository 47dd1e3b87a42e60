"""Exact deduplication that is robust to data skew and hash collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from trailmood.llm.corpus import select_texts_by_id, filter_documents_by_id, store
from trailmood.primitives.joins import join_lookup

TextFunction = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 content as lowercase hex."""
    return sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    *,
    normalize: TextFunction = without_whitespace,
    digest: TextFunction = sha256,
    n_salts: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Documents are duplicates if their normalized texts are identical. The one with the most code
    points in its original text is kept, with ties broken by smallest id. Null, empty and blank
    texts are duplicates of each other. Rows with a null id are dropped, and the rest are
    deduplicated by id. Texts are never truncated, and other columns are ignored. Empty input gives
    an empty result.

    Duplicates are aggregated in three stages, always on their full content: within each input
    partition, then by digest and salt, then by digest. A group of any size therefore reaches the
    second stage as one row per partition, spread over ``n_salts`` tasks, and the third as at most
    ``n_salts`` rows.
    """
    contents = select_texts_by_id(docs).select(
        "doc_id",
        length("text").alias("length"),
        normalize(col("text")).alias("content"),
    )
    contents = contents.withColumn("digest", digest(col("content")))
    groups = store(_aggregate_duplicates(contents, n_salts), "copy-groups")
    doc_digests = store(contents.select("doc_id", "digest"), "digests")

    grouped = join_lookup(
        doc_digests, groups.filter("content IS NULL").drop("content"), ["digest"]
    )
    collisions = groups.filter("content IS NOT NULL")
    if not collisions.isEmpty():
        matched_by_content = join_lookup(contents, collisions, ["digest", "content"])
        grouped = grouped.unionByName(matched_by_content.select(*grouped.columns))
    is_kept = col("doc_id") == col("keep_id")
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, with all their columns."""
    return filter_documents_by_id(
        docs, exact_duplicates(docs, **options).filter("kept")
    )


def _aggregate_duplicates(contents: DataFrame, n_salts: int) -> DataFrame:
    """Return one row per distinct content, with ``content`` null unless its digest collides."""
    salted = contents.select(
        "digest",
        "content",
        (spark_partition_id() % n_salts).alias("salt"),
        struct(-col("length"), "doc_id").alias("winner"),
        lit(1).alias("group_size"),
    )
    agg_exprs = [
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
    ]
    # Each partition has a single salt, so the map-side partial aggregate is the first stage.
    salted_groups = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    groups = (
        salted_groups.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        "digest",
        when(has_collision, col("content")).alias("content"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
    )
