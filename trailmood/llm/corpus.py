"""Helpers to read corpus tables, deduplicate rows by ID and materialize large intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from trailmood.primitives.ranking import get_first_per_group
from trailmood.scratch import materialize
from trailmood.settings import spark_settings

# Once a table is written, its upstream shuffle files are never read again and can be deleted.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table of evaluation items: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID.

    Among duplicates, the row with the greatest ``content_col`` is kept. If there are no duplicates,
    only the ID column is shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if (df.groupBy(id_col).count().agg(F.max("count")).first()[0] or 0) <= 1:
        return df
    wrapped = df.select(id_col, struct("*").alias("row"))
    order_by = [col("row")[content_col].desc(), col("row").cast("string")]
    return get_first_per_group(wrapped, [id_col], order_by).select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID and with no null values."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return deduplicate_by_id(texts)


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_to_keep``, unmodified and deduplicated."""
    ids = ids_to_keep.select(col("doc_id").alias("kept_id"))
    wrapped = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return wrapped.join(ids, col("doc_id") == col("kept_id"), "left_semi").select(
        "row.*"
    )


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize a corpus-sized DataFrame with zstd compression and shuffle file cleanup."""
    with spark_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df, name)
