"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last are filters: they return rows of ``docs`` unchanged, including extra columns of any
name. Every stage accepts an empty DataFrame, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trailmood.llm.corpus import read_documents, store
from trailmood.llm.exact_dedup import drop_exact_duplicates
from trailmood.llm.jaccard_join import drop_near_duplicates
from trailmood.llm.language_id import fit_language_model, filter_by_language
from trailmood.llm.mixing import sample_documents, tempered_margins
from trailmood.llm.packing import pack_documents
from trailmood.llm.partenum import SimilarityConfig
from trailmood.scratch import discard, scratch_scope
from trailmood.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is less than 60% in one language.

    The model is trained on rows that have a ``lang`` label and applied to all rows. The score
    estimates the fraction of a text in its language, regardless of the number of trained languages.
    Duplicate rows and rows with a null id are scored on their text like any other row.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.6)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Texts match at a Jaccard similarity of at least 0.8 on five-word shingles. Texts without words
    never match and are kept. Null and duplicate ids are handled as in ``drop_copies``.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, rebalancing across sources, languages and learned topics.

    A null source or language forms its own group. Texts without words are never sampled. Null and
    duplicate ids are handled as in ``drop_copies``.
    """
    non_blank_docs = docs.filter(docs["text"].rlike(r"\S"))
    return sample_documents(non_blank_docs, tempered_margins(), token_share=0.6)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens, returning one row per document chunk.

    Each document ends with EOS token id 0, so a null or empty text yields only that token. Null and
    duplicate ids are handled as in ``drop_copies``.
    """
    return pack_documents(docs, end_id=0, max_length=1024)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Pack raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
