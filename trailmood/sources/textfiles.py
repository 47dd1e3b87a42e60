"""Line readers for UTF-8 text files, optionally tracking each line's position in the input.

Input order is the natural sort order of the file paths (runs of digits compare as numbers), then
the order of the lines in each file. Lines may end in LF or CRLF.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    xxhash64,
)

from trailmood.functions.columns import to_sortable_string
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import apply_block_offsets
from trailmood.settings import get_broadcast_limit

Paths = str | list[str]

_URI_SCHEME_PATTERN = "^[^:/]+:/+"
_BYTES_PER_FILE = 24


def read_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read text files into a ``line`` column, in no particular order."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, path: Paths, predicate: Column | None = None
) -> DataFrame:
    """Read each ``line`` matching ``predicate``, numbered from 1 in input order as ``line_no``.

    Spark does not read file splits in order, so one extra pass counts the lines of each split.
    The lines themselves are not shuffled. Both passes must use the same splits, or the job fails:
    if the executor count varies, set ``spark.sql.files.minPartitionNum`` as ``build_session`` does.
    """
    lines_df = spark.read.text(path).select(
        col("value").alias("line"), "_metadata.file_path", "_metadata.file_block_start"
    )
    if predicate is not None:
        lines_df = lines_df.filter(predicate)
    numbered_df = apply_block_offsets(
        lines_df.withColumn("line_no", monotonically_increasing_id()),
        counter="line_no",
        block=["file_path", "file_block_start"],
        block_order=lambda split: (
            _natural_sort_key(split.file_path),
            split.file_block_start,
        ),
    )
    return numbered_df.select("line_no", "line")


def read_lines_by_split(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each ``line`` with its ``split`` id and within-split sort key ``place``, in one pass.

    A split id combines the file index and byte offset, so the ids sort in input order. A split's
    lines stay in one partition, and are shuffled only if the file list is too large to broadcast.
    """
    text_df = spark.read.text(path)
    uris = [
        re.sub(_URI_SCHEME_PATTERN, "", uri)
        for uri in sorted(text_df.inputFiles(), key=_natural_sort_key)
    ]
    arrays = {
        "uri": pa.array(uris, pa.string()),
        "number": pa.array(range(len(uris)), pa.int64()),
    }
    files_df = spark.createDataFrame(pa.table(arrays)).selectExpr(
        "xxhash64(uri) AS file", "number"
    )
    lines_df = text_df.select(
        col("value").alias("line"),
        xxhash64(regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")).alias(
            "file"
        ),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("place"),
    )
    if len(uris) * _BYTES_PER_FILE <= get_broadcast_limit(spark):
        lines_df = lines_df.join(broadcast(files_df), "file", "left")
    else:
        lines_df = join_lookup(
            lines_df, files_df, ["file"], "left"
        ).sortWithinPartitions("place")
    file_index = coalesce(
        "number", raise_error("a line comes from a file that was not listed")
    )
    split_id = concat_ws(
        "-", to_sortable_string(file_index), to_sortable_string("offset")
    )
    return lines_df.select("line", split_id.alias("split"), "place")


def select_first_files(
    spark: SparkSession, path: Paths, predicate: Column, n_lines: int
) -> Paths:
    """Return enough leading files for ``n_lines`` lines matching ``predicate``, or all files."""
    files = sorted(spark.read.text(path).inputFiles(), key=_natural_sort_key)
    n_files = 1
    while n_files < len(files):
        candidates = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in files[:n_files]
        ]
        if read_lines(spark, candidates).filter(predicate).count() >= n_lines:
            return candidates
        n_files *= 4
    return path


def _natural_sort_key(uri: str) -> tuple[list[str | int], str]:
    parts = re.split(r"([0-9]+)", unquote(uri))
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], uri
