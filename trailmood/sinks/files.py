"""File sinks. Executors write output directories in parallel, and a rerun overwrites them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    monotonically_increasing_id,
    when,
)

from trailmood.filesystem import HadoopPath
from trailmood.functions.columns import ColumnOrName
from trailmood.functions.fields import join_fields
from trailmood.primitives.ranking import get_top_n_rows
from trailmood.scratch import materialize

# Matches part files, partition directories and Spark's own markers.
_OUTPUT_NAME_PATTERN = re.compile(
    r"\.?(part-\d|\w+=|_SUCCESS|_temporary|spark-staging-)"
)
_BYTE_ORDER_MARK = "\ufeff"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_lines(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[ColumnOrName] = (),
    n_files: int | None = None,
) -> None:
    """Write the ``line`` column as text, without header or quoting.

    With ``order_by``, lines are globally sorted across the part files in part number order.
    ``n_files`` sets the number of part files; by default Spark decides.
    """
    _require_replaceable(df.sparkSession, path)
    df = partition_and_sort(df, order_by, n_files)
    # Readers strip a file's leading byte-order mark, so double it if the first line starts with one.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    extra_bom = when(
        is_first_line & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    df.select(coalesce(concat(extra_bom, "line"), "line")).write.mode("overwrite").text(
        path
    )


def write_first_rows(
    df: DataFrame,
    path: str,
    n: int,
    *,
    order_by: Sequence[ColumnOrName] = (),
    n_files: int | None = None,
) -> None:
    """Write the first ``n`` rows of any table, or all if ``n`` is 0, as tab-separated lines.

    Rows are sorted by ``order_by``, then by each column from left to right. Nulls are written as
    empty fields.
    """
    top_rows = get_top_n_rows(
        materialize(df, "export"), [*order_by, *df.columns], n, "_line_no"
    )
    lines = top_rows.select("_line_no", join_fields(*df.columns).alias("line"))
    write_lines(lines, path, order_by=["_line_no"], n_files=n_files)


def write_text_segments(dfs_by_line_sep: Mapping[str, DataFrame], path: str) -> None:
    """Write text partitioned by ``stretch``, without a shuffle. Paths sort in ``stretch`` order.

    Each DataFrame's ``line`` values are written with its own line separator. Rows with the same
    ``stretch`` must already be sorted within and across partitions. Tasks assign the final file
    names, and only the last write creates the ``_SUCCESS`` marker.
    """
    _require_replaceable(next(iter(dfs_by_line_sep.values())).sparkSession, path)
    for write_no, (line_sep, df) in enumerate(dfs_by_line_sep.items(), 1):
        writer = df.select("stretch", "line").write.mode(
            "append" if write_no > 1 else "overwrite"
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            "stretch"
        )
        writer.option(_SUCCESS_MARKER_KEY, write_no == len(dfs_by_line_sep)).text(
            path, lineSep=line_sep
        )


def partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_files: int | None = None
) -> DataFrame:
    """Partition and sort ``df`` as ``write_lines`` would write it.

    Sorting reads its input twice. Filters and projections preserve partitioning and order, so a
    job with expensive ones can sort its raw lines first and then write without ``order_by``.
    """
    if order_by and n_files:
        return df.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by)
    if order_by:
        return df.orderBy(*order_by)
    return df.repartition(n_files) if n_files else df


def write_parquet(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    _require_replaceable(spark, path)
    # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def require_no_input_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting the output directory would delete an input."""
    output_prefix = HadoopPath(spark, output_path).uri().rstrip("/") + "/"
    for path in input_paths:
        if (HadoopPath(spark, path).uri() + "/").startswith(output_prefix):
            raise ValueError(f"the output {output_path} would replace the input {path}")


def _require_replaceable(spark: SparkSession, path: str) -> None:
    unexpected_names = [
        name
        for name in HadoopPath(spark, path).names()
        if not _OUTPUT_NAME_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not the output of a job"
        )
