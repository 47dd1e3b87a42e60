"""Line formats and sort orders for the text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from trailmood.functions.columns import partition_point, long_array, to_sortable_string
from trailmood.functions.fields import join_fields
from trailmood.primitives.ranking import with_global_row_number
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize
from trailmood.sinks.files import partition_and_sort, write_lines, write_text_segments
from trailmood.sources.textfiles import read_numbered_lines

PIECE_BYTES = 128 * 1024 * 1024
_RECORD_SEPARATOR = ", "


def sentiment_report(totals: DataFrame) -> DataFrame:
    """Build ``<city> <weekday><tab><sentiment>`` lines, numbered by the text before the tab.

    Weekdays therefore sort alphabetically, and "York Haven Friday" comes before "York Monday".
    """
    label = join_fields("city", "weekday", separator=" ")
    df = totals.select("city", "weekday", "sentiment")
    numbered = with_global_row_number(df, [label], "line_no")
    return numbered.withColumn("line", join_fields(label, "sentiment"))


def write_sentiment_report(
    totals: DataFrame, path: str, n_files: int | None = None
) -> DataFrame:
    """Write the ``sentiment_report`` of city and weekday totals, and return its rows."""
    report = sentiment_report(totals)
    write_lines(report, path, order_by=["line_no"], n_files=n_files)
    return report


def write_histogram(
    histogram: DataFrame,
    path: str,
    n_files: int | None = None,
    *,
    legacy_truncate: bool = False,
) -> DataFrame:
    """Write ``<size>, <sessions>`` lines by ascending size, and return their rows.

    ``legacy_truncate`` reproduces the legacy output, which omitted sizes greater than the number
    of distinct sizes.
    """
    line = join_fields("n_checkins", "n_sessions", separator=", ")
    report = materialize(histogram.withColumn("line", line), "histogram")
    if legacy_truncate:
        report = report.filter(col("n_checkins") <= report.count())
    write_lines(report, path, order_by=["n_checkins"], n_files=n_files)
    return report


def write_session_lists(
    df: DataFrame,
    path: str,
    n_files: int | None = None,
    *,
    piece_bytes: int = PIECE_BYTES,
) -> None:
    """Write one ``[record, record, ...]`` line per session, sorted by ``session_rank`` and ``seq``.

    Concatenating the part files in path order gives the export, with exactly one line break per
    session. A task cannot hold an arbitrarily long line, so lines over ``piece_bytes`` are split
    across tasks and span several part files. In that case the files are written to numbered
    directories and ``n_files`` is not supported. ``df`` should be a materialized table.
    """
    record_bytes = octet_length("line") + len(_RECORD_SEPARATOR)
    session_sizes = df.groupBy("session_rank").agg(F.sum(record_bytes).alias("n_bytes"))
    oversized_ranks = sorted(
        rank
        for rank, _ in session_sizes.filter(
            session_sizes.n_bytes > piece_bytes
        ).collect()
    )
    if not oversized_ranks:
        write_lines(
            _format_list_pieces(df, lit(0)),
            path,
            order_by=["session_rank"],
            n_files=n_files,
        )
        return
    if n_files:
        raise ValueError(
            f"the session of rank {oversized_ranks[0]} needs more than {n_files} file(s)"
        )

    running_bytes_df = (
        Sequences.of(df, ["session_rank"], ["seq"])
        .with_running_sum(n_bytes=record_bytes)
        .rows
    )
    pieces = materialize(
        _format_list_pieces(running_bytes_df, ceil(col("n_bytes") / piece_bytes)),
        "pieces",
    )
    # Segments alternate: an oversized session's non-final pieces, then its final piece together
    # with the regular sessions that follow it.
    n_oversized = partition_point(
        long_array(oversized_ranks), lambda rank: rank <= col("session_rank")
    )
    pieces = pieces.withColumn(
        "stretch", to_sortable_string(2 * n_oversized + col("closes").cast("int"))
    )
    order = ["stretch", "session_rank", "piece_no"]
    dfs_by_line_sep = {
        "\n": pieces.filter("closes"),
        _RECORD_SEPARATOR: pieces.filter("NOT closes"),
    }
    write_text_segments(
        {
            line_sep: partition_and_sort(segment_df, order)
            for line_sep, segment_df in dfs_by_line_sep.items()
        },
        path,
    )


def read_session_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read a session export as ``line_no``, ``piece_no`` and ``line`` (the text of the piece).

    A line that spans several part files has one row per file. ``piece_no`` is global across lines.
    """
    pieces = read_numbered_lines(spark, path).withColumnRenamed("line_no", "piece_no")
    non_final_pieces = pieces.filter(col("line").endswith(_RECORD_SEPARATOR)).select(
        "piece_no"
    )
    non_final_numbers = long_array(
        sorted(number for (number,) in non_final_pieces.collect())
    )
    line_no = col("piece_no") - partition_point(
        non_final_numbers, lambda number: number < col("piece_no")
    )
    return pieces.select(line_no.alias("line_no"), "piece_no", "line")


def _format_list_pieces(df: DataFrame, piece_no: Column) -> DataFrame:
    """Format each piece of a session's line, flagging the final piece in ``closes``."""
    records = sort_array(collect_list(struct("seq", "line")))["line"]
    is_final_piece = F.max("seq") == F.max("n_checkins")
    line = concat(
        when(F.min("seq") == 1, "[").otherwise(""),
        array_join(records, _RECORD_SEPARATOR),
        when(is_final_piece, "]").otherwise(""),
    )
    pieces = df.groupBy("session_rank", piece_no.cast("bigint").alias("piece_no"))
    return pieces.agg(line.alias("line"), is_final_piece.alias("closes"))
