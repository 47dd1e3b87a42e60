"""Jobs on check-in files. Each returns a DataFrame; those with an ``output`` also write to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from trailmood.functions.clock import format_timestamp
from trailmood.functions.columns import to_sortable_string
from trailmood.functions.fields import is_record, join_fields, replace_field
from trailmood.jobs.inputs import read_gazetteer
from trailmood.operators import sessions
from trailmood.operators.census import census
from trailmood.operators.checkins import with_local_time, with_nearest_city
from trailmood.scratch import materialize
from trailmood.sinks.files import (
    partition_and_sort,
    require_no_input_overlap,
    write_lines,
    write_text_segments,
)
from trailmood.sinks.reports import write_histogram, write_session_lists
from trailmood.sources.feeds import parse_records, read_checkins
from trailmood.sources.layouts import CHECKIN
from trailmood.sources.textfiles import (
    select_first_files,
    read_lines,
    read_lines_by_split,
    read_numbered_lines,
)


def rewrite_in_local_time(
    spark: SparkSession, checkins: str, output: str, *, n_files: int | None = None
) -> DataFrame:
    """Rewrite the records with local time in place of UTC, leaving other fields unchanged.

    Each input split is written to a directory with one part file, and the paths sort in input
    order. A global sort is only needed when ``n_files`` is set.
    """
    require_no_input_overlap(spark, output, checkins)
    line = replace_field(
        "line", CHECKIN.names.index("utc_time"), format_timestamp("local_time")
    )

    def rewrite_lines(lines: DataFrame) -> DataFrame:
        return with_local_time(parse_records(lines, CHECKIN)).withColumn("line", line)

    if n_files:
        sorted_lines = partition_and_sort(
            read_numbered_lines(spark, checkins), ["line_no"], n_files
        )
        write_lines(rewrite_lines(sorted_lines), output)
    else:
        _write_by_split(rewrite_lines(read_lines_by_split(spark, checkins)), output)
    return rewrite_lines(read_lines(spark, checkins)).select(
        "checkin_id", "local_time", "line"
    )


def tag_with_cities(
    spark: SparkSession, checkins: str, cities: str, output: str
) -> DataFrame:
    """Append the nearest city and its country to every record, preserving input order."""
    require_no_input_overlap(spark, output, checkins, cities)
    gazetteer = read_gazetteer(spark, cities).require_entries()
    lines = read_lines_by_split(spark, checkins)
    tagged = with_nearest_city(parse_records(lines, CHECKIN), gazetteer)
    if not gazetteer.travels_with_tasks:
        tagged = tagged.repartition("split").sortWithinPartitions("split", "place")
    line = join_fields("line", "city", "country").alias("line")
    tagged = tagged.select("checkin_id", "city", "country", line, "split", "place")
    tagged = materialize(tagged, "tagged")
    # Each input split is materialized to one file, which may be read back as several splits.
    split_key = concat_ws(
        "-", "split", to_sortable_string("_metadata.file_block_start")
    )
    _write_by_split(tagged.withColumn("split", split_key), output)
    return tagged.drop("split", "place")


def take_census(spark: SparkSession, checkins: str, cities: str) -> DataFrame:
    """Count the distinct users, check-ins, sessions, visited countries and visited cities."""
    return census(read_checkins(spark, checkins), read_gazetteer(spark, cities))


def report_session_sizes(
    spark: SparkSession,
    checkins: str,
    output: str,
    *,
    legacy_truncate: bool = False,
    n_files: int | None = None,
) -> DataFrame:
    """Write a histogram of check-ins per session."""
    require_no_input_overlap(spark, output, checkins)
    histogram = sessions.size_histogram(read_checkins(spark, checkins))
    return write_histogram(histogram, output, n_files, legacy_truncate=legacy_truncate)


def measure_sessions(
    spark: SparkSession, checkins: str, *, min_checkins: int = sessions.MIN_CHECKINS
) -> DataFrame:
    """Compute distance travelled, in input order, for sessions with at least ``min_checkins``."""
    records = read_checkins(spark, checkins, numbered=True)
    return sessions.session_distances(parse_path_columns(records), min_checkins)


def export_top_sessions(
    spark: SparkSession,
    checkins: str,
    output: str,
    *,
    top: int = sessions.TOP_SESSIONS,
    min_checkins: int = sessions.MIN_CHECKINS,
    min_km: float = sessions.MIN_DISTANCE_KM,
    n_files: int | None = None,
) -> DataFrame:
    """Export all records of the ``top`` long sessions by check-in count; 0 means no limit."""
    require_no_input_overlap(spark, output, checkins)
    records = read_checkins(spark, checkins, numbered=True)
    ranked = sessions.rank_long_sessions(
        parse_path_columns(records), min_checkins=min_checkins, min_km=min_km, top=top
    )
    rows = sessions.get_session_rows(
        records.select("session_id", "row_ord", "line"), ranked
    )
    rows = rows.withColumn("session_rank", col("session_rank").cast("int"))
    export_rows = materialize(
        rows.select(
            "session_rank", "seq", "session_id", "n_checkins", "distance_km", "line"
        ),
        "top-sessions",
    )
    write_session_lists(export_rows, output, n_files)
    return export_rows


def export_first_records(
    spark: SparkSession,
    checkins: str,
    output: str,
    n: int,
    *,
    n_files: int | None = None,
) -> DataFrame:
    """Write the first ``n`` records unchanged, or all of them if ``n`` is 0."""
    if n < 0:
        raise ValueError(f"the number of records must not be negative, got {n}")
    require_no_input_overlap(spark, output, checkins)
    source = select_first_files(spark, checkins, is_record(), n) if n else checkins
    records = read_numbered_lines(spark, source, is_record()).withColumnRenamed(
        "line_no", "seq"
    )
    first_records = records.filter(col("seq") <= n) if n else records
    write_lines(first_records, output, order_by=["seq"], n_files=n_files)
    return first_records


def export_checkins(
    checkins: DataFrame, output: str, *, n_files: int | None = None
) -> DataFrame:
    """Write typed check-ins in the file jobs' input format, then read them back and return them."""
    lines = checkins.select("row_ord", CHECKIN.render().alias("line"))
    write_lines(lines, output, order_by=["row_ord"], n_files=n_files)
    return read_checkins(checkins.sparkSession, output).select(*CHECKIN.names)


def parse_path_columns(records: DataFrame) -> DataFrame:
    """Materialize the four path columns so that later passes do not reparse the text."""
    return materialize(records.select(*sessions.PATH_COLUMNS), "paths")


def _write_by_split(lines: DataFrame, output: str) -> None:
    segments = lines.withColumnRenamed("split", "stretch").sortWithinPartitions(
        "stretch", "place"
    )
    write_text_segments({"\n": segments}, output)
