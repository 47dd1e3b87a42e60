"""Split a raw delivery into valid lines and a quarantine table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trailmood.operators.validation import (
    NOT_RECORD,
    check_checkin_lines,
    check_tweet_lines,
)
from trailmood.sinks.files import (
    partition_and_sort,
    require_no_input_overlap,
    write_lines,
    write_parquet,
)
from trailmood.sources.textfiles import read_numbered_lines


class InvalidRecordError(ValueError):
    """Raised when strict validation finds a record that would be parsed incorrectly."""


def validate_lines(
    spark: SparkSession,
    checkins: str,
    tweets: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return the lines that downstream jobs would drop or parse incorrectly.

    Valid lines are written unchanged and in order to ``<output>/accepted/<source>``. Invalid lines
    go to ``<output>/quarantine`` with their line number and reason. With ``strict``, any error
    other than a non-record line (e.g. a header) fails the job before anything is written.
    """
    require_no_input_overlap(spark, output, checkins, tweets)
    sources = {
        "checkin_lines": (read_numbered_lines(spark, checkins), check_checkin_lines),
        "tweet_lines": (read_numbered_lines(spark, tweets), check_tweet_lines),
    }
    check_results = [
        check(lines).select(lit(source).alias("source"), "line_no", "reason", "line")
        for source, (lines, check) in sources.items()
    ]
    invalid_lines = reduce(DataFrame.unionByName, check_results).filter(
        col("reason").isNotNull()
    )
    if strict:
        _raise_on_invalid_records(invalid_lines)
    for source, (lines, check) in sources.items():
        valid_lines = check(partition_and_sort(lines, ["line_no"])).filter(
            col("reason").isNull()
        )
        write_lines(valid_lines, f"{output}/accepted/{source}")
    return write_parquet(invalid_lines, f"{output}/quarantine")


def _raise_on_invalid_records(invalid_lines: DataFrame) -> None:
    error = (
        invalid_lines.filter(col("reason") != NOT_RECORD)
        .orderBy("source", "line_no")
        .first()
    )
    if error:
        raise InvalidRecordError(
            f"{error.source}, line {error.line_no}: {error.reason}"
        )
