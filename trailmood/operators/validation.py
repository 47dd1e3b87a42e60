"""Validation of raw input lines, flagging those that the jobs would drop or parse incorrectly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from trailmood.functions.fields import is_record
from trailmood.functions.geo import has_valid_coordinates
from trailmood.sources.layouts import CHECKIN, TWEET, RecordLayout

NOT_RECORD = "not_record"


def check_checkin_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check for each check-in line, or null if it is valid."""
    checks = {
        "bad_time": col("utc_time").isNotNull(),
        "bad_offset": col("tz_offset_min").isNotNull(),
        "bad_position": has_valid_coordinates(),
    }
    return _with_rejection_reason(lines, CHECKIN, checks)


def check_tweet_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check for each tweet line, or null if it is valid."""
    checks = {
        "bad_time": col("utc_epoch_s").isNotNull(),
        "bad_offset": col("tz_offset_min").isNotNull(),
    }
    return _with_rejection_reason(lines, TWEET, checks)


def _with_rejection_reason(
    lines: DataFrame, layout: RecordLayout, field_checks: dict[str, Column]
) -> DataFrame:
    checks = {
        NOT_RECORD: is_record(),
        "field_count": col("n_fields") == len(layout.names),
        **field_checks,
    }
    failures = [
        when(~coalesce(is_valid, lit(False)), reason)
        for reason, is_valid in checks.items()
    ]
    return layout.parse(lines).select(
        *lines.columns, coalesce(*failures).alias("reason")
    )
