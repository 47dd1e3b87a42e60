"""Text exports of the typed archive. Any output files are written to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.checkin_files import export_checkins
from trailmood.jobs.inputs import read_checkin_archive, lexicon_in, read_tweet_archive
from trailmood.operators import sentiment, sessions
from trailmood.operators.tweets import filter_city_tweets
from trailmood.primitives import ranking
from trailmood.scratch import materialize, new_scratch_path
from trailmood.sinks import reports
from trailmood.sinks.files import write_lines
from trailmood.sources.layouts import CHECKIN
from trailmood.sources.textfiles import read_numbered_lines

FIRST_ROWS = 100


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 check-ins in input order."""
    return ranking.get_first_rows(read_checkin_archive(spark, data_dir), FIRST_ROWS)


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each check-in as a tab-separated line."""
    return read_checkin_archive(spark, data_dir).select(
        "row_ord", CHECKIN.render().alias("line")
    )


def export_checkins_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the check-in archive as TSV files and read them back as typed rows."""
    return export_checkins(
        read_checkin_archive(spark, data_dir), new_scratch_path(spark, "export")
    )


def sentiment_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per city and weekday, numbered and sorted in report order."""
    return reports.sentiment_report(_compute_sentiment_totals(spark, data_dir)).orderBy(
        "line_no"
    )


def sink_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentiment report as text and read it back as numbered lines."""
    output_path = new_scratch_path(spark, "report")
    reports.write_sentiment_report(
        _compute_sentiment_totals(spark, data_dir), output_path
    )
    return read_numbered_lines(spark, output_path)


def sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all check-ins as text in input order and read them back as numbered lines."""
    output_path = new_scratch_path(spark, "rows")
    write_lines(format_lines(spark, data_dir), output_path, order_by=["row_ord"])
    return read_numbered_lines(spark, output_path)


def sink_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session-size histogram as text and read it back as numbered lines."""
    output_path = new_scratch_path(spark, "histogram")
    reports.write_histogram(
        sessions.size_histogram(read_checkin_archive(spark, data_dir)), output_path
    )
    return read_numbered_lines(spark, output_path)


def sink_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 long sessions, one per line, and read them back."""
    checkins = read_checkin_archive(spark, data_dir)
    output_path = new_scratch_path(spark, "top-sessions")
    lines = checkins.select("session_id", "row_ord", CHECKIN.render().alias("line"))
    top_sessions = sessions.rank_long_sessions(checkins, top=sessions.TOP_SESSIONS)
    reports.write_session_lists(
        materialize(sessions.get_session_rows(lines, top_sessions), "rows"), output_path
    )
    return reports.read_session_lists(spark, output_path)


def _compute_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = filter_city_tweets(read_tweet_archive(spark, data_dir))
    return sentiment.city_weekday_sentiment(tweets, lexicon_in(spark, data_dir))
