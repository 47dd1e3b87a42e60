"""Queries that run the text readers and file jobs on the raw input in a data directory.

Raw lines are restored to text files, and outputs are written to scratch directories. To run a
job with custom input and output paths, call it from ``trailmood.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmood.functions.fields import is_record
from trailmood.jobs import checkin_files, intake, tweet_files
from trailmood.jobs.inputs import read_lexicon
from trailmood.scratch import new_scratch_path
from trailmood.sources import feeds
from trailmood.sources.archive import read_table, restore_files
from trailmood.sources.layouts import CHECKIN, TWEET

FIRST_RECORDS = 100


def scan_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed check-in records from text files, with line numbers."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    records = feeds.read_checkins(spark, input_path, numbered=True)
    return records.select(col("row_ord").alias("line_no"), *CHECKIN.names)


def scan_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed tweet records from text files, with line numbers to distinguish duplicates."""
    records = feeds.read_tweets(
        spark, restore_files(spark, data_dir, "tweet_lines"), numbered=True
    )
    return records.select(col("row_ord").alias("line_no"), *TWEET.names)


def scan_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer file as an ordered city table."""
    return feeds.read_cities(spark, restore_files(spark, data_dir, "city_lines"))


def scan_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of both word-list files, labelled with the polarity of its list."""
    return read_lexicon(spark, *_restore_word_list_files(spark, data_dir)).listed


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both word-list files into one lexicon, resolving polarity conflicts as negative."""
    lexicon = read_lexicon(spark, *_restore_word_list_files(spark, data_dir))
    return lexicon.entries.select("word", "polarity")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter headers, comments and blank lines out of the raw check-in lines."""
    return read_table(spark, data_dir, "checkin_lines").filter(is_record())


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table of raw check-in lines into typed columns without restoring files."""
    return feeds.parse_records(
        read_table(spark, data_dir, "checkin_lines"), CHECKIN
    ).drop("line")


def sentiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report of sentiment per city and weekday from tweet and word-list files."""
    input_path = restore_files(spark, data_dir, "tweet_lines")
    output_path = new_scratch_path(spark, "report")
    return tweet_files.report_sentiment(
        spark, input_path, *_restore_word_list_files(spark, data_dir), output_path
    )


def user_local_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and local weekday of every tweet in the tweet files."""
    return tweet_files.list_author_weekdays(
        spark, restore_files(spark, data_dir, "tweet_lines")
    )


def checkin_local_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the check-in files with UTC timestamps converted to local time."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    return checkin_files.rewrite_in_local_time(
        spark, input_path, new_scratch_path(spark, "local-time")
    )


def checkin_city_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the check-in files with the nearest city and its country appended."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    cities_path = restore_files(spark, data_dir, "city_lines")
    return checkin_files.tag_with_cities(
        spark, input_path, cities_path, new_scratch_path(spark, "tagged")
    )


def checkin_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, check-ins, sessions, countries and cities in the check-in files."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    return checkin_files.take_census(
        spark, input_path, restore_files(spark, data_dir, "city_lines")
    )


def session_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text histogram of session sizes from the check-in files."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    return checkin_files.report_session_sizes(
        spark, input_path, new_scratch_path(spark, "histogram")
    )


def session_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of each session with at least four check-ins in the check-in files."""
    return checkin_files.measure_sessions(
        spark, restore_files(spark, data_dir, "checkin_lines")
    )


def top_sessions_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 largest sessions covering at least 50 km from the check-in files."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    return checkin_files.export_top_sessions(
        spark, input_path, new_scratch_path(spark, "top-sessions")
    )


def first_rows_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 100 records of the check-in files as text."""
    input_path = restore_files(spark, data_dir, "checkin_lines")
    output_path = new_scratch_path(spark, "first")
    return checkin_files.export_first_records(
        spark, input_path, output_path, FIRST_RECORDS
    )


def validate_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined check-in and tweet lines, with line number and rejection reason."""
    checkins_path = restore_files(spark, data_dir, "checkin_lines")
    tweets_path = restore_files(spark, data_dir, "tweet_lines")
    return intake.validate_lines(
        spark, checkins_path, tweets_path, new_scratch_path(spark, "intake")
    )


def _restore_word_list_files(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        restore_files(spark, data_dir, name)
        for name in ("positive_words", "negative_words")
    ]
