"""Persistent tables that are bootstrapped from the archive and updated by incremental batches.

Each update is one atomic commit labeled with its batch ID. A failed job leaves the table unchanged,
and replaying a batch is idempotent. A batch that reuses an earlier batch ID with different content
is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct, to_json, when, xxhash64

from trailmood.operators.checkins import (
    deduplicate_keep_last,
    with_local_time,
    with_nearest_city,
)
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.lexicon import Lexicon
from trailmood.operators.sentiment import city_weekday_sentiment
from trailmood.operators.sessions import (
    PATH_COLUMNS,
    extend_summaries,
    summarize_sessions,
)
from trailmood.operators.tweets import filter_city_tweets
from trailmood.scratch import materialize, scratch_scope
from trailmood.sinks.files import write_parquet
from trailmood.sinks.tables import COMPACTION_PREFIX, KeyedTable
from trailmood.sources.layouts import CHECKIN, TWEET

ARCHIVE = "archive"


def store_enriched_checkins(
    checkins: DataFrame, gazetteer: Gazetteer, output_path: str
) -> DataFrame:
    """Write all check-ins with local time and nearest city, partitioned by ``local_date``."""
    enriched = with_nearest_city(with_local_time(checkins), gazetteer.require_entries())
    return write_parquet(enriched, output_path, partition_by=["local_date"])


def _compute_checksum(df: DataFrame, batch_id: str) -> str:
    """Return a checksum of the batch's rows, raising ``ValueError`` if ``batch_id`` is reserved."""
    if batch_id == ARCHIVE or batch_id.startswith(COMPACTION_PREFIX):
        raise ValueError(f"the label {batch_id!r} is reserved")
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
    return f"{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


class CheckinStore:
    """Stores the latest version of each check-in.

    ``outcome`` records how a row was written: ``kept`` from the archive, or ``inserted`` or
    ``replaced`` by an incremental batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, f"{CHECKIN.schema}, outcome string", ["checkin_id"]
        )

    def load(self, archive: DataFrame) -> None:
        """Initialize the table from the archive."""
        self.table.replace(
            deduplicate_keep_last(archive).withColumn("outcome", lit("kept")), ARCHIVE
        )

    def merge(self, checkins: DataFrame, batch_id: str) -> None:
        """Upsert the batch's last record for each check-in without rewriting other rows."""
        records = checkins.select("row_ord", *CHECKIN.names)
        checksum = _compute_checksum(records, batch_id)
        if self.table.has(batch_id, checksum):
            return
        with scratch_scope(self.table.spark):
            latest = materialize(deduplicate_keep_last(records), "winners")
            existing = self.table.lookup(latest.select("checkin_id"))
            replaced = existing.select("checkin_id", lit("replaced").alias("outcome"))
            changes = latest.join(replaced, "checkin_id", "left").fillna(
                {"outcome": "inserted"}
            )
            self.table.upsert(changes, batch_id, checksum)


class SessionStore:
    """Stores each session's check-in count, distance and last position for incremental updates."""

    SCHEMA = (
        "session_id string, n_checkins bigint, distance_km double, "
        "last_lat double, last_lon double, delivery string, n_new bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["session_id"])

    def load(self, archive: DataFrame) -> None:
        """Initialize the table from the archive."""
        audit_columns = {"delivery": lit(ARCHIVE), "n_new": col("n_checkins")}
        self.table.replace(
            summarize_sessions(archive).withColumns(audit_columns), ARCHIVE
        )

    def extended_by(self, checkins: DataFrame) -> DataFrame:
        """Return the affected session summaries with ``checkins`` appended, without committing."""
        new_summaries = materialize(summarize_sessions(checkins), "summaries")
        return extend_summaries(
            self.table.lookup(new_summaries.select("session_id")), new_summaries
        )

    def commit(self, summaries: DataFrame, batch_id: str, checksum: str = "") -> None:
        """Upsert the summaries returned by ``extended_by``."""
        self.table.upsert(
            summaries.withColumn("delivery", lit(batch_id)), batch_id, checksum
        )

    def merge(self, checkins: DataFrame, batch_id: str) -> None:
        """Merge a batch into the stored sessions without reading historical check-ins."""
        checksum = _compute_checksum(checkins.select(*PATH_COLUMNS), batch_id)
        if not self.table.has(batch_id, checksum):
            with scratch_scope(self.table.spark):
                self.commit(self.extended_by(checkins), batch_id, checksum)

    def report(self, latest_batch_id: str) -> DataFrame:
        """Return all sessions, with ``n_new`` counting the check-ins added by the latest batch."""
        n_new = when(col("delivery") == latest_batch_id, col("n_new")).otherwise(0)
        summaries = self.table.read().withColumn("n_new", n_new)
        return summaries.select("session_id", "n_checkins", "n_new", "distance_km")


class SentimentStore:
    """Stores running totals of English tweets and their polarity per US city and local weekday."""

    SCHEMA = "city string, weekday string, n_tweets bigint, sentiment bigint"
    KEY = ("city", "weekday")

    def __init__(self, spark: SparkSession, path: str, lexicon: Lexicon):
        self.table = KeyedTable(spark, path, self.SCHEMA, self.KEY)
        self.lexicon = lexicon

    def load(self, archive: DataFrame) -> None:
        """Initialize the table from the archive."""
        self.table.replace(self._totals(archive), ARCHIVE)

    def merge(self, tweets: DataFrame, batch_id: str) -> DataFrame:
        """Merge a batch and return all totals, with the batch's sentiment delta as ``added``."""
        batch_totals = materialize(self._totals(tweets), "sentiment")
        self.table.add(
            batch_totals,
            batch_id,
            _compute_checksum(tweets.select(*TWEET.names), batch_id),
        )
        deltas = batch_totals.select(*self.KEY, col("sentiment").alias("added"))
        return (
            self.table.read().join(deltas, list(self.KEY), "left").fillna({"added": 0})
        )

    def _totals(self, tweets: DataFrame) -> DataFrame:
        return city_weekday_sentiment(filter_city_tweets(tweets), self.lexicon)


class CityTagStore:
    """Stores check-ins tagged with their nearest city, updated for each new gazetteer version."""

    SCHEMA = (
        f"row_ord bigint, {CHECKIN.schema}, "
        "city string, country string, old_city string, old_country string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["row_ord"])

    def load(self, archive: DataFrame, gazetteer: Gazetteer) -> None:
        """Initialize the table from the archive."""
        tagged = with_nearest_city(archive, gazetteer.require_entries())
        null_old_tags = {"old_city": lit(None), "old_country": lit(None)}
        self.table.replace(tagged.withColumns(null_old_tags), ARCHIVE)

    def retag(self, gazetteer: Gazetteer, version: str) -> DataFrame:
        """Apply a gazetteer version; upsert and return only rows whose city or country changed."""
        existing = self.table.read().drop("old_city", "old_country")
        previous = existing.withColumnsRenamed(
            {"city": "old_city", "country": "old_country"}
        )
        retagged = with_nearest_city(previous, gazetteer.require_entries())
        is_unchanged = equal_null("city", "old_city") & equal_null(
            "country", "old_country"
        )
        self.table.upsert(
            retagged.filter(~is_unchanged),
            version,
            _compute_checksum(gazetteer.entries, version),
        )
        return self.table.written_by(version).select(
            "row_ord",
            "old_city",
            "old_country",
            col("city").alias("new_city"),
            col("country").alias("new_country"),
        )
