"""Base class for streaming jobs: job folder, checkpointing and exactly-once micro-batches.

Feed data can arrive arbitrarily late, so no job sets a watermark and late rows are never dropped.
Totals per city and period are stored in Parquet tables; a batch reads its own periods and writes
only changed rows. State per id, session, user or place is kept in the state store; see ``state``.
Each batch is one commit per table, labelled with the batch id, so replaying a batch is a no-op.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailmood.scratch import scratch_scope
from trailmood.sources.archive import TABLE_SCHEMAS

BATCH_PREFIX = "batch-"


def read_feed(
    spark: SparkSession, folder: str, feed: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``checkins`` or ``tweets`` Parquet files under ``folder``, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder."""

    feeds: tuple[str, ...] = ("checkins",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformations, given one stream for each of ``feeds``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Commit one micro-batch of ``prepare``'s output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or run until caught up if unset."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._apply_batch)
        )
        if interval:
            return writer.trigger(processingTime=interval).start()
        return writer.trigger(availableNow=True).start()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, f"{BATCH_PREFIX}{batch_id}")
