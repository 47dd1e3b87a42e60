"""Base classes for streaming jobs that retain per-key state indefinitely.

The set of ids, sessions and users is unbounded, and keys never expire. State is kept in Spark's
RocksDB state store, which supports point reads and writes, so a batch's cost depends on its own
keys rather than the total state size. The jobs only write to their tables and never do lookups.

State comes from a standard streaming aggregation. Spark partially aggregates each task's rows
before they reach the store, so a hot key arrives as one row per task. The input rows bypass the
store, and the ``foreachBatch`` step handles key skew in the same way as any batch job.
"""

from __future__ import annotations

from abc import abstractmethod
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trailmood.filesystem import HadoopPath
from trailmood.scratch import materialize, new_scratch_path
from trailmood.settings import spark_settings
from trailmood.streaming.base import BATCH_PREFIX, StreamJob

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# A query copies the session config at startup, and jobs may start from multiple threads.
_query_start_lock = Lock()


class StatefulJob(StreamJob):
    """A job that receives each micro-batch together with the state for its keys."""

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of input rows to process."""

    @abstractmethod
    def states(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation that maintains the state."""

    @abstractmethod
    def update(self, df: DataFrame, state_df: DataFrame, label: str) -> None:
        """Commit a non-empty micro-batch. Must be idempotent."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        df = self.rows(*streams)
        state_df = self.states(df).select(struct("*").alias("state"))
        return state_df.unionByName(
            df.select(struct("*").alias("row")), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Materialize the batch, since every action on it would update the state store again. Read it
        # back in the job's session, because a stateful query's session disables adaptive execution.
        path = new_scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        combined_df = self.spark.read.schema(batch_df.schema).parquet(path)
        df, state_df = (
            combined_df.filter(f"{c} IS NOT NULL").select(f"{c}.*")
            for c in ("row", "state")
        )
        if not df.isEmpty():
            self.update(df, state_df, label)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        with _query_start_lock, spark_settings(self.spark, _ROCKSDB_SETTINGS):
            return super().start(*streams, interval=interval)


class ChangelogStateJob(StatefulJob):
    """A job whose state, such as a path length, cannot be expressed as an aggregate of its rows.

    The batch step computes the new state, and ``remember`` appends it to a changelog. The query
    reads the changelog as another stream and keeps each key's latest entry. Spark discovers new
    files only between batches, so every batch sees all the state saved by the previous one.
    """

    key_schema: str
    state_schema: str

    @abstractmethod
    def fold(self, df: DataFrame, previous_df: DataFrame, label: str) -> None:
        """Commit a batch given its keys' previous state; save the new state with ``remember``."""

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Return the state keys needed by ``df``, which may be a streaming or batch DataFrame."""
        return df.select(*self._key)

    def remembered(self) -> Column:
        """Aggregate a key's state from the ``state`` and ``batch_no`` of its changelog entries."""
        return max_by("state", "batch_no")

    def remember(self, state_df: DataFrame, label: str) -> None:
        """Replace the state of the given keys. A retry appends harmless duplicate entries."""
        state = struct(*StructType.fromDDL(self.state_schema).names).alias("state")
        batch_no = (
            lit(int(label.removeprefix(BATCH_PREFIX))).cast("bigint").alias("batch_no")
        )
        state_df.select(*self._key, state, batch_no).write.mode("append").parquet(
            self._change_log
        )

    def states(self, df: DataFrame) -> DataFrame:
        HadoopPath(self.spark, self._change_log).make_folder()
        schema = (
            f"{self.key_schema}, state struct<{self.state_schema}>, batch_no bigint"
        )
        changelog_df = self.spark.readStream.schema(schema).parquet(self._change_log)
        # An entry with a null batch_no leaves its key's state unchanged, but makes Spark emit it.
        entries_df = changelog_df.unionByName(
            self.keys_of(df), allowMissingColumns=True
        )
        return entries_df.groupBy(*self._key).agg(self.remembered().alias("state"))

    def update(self, df: DataFrame, state_df: DataFrame, label: str) -> None:
        existing_df = state_df.filter("state IS NOT NULL").select(*self._key, "state.*")
        previous_df = existing_df.join(
            self.keys_of(df).distinct(), self._key, "left_semi"
        )
        self.fold(df, materialize(previous_df, "earlier-states"), label)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or else block until caught up."""
        if interval:
            return super().start(*streams, interval=interval)
        # An availableNow trigger lists files only once, so it would miss later changelog entries.
        query = super().start(*streams, interval="0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    @property
    def _key(self) -> list[str]:
        return StructType.fromDDL(self.key_schema).names

    @property
    def _change_log(self) -> str:
        return f"{self.folder}/changes"
