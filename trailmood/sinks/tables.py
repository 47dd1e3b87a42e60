"""Parquet tables updated through labelled, atomic commits.

A commit writes a new folder under ``data/`` and then creates an empty marker file under ``log/``.
Readers follow the log, so a partial write leaves the table unchanged. The label identifies the
delivery or batch, and committing the same label twice is a no-op, which makes retries idempotent.
Concurrency is optimistic: if two writers start from the same state, the later commit fails.

A large commit is hash-bucketed and sorted by its lookup columns, so a lookup reads only the
buckets that contain its keys. Tables that are never queried by key have no lookup columns.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trailmood.filesystem import HadoopPath
from trailmood.primitives.joins import build_range_filter, join_lookup
from trailmood.primitives.ranking import get_first_per_group
from trailmood.settings import UNDIVIDED_COMMIT_BYTES
from trailmood.sinks.commit_log import Commit, CommitLog

COMPACTION_PREFIX = "compaction-"

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_MIN_CHANGES_TO_COMPACT = 8
_MAX_BUCKETS = 65_536


class CommittedTable:
    """Base class for append-only and keyed tables: commit log, snapshots, bucketing, compaction."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, lookup_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _commit bigint, _deleted boolean"
        self._lookup_by = list(lookup_by)
        self._log = CommitLog(spark, path)

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return self._log.current()

    def has(self, label: str, fingerprint: str = "") -> bool:
        """Return whether ``label`` is committed. Raise ``ValueError`` on a fingerprint mismatch."""
        return _is_already_committed(self.commits(), label, fingerprint)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit; later commits do not affect the DataFrame."""
        return self._scan(self._live_commits()).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the materialized ``keys_df`` on a subset of the table's columns."""
        return self._matching(keys_df).select(*self.schema.names)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label."""
        df = self._scan([commit for commit in self.commits() if commit.label == label])
        return df.filter(~col("_deleted")).select(*self.schema.names)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df.withColumn("_deleted", lit(False)), _SNAPSHOT, label)

    def compact(self) -> None:
        """Rewrite the table as one snapshot, so that reads open fewer files."""
        self.replace(self.read(), f"{COMPACTION_PREFIX}{self._log.next_number}")

    def unused_folders(self) -> list[str]:
        """List folders unused by ``read``. A retention job may delete them if no writer is active."""
        live_folders = {commit.folder for commit in self._live_commits()}
        names = HadoopPath(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}" for name in names if name not in live_folders
        ]

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else commits

    def _scan(
        self, commits: Sequence[Commit], hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows of ``commits``, pruning to the buckets for ``hashes`` if given."""
        folders = []
        for commit in commits:
            folder = f"{self.path}/data/{commit.folder}"
            if hashes is None or commit.n_buckets == 1:
                folders.append(folder)
            else:
                folders += {
                    f"{folder}/bucket={key_hash % commit.n_buckets}"
                    for key_hash in hashes
                }
        if not folders:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        live_commits, hashes = self._live_commits(), None
        if not live_commits:
            return self._scan(live_commits)
        n_buckets = max(commit.n_buckets for commit in live_commits)
        if n_buckets > 1 and set(self._lookup_by) <= set(keys_df.columns):
            buckets_df = keys_df.select(self._bucket(n_buckets)).distinct()
            hashes = [key_hash for (key_hash,) in buckets_df.collect()]
        candidates_df = self._scan(live_commits, hashes).filter(
            build_range_filter(keys_df)
        )
        return join_lookup(candidates_df, keys_df, keys_df.columns, "left_semi")

    def _bucket(self, n_buckets: int) -> Column:
        lookup_cols = [
            col(name).cast(self.schema[name].dataType) for name in self._lookup_by
        ]
        return pmod(xxhash64(*lookup_cols), lit(n_buckets))

    def _commit(
        self, df: DataFrame, kind: str, label: str, fingerprint: str = ""
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, not {label!r}"
            )
        if _is_already_committed(self._log.last_seen(), label, fingerprint):
            return
        commit_number = self._log.next_number
        folder = uuid.uuid4().hex
        output_path = f"{self.path}/data/{folder}"
        df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema],
            lit(commit_number).cast("bigint").alias("_commit"),
            "_deleted",
        ).write.parquet(output_path)
        n_bytes = HadoopPath(self.spark, output_path).size()
        commit = Commit(
            commit_number, kind, n_bytes, folder, label, fingerprint=fingerprint
        )
        if self._lookup_by and n_bytes > UNDIVIDED_COMMIT_BYTES.of(self.spark):
            commit = self._divided(commit)
        self._log.publish(commit)
        if kind == _CHANGES and self._changes_outweigh_snapshot():
            self.compact()

    def _divided(self, staged_commit: Commit) -> Commit:
        """Rewrite an unpublished commit into buckets whose count and size scale with the commit."""
        n_buckets = min(
            2 << math.isqrt(staged_commit.n_bytes // 1024).bit_length(), _MAX_BUCKETS
        )
        commit = staged_commit._replace(folder=uuid.uuid4().hex, n_buckets=n_buckets)
        output_path = f"{self.path}/data/{commit.folder}"
        df = self._scan([staged_commit]).withColumn("bucket", self._bucket(n_buckets))
        df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self._lookup_by
        )
        df.write.partitionBy("bucket").parquet(output_path)
        bucket_folders = {f"bucket={bucket_id}" for bucket_id in range(n_buckets)}
        for missing_folder in bucket_folders - set(
            HadoopPath(self.spark, output_path).names()
        ):
            HadoopPath(self.spark, f"{output_path}/{missing_folder}").make_folder()
        HadoopPath(self.spark, f"{self.path}/data/{staged_commit.folder}").remove()
        return commit

    def _changes_outweigh_snapshot(self) -> bool:
        """Check if compaction is due. The threshold keeps its total cost linear in bytes written."""
        live_commits = self._live_commits()
        n_changes = sum(commit.kind == _CHANGES for commit in live_commits)
        base_size, *change_sizes = (commit.n_bytes for commit in live_commits)
        return n_changes >= _MIN_CHANGES_TO_COMPACT and sum(change_sizes) >= base_size


class AppendTable(CommittedTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` to the table."""
        self._commit(df.withColumn("_deleted", lit(False)), _CHANGES, label)


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per non-null key. Commits write only changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        lookup_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema, key if lookup_by is None else lookup_by)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the latest version of every row; later commits do not affect the DataFrame."""
        live_commits = self._live_commits()
        snapshot_df = self._scan(
            [commit for commit in live_commits if commit.kind == _SNAPSHOT]
        )
        changes_df = self._scan(
            [commit for commit in live_commits if commit.kind == _CHANGES]
        )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.unionByName(self._latest(changes_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching the materialized ``keys_df`` on some or all key columns."""
        return self._latest(self._matching(keys_df))

    def upsert(
        self,
        df: DataFrame,
        label: str,
        fingerprint: str = "",
        *,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df`` (one row per key), deleting keys whose rows match ``delete_where``."""
        is_deleted = lit(False) if delete_where is None else delete_where
        self._commit(
            df.withColumn("_deleted", is_deleted), _CHANGES, label, fingerprint
        )

    def add(self, increments_df: DataFrame, label: str, fingerprint: str = "") -> None:
        """Add the materialized ``increments_df`` to the running totals in the non-key columns."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        combined_df = self.lookup(increments_df.select(*self.key)).unionByName(
            increments_df
        )
        self.upsert(combined_df.groupBy(*self.key).agg(*sum_exprs), label, fingerprint)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = get_first_per_group(versions_df, self.key, [desc("_commit")])
        return latest_df.filter(~col("_deleted")).select(*self.schema.names)


def _is_already_committed(
    commits: Sequence[Commit], label: str, fingerprint: str
) -> bool:
    existing = next((commit for commit in commits if commit.label == label), None)
    if existing and existing.fingerprint and existing.fingerprint != fingerprint:
        raise ValueError(f"the label {label!r} has already been used for other content")
    return existing is not None
