"""Size thresholds at which operators switch strategy. Each can be set in the Spark config.

Thresholds only affect the execution strategy, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per chunk when splitting a hot key.
MIN_PIECE_ROWS = IntSetting("spark.trailmood.minPieceRows", 100_000)

# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.trailmood.broadcastBytes", 32 * 1024 * 1024)

# Lexicons with up to this many entries are inlined in the query plan; larger ones are joined.
INLINE_LEXICON_WORDS = IntSetting("spark.trailmood.inlineLexiconWords", 20_000)

# Gazetteers with up to this many entries are shipped with the tasks; larger ones are joined by cell.
INLINE_GAZETTEER_ENTRIES = IntSetting("spark.trailmood.inlineGazetteerEntries", 10_000)

# The nearest-site search refines its grid until no cell contains more sites than this.
SITES_PER_CELL = IntSetting("spark.trailmood.sitesPerCell", 128)

# A place counts as crowded while it has more concurrent users than this.
CROWD_USERS = IntSetting("spark.trailmood.crowdUsers", 32)

# Minimum rows per block when a join key is skewed on both sides.
JOIN_BLOCK_ROWS = IntSetting("spark.trailmood.joinBlockRows", 256)

# Approximate number of rows a task holds as arrays at once; areas with more rows are split.
TASK_BLOCK_ROWS = IntSetting("spark.trailmood.taskBlockRows", 500_000)

# Table commits larger than this are partitioned by key, so lookups can skip most of the data.
UNDIVIDED_COMMIT_BYTES = IntSetting(
    "spark.trailmood.undividedCommitBytes", 4 * 1024 * 1024
)

# Maximum rows per key in the streaming state store; keys with more rows spill to a table.
STATE_LIST_ROWS = IntSetting("spark.trailmood.stateListRows", 4096)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return ``BROADCAST_BYTES``, or Spark's broadcast threshold if it is explicitly set lower."""
    limit = BROADCAST_BYTES.of(spark)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return limit
    return min(limit, spark._jconf.autoBroadcastJoinThreshold())


def n_tasks(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def spark_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
