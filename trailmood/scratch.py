"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage in a way that survives executor loss, and gives the next step
accurate size statistics and column pruning.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trailmood.filesystem import HadoopPath

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)
_materialized_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="trailmood-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local master may leave it unset."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_get_process_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new unique path under the shared directory."""
    parent = _scope_folder.get()
    parent = (
        parent
        or f"{get_shared_folder(spark)}/trailmood-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch table, and return that table."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_tables[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize`` in this run. They must not be read again.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if path := _materialized_tables.pop(table, None):
            HadoopPath(table.sparkSession, path).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        HadoopPath(spark, scope_dir).remove()
