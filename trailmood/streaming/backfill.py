"""Backfills a new streaming job by replaying the archive through it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trailmood.filesystem import HadoopPath
from trailmood.streaming.base import StreamJob, read_feed

_COMPLETION_MARKER = ".complete"


def backfill(job: StreamJob, *archive_dfs: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay one archive per feed through the job, in ``row_ord`` order, and return its result.

    Rows land batch by batch under ``get_landing_folder``, where live files can arrive later. The
    job stops after each batch and resumes from its checkpoint. Calling this again resumes an
    incomplete backfill, and is a no-op once the backfill is complete.
    """
    spark = job.spark
    if "backfilled" in HadoopPath(spark, job.folder).names():
        return job.result()
    staged_folders = {}
    for feed, archive_df in zip(job.feeds, archive_dfs, strict=True):
        staged_folders[feed] = _stage_batches(
            archive_df, f"{job.folder}/staging/{feed}", n_batches
        )
        HadoopPath(spark, get_landing_folder(job, feed)).make_folder()
    for batch_no in range(n_batches):
        for feed, folder in staged_folders.items():
            batch_path = HadoopPath(spark, f"{folder}/batch={batch_no}")
            if batch_path.names():
                batch_path.move_to(
                    HadoopPath(
                        spark, f"{get_landing_folder(job, feed)}/backfill-{batch_no}"
                    )
                )
        job.start(*read_landing_streams(job)).awaitTermination()
    HadoopPath(spark, f"{job.folder}/backfilled").create_empty_file()
    return job.result()


def get_landing_folder(job: StreamJob, feed: str) -> str:
    """Return the folder from which a backfilled job reads a feed's files."""
    return f"{job.folder}/landing/{feed}"


def read_landing_streams(job: StreamJob) -> list[DataFrame]:
    """Read the job's landing folders as streams, one per feed."""
    return [
        read_feed(job.spark, get_landing_folder(job, feed), feed) for feed in job.feeds
    ]


def _stage_batches(archive_df: DataFrame, staging_folder: str, n_batches: int) -> str:
    """Stage the archive once, in similar-sized ``row_ord`` range partitions; return the folder."""
    spark = archive_df.sparkSession
    for name in HadoopPath(spark, staging_folder).names():
        if name.endswith(_COMPLETION_MARKER):
            return f"{staging_folder}/{name.removesuffix(_COMPLETION_MARKER)}"
    quantiles = [batch_no / n_batches for batch_no in range(1, n_batches)]
    bounds = (
        archive_df.approxQuantile("row_ord", quantiles, 0.1 / n_batches)
        if quantiles
        else []
    )
    batch_col = sum(((col("row_ord") > bound).cast("int") for bound in bounds), lit(0))
    folder = f"{staging_folder}/{uuid.uuid4().hex}"
    archive_df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(folder)
    HadoopPath(spark, folder + _COMPLETION_MARKER).create_empty_file()
    return folder
