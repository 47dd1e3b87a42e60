"""Starts a streaming job by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmood.jobs.inputs import gazetteer_in, lexicon_in
from trailmood.sources.archive import read_table
from trailmood.streaming import checkins, tweets
from trailmood.streaming.backfill import backfill, read_landing_streams
from trailmood.streaming.base import StreamJob


def run_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    data_dir: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job: backfill it from the archive, then stream from its landing folders.

    New files go under ``<folder>/landing/<feed>``. With an ``interval`` such as "1 minute" the job
    keeps running; without one it stops when it has caught up.
    """
    job = _make_job(spark, name, folder, data_dir)
    backfill(job, *[read_table(spark, data_dir, feed) for feed in job.feeds])
    job.start(*read_landing_streams(job), interval=interval).awaitTermination()
    return job.result()


def _make_job(spark: SparkSession, name: str, folder: str, data_dir: str) -> StreamJob:
    load_lexicon = partial(lexicon_in, spark, data_dir)
    load_gazetteer = partial(gazetteer_in, spark, data_dir)
    factories: dict[str, Callable[[], StreamJob]] = {
        "weekday-sentiment": lambda: tweets.WeekdaySentiment(
            spark, folder, load_lexicon()
        ),
        "sliding-sentiment": lambda: tweets.SlidingSentiment(
            spark, folder, load_lexicon()
        ),
        "tweet-surroundings": lambda: tweets.NearbyCheckinCounts(spark, folder),
        "hourly-activity": lambda: checkins.HourlyCityActivity(
            spark, folder, load_gazetteer()
        ),
        "deduplication": lambda: checkins.CheckinDeduplication(spark, folder),
        "session-distances": lambda: checkins.SessionDistances(spark, folder),
        "long-session-alerts": lambda: checkins.LongSessionAlerts(spark, folder),
        "pause-sessions": lambda: checkins.GapSessions(spark, folder),
    }
    if name not in factories:
        raise ValueError(
            f"no streaming job is called {name}; choose from {', '.join(factories)}"
        )
    return factories[name]()
