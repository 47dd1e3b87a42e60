"""Tests that streaming jobs recover from a crash at any commit and update output for late data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    DEGREE_KM,
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_tuples,
    make_us_tweet,
)
from trailmood.filesystem import HadoopPath
from trailmood.operators.lexicon import Lexicon
from trailmood.plans import streams_sql
from trailmood.settings import INLINE_LEXICON_WORDS, STATE_LIST_ROWS, spark_settings
from trailmood.sinks.tables import CommittedTable
from trailmood.streaming import checkins, tweets
from trailmood.streaming.backfill import read_landing_streams, get_landing_folder
from trailmood.streaming.base import read_feed
from trailmood.streaming.runner import run_stream
from trailmood.streaming.state import ChangelogStateJob

FINAL_RESULTS = {
    "weekday-sentiment": streams_sql.STREAM_CITY_WEEKDAY_SENTIMENT,
    "sliding-sentiment": streams_sql.STREAM_SLIDING_SENTIMENT,
    "tweet-surroundings": streams_sql.STREAM_TWEETS_NEAR_CHECKINS,
    "hourly-activity": streams_sql.STREAM_CITY_HOURLY_CHECKINS,
    "deduplication": streams_sql.STREAM_CHECKIN_DEDUP,
    "session-distances": streams_sql.STREAM_SESSION_DISTANCE,
    "long-session-alerts": streams_sql.STREAM_LONG_SESSION_ALERTS,
    "pause-sessions": streams_sql.STREAM_GAP_SESSIONS,
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir, tmp_path_factory):
    """Crash each job after every write in batches 1 and 2; return futures of (result, restarts)."""
    create_marker = HadoopPath.create_empty_file
    save_state = ChangelogStateJob.remember
    crashed_folders = set()

    def save_state_and_crash_once(job, states, label):
        save_state(job, states, label)
        if label == "batch-2" and job.folder not in crashed_folders:
            crashed_folders.add(job.folder)
            raise RuntimeError("power cut")

    def create_marker_and_crash(path):
        create_marker(path)
        if path.uri().endswith((".batch-1", ".batch-2")):
            raise RuntimeError("power cut")

    def run_with_restarts(name, folder):
        for n_restarts in range(5):
            try:
                return (
                    run_stream(spark, name, str(folder), awkward_dir).toArrow(),
                    n_restarts,
                )
            except StreamingQueryException as error:
                assert "power cut" in str(error)
        raise AssertionError(f"{name} makes no progress")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(FINAL_RESULTS)
    ) as pool:
        patch.setattr(HadoopPath, "create_empty_file", create_marker_and_crash)
        patch.setattr(ChangelogStateJob, "remember", save_state_and_crash_once)
        folders = {name: tmp_path_factory.mktemp(name) for name in FINAL_RESULTS}
        return {
            name: pool.submit(run_with_restarts, name, folders[name])
            for name in folders
        }


@pytest.mark.parametrize("name", FINAL_RESULTS)
def test_output_is_exactly_once_after_crashes_between_commits(
    interrupted_runs, awkward_dir, name
):
    result, n_restarts = interrupted_runs[name].result()
    assert n_restarts >= 1
    assert_matches_sql(result, FINAL_RESULTS[name], awkward_dir)


def write_landing_files(job, **rows_by_feed):
    for feed in job.feeds:
        folder = Path(get_landing_folder(job, feed))
        folder.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(feed, rows_by_feed.get(feed, []))
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def ingest_and_collect(job, **rows_by_feed):
    """Write one landing file per feed, process all available data and return the result rows."""
    write_landing_files(job, **rows_by_feed)
    job.start(*read_landing_streams(job)).awaitTermination()
    return collect_sorted_tuples(job.result())


def test_late_checkin_merges_two_sessions(spark, tmp_path):
    def make_checkins(*hours):
        return [{"user_id": "7", "utc_time": at(3600 * hour)} for hour in hours]

    job = checkins.GapSessions(spark, str(tmp_path))
    assert len(ingest_and_collect(job, checkins=make_checkins(1, 13, 40))) == 3
    assert ingest_and_collect(job, checkins=make_checkins(7, 0)) == [
        ("7", at(0), at(13 * 3600), 4),
        ("7", at(40 * 3600), at(40 * 3600), 1),
    ]


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    def make_checkins(lons):
        return [
            {"row_ord": n, "session_id": "s", "lat": 0, "lon": lon}
            for n, lon in lons.items()
        ]

    job = checkins.LongSessionAlerts(spark, str(tmp_path))
    assert ingest_and_collect(job, checkins=make_checkins({1: 0, 2: 0.1})) == []
    alerts = ingest_and_collect(job, checkins=make_checkins({3: 1, 4: None, 5: 2}))
    assert alerts == [("s", 4, 4, pytest.approx(DEGREE_KM))]
    assert ingest_and_collect(job, checkins=make_checkins({6: 9})) == alerts


def test_late_checkins_update_nearby_count(spark, tmp_path):
    job = tweets.NearbyCheckinCounts(spark, str(tmp_path))
    assert ingest_and_collect(job, tweets=[make_us_tweet("", lat=0, lon=179.999)]) == [
        (1, 0)
    ]
    time_offsets = (-1801, -1800, 1800, 1800, 1801)
    nearby = [
        {"lat": 0, "lon": -179.999, "utc_time": at(seconds)} for seconds in time_offsets
    ]
    too_far = {"lat": 0.005, "lon": 179.999, "utc_time": at(0)}
    assert ingest_and_collect(job, checkins=[*nearby, too_far]) == [(1, 3)]


@pytest.mark.parametrize(
    "job_class", [tweets.WeekdaySentiment, tweets.SlidingSentiment]
)
def test_sentiment_streams_resume_after_lexicon_size_changes(
    spark, tmp_path, job_class
):
    for n_batches, words in enumerate(
        [["good"], ["good", "fine", "nice"], ["good"]], 1
    ):
        positive_df = make_df(
            spark, "positive_words", [{"word": word} for word in words]
        )
        with spark_settings(spark, {INLINE_LEXICON_WORDS.key: 2}):
            lexicon = Lexicon(positive_df, make_df(spark, "negative_words", []))
            assert lexicon.is_inline == (len(words) == 1)
            rows = ingest_and_collect(
                job_class(spark, str(tmp_path), lexicon), tweets=[make_us_tweet("good")]
            )
        assert {row[2:4] for row in rows} == {(n_batches, n_batches)}


def test_state_persists_across_batches_in_one_run(spark, tmp_path):
    job = checkins.SessionDistances(spark, str(tmp_path))
    for _ in range(3):
        write_landing_files(
            job, checkins=[{"session_id": "s", "lat": 0, "lon": lon} for lon in (0, 1)]
        )
    job.start(
        read_feed(
            spark,
            get_landing_folder(job, "checkins"),
            "checkins",
            max_files_per_batch=1,
        )
    )
    assert collect_sorted_tuples(job.result()) == [
        ("s", 6, pytest.approx(5 * DEGREE_KM))
    ]


def test_oversized_zone_state_spills_to_table_with_exact_counts(spark, tmp_path):
    def make_checkins(*seconds):
        return [{"lat": 10, "lon": 10, "utc_time": at(second)} for second in seconds]

    job = tweets.NearbyCheckinCounts(spark, str(tmp_path))
    with spark_settings(spark, {STATE_LIST_ROWS.key: 3}):
        assert ingest_and_collect(
            job, tweets=[make_us_tweet("", lat=10, lon=10)], checkins=make_checkins(1)
        ) == [(1, 1)]
        assert not job.crowds.commits()
        assert ingest_and_collect(job, checkins=make_checkins(1, 2, 3)) == [(1, 4)]
    assert job.crowds.read().count() == 4
    new_tweets = [make_us_tweet("", lat=10, lon=10, row_ord=2)]
    assert ingest_and_collect(
        job, tweets=new_tweets, checkins=make_checkins(3, -5)
    ) == [(1, 6), (2, 6)]


def test_changelog_holds_only_batch_deltas_until_compaction(spark, tmp_path):
    job = tweets.NearbyCheckinCounts(spark, str(tmp_path))
    job.N_PARTS = 2
    for batch_no in range(4):
        checkin_rows = [
            {"lat": 10, "lon": 10, "utc_time": at(10 * batch_no + n)} for n in range(10)
        ]
        tweet_rows = (
            [make_us_tweet("", lat=10, lon=10, row_ord=batch_no)]
            if batch_no in (0, 3)
            else []
        )
        actual = ingest_and_collect(job, tweets=tweet_rows, checkins=checkin_rows)
    assert actual == [(0, 40), (3, 40)]
    changelog = (
        pq.read_table(tmp_path / "changes").sort_by("batch_no")["state"].to_pylist()
    )
    assert [len(state["entries"]) for state in changelog] == [11, 11, 31, 12]


@pytest.mark.parametrize(
    "job_class",
    [
        checkins.CheckinDeduplication,
        checkins.SessionDistances,
        checkins.LongSessionAlerts,
        checkins.GapSessions,
        tweets.NearbyCheckinCounts,
    ],
)
def test_batch_accesses_state_only_for_its_keys(
    spark, tmp_path, monkeypatch, job_class
):
    def run_batch(keys):
        id_columns = ("checkin_id", "user_id", "session_id")
        rows = [
            {
                **dict.fromkeys(id_columns, str(n)),
                "lat": 10,
                "lon": 10,
                "utc_time": at(86_400 * n),
            }
            for n in keys
        ]
        write_landing_files(job, checkins=rows)
        query = job.start(*read_landing_streams(job))
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0]

    monkeypatch.setattr(
        CommittedTable, "_scan", lambda *_: pytest.fail("a table was read")
    )
    job = job_class(spark, str(tmp_path))
    run_batch(range(20_000))
    state_metrics = run_batch(range(0, 20_000, 2000))
    assert (
        state_metrics.numRowsTotal >= 20_000
        and 10 <= state_metrics.numRowsUpdated <= 160
    )
    assert 0 < state_metrics.customMetrics["rocksdbGetCount"] <= 2 * 160
