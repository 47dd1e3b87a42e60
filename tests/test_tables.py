"""Tests for committed tables, the stores built on them, and scratch space."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, xxhash64

from tests.helpers import DEGREE_KM, make_df, collect_sorted_tuples, write_files
from trailmood import scratch
from trailmood.filesystem import HadoopPath
from trailmood.jobs import deliveries
from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.jobs.stores import CheckinStore, SessionStore, store_enriched_checkins
from trailmood.sinks.tables import AppendTable, KeyedTable
from trailmood.sources.archive import restore_files

SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def test_upserts_increments_and_deletes(spark, table):
    assert collect_sorted_tuples(table.read()) == []
    table.replace(counts(spark, a=1, b=2, c=3), "start")
    snapshot_df = table.read()
    table.upsert(counts(spark, b=20, c=0, d=4), "second", delete_where=col("n") == 0)
    table.add(counts(spark, b=1, c=1), "third")
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", 21),
        ("c", 1),
        ("d", 4),
    ]
    assert collect_sorted_tuples(table.written_by("second")) == [("b", 20), ("d", 4)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_failed_commit_leaves_table_unchanged_and_retry_is_idempotent(spark, table):
    table.replace(counts(spark, a=1), "start")
    failing_df = counts(spark, a=5).withColumn("n", raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(failing_df, "next")
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.add(counts(spark, a=5), "next")
    assert collect_sorted_tuples(table.read()) == [("a", 6)]


def test_compaction_preserves_rows_and_commit_labels(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for number in [*range(9), 0]:
        table.append(spark.range(number, number + 1, numPartitions=1), f"part-{number}")
    assert collect_sorted_tuples(table.read()) == [(number,) for number in range(9)]
    assert len(table.unused_folders()) == 8


def test_rejects_path_as_commit_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.replace(counts(spark, a=1), "../elsewhere")


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/large", SCHEMA, ["key"])
    df = spark.range(2_000_000).select(F.hex(xxhash64("id")), "id").toDF("key", "n")
    table.replace(df, "start")
    lookup_df = scratch.materialize(df.filter("n % 100000 = 0"), "wanted")
    table.add(lookup_df, "doubled")
    result_df = table.lookup(lookup_df.select("key"))
    assert collect_sorted_tuples(result_df, "n") == [
        (n,) for n in range(0, 4_000_000, 200_000)
    ]
    files = [uri.removeprefix("file://") for uri in result_df.inputFiles()]
    assert sum(pq.read_metadata(file).num_rows for file in files) < 0.05 * 2_000_000
    assert table.read().count() == 2_000_000


def test_commit_is_durable_if_writer_crashes_before_listing_it(
    spark, table, monkeypatch
):
    move_to = HadoopPath.move_to

    def claim_and_crash(staging_path, claim_path):
        move_to(staging_path, claim_path)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(HadoopPath, "move_to", claim_and_crash)
        table.add(counts(spark, a=1), "first")
    for label in ("second", "first"):
        KeyedTable(spark, table.path, SCHEMA, ["key"]).add(counts(spark, a=1), label)
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_skips_stale_claim_from_crashed_writer(spark, table):
    table.replace(counts(spark, a=1), "start")
    Path(table.path, "claims", f"{2:010d}").touch()
    table.add(counts(spark, a=1), "next")
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_rejects_conflicting_or_reserved_commit_label(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    first_df, second_df = (
        make_df(spark, "checkins", [{"session_id": name}]) for name in "ab"
    )
    store.merge(first_df, "monday")
    with pytest.raises(ValueError, match="other content"):
        store.merge(second_df, "monday")
    for label in ("archive", "compaction-9"):
        with pytest.raises(ValueError, match="reserved"):
            store.merge(second_df, label)
    assert collect_sorted_tuples(store.table.read(), "session_id") == [("a",)]


def test_sessions_continue_across_deliveries_without_valid_coordinates(spark, tmp_path):
    def make_checkins_df(*lons):
        return make_df(
            spark,
            "checkins",
            [{"session_id": "s", "lat": 0, "lon": lon} for lon in lons],
        )

    store = SessionStore(spark, str(tmp_path))
    store.load(make_checkins_df(0, 1, None))
    store.merge(make_checkins_df(999), "monday")
    store.merge(make_checkins_df(None, 3, 4), "tuesday")
    assert collect_sorted_tuples(store.report("tuesday")) == [
        ("s", 7, 3, pytest.approx(4 * DEGREE_KM))
    ]


def test_merge_writes_only_incoming_checkins(spark, tmp_path):
    store = CheckinStore(spark, f"{tmp_path}/checkins")
    store.load(make_df(spark, "checkins", [{"category": "old"}] * 2))
    files = write_files(tmp_path / "new", a="2\tfirst\n02\tother\n2\tlast")
    deliveries.merge_checkins(spark, str(tmp_path), files, "monday")
    assert collect_sorted_tuples(
        store.table.read(), "checkin_id", "user_id", "category", "outcome"
    ) == [
        ("02", "other", None, "inserted"),
        ("1", None, "old", "kept"),
        ("2", "last", None, "replaced"),
    ]
    assert store.table.written_by("monday").count() == 2


def test_delivery_jobs_are_idempotent(spark, awkward_dir, tmp_path):
    names = (
        "checkin_lines",
        "tweet_lines",
        "city_lines",
        "positive_words",
        "negative_words",
    )
    checkins, tweets, cities, *word_lists = (
        restore_files(spark, awkward_dir, name) for name in names
    )

    def run_all(store):
        deliveries.load_archive(spark, store, awkward_dir, *word_lists)
        deliveries.merge_checkins(spark, store, checkins, "monday")
        totals_df = deliveries.merge_tweets(spark, store, tweets, *word_lists, "monday")
        reassigned_df = deliveries.apply_gazetteer(
            spark, store, cities, "second-edition"
        )
        return (
            collect_sorted_tuples(totals_df),
            collect_sorted_tuples(reassigned_df),
            sorted(Path(store).rglob("*")),
        )

    assert run_all(str(tmp_path)) == run_all(str(tmp_path))


def test_enriched_table_write_is_partitioned_and_idempotent(
    spark, awkward_dir, tmp_path
):
    checkins_df = read_checkin_archive(spark, awkward_dir)
    gazetteer = gazetteer_in(spark, awkward_dir)
    (tmp_path / "_temporary").mkdir()
    for _ in range(2):
        stored_df = store_enriched_checkins(checkins_df, gazetteer, str(tmp_path))
    assert collect_sorted_tuples(
        stored_df, "row_ord", "category"
    ) == collect_sorted_tuples(checkins_df, "row_ord", "category")
    assert (tmp_path / "local_date=2024-03-10").is_dir()


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3), "passing").inputFiles()[0]
    assert scoped_file.startswith("file://" + spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
