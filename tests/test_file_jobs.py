"""Test the file-to-file jobs by checking their output files for hand-written inputs."""

from pathlib import Path

import pytest

from tests.helpers import (
    DEGREE_KM,
    MONDAY_EPOCH,
    collect_sorted_tuples,
    write_files,
    read_output_lines,
)
from tests.outages import lost_executors
from trailmood import cli
from trailmood.filesystem import HadoopPath
from trailmood.jobs import checkin_files, intake, tweet_files
from trailmood.settings import spark_settings
from trailmood.sinks.files import write_first_rows
from trailmood.sinks.reports import read_session_lists, write_session_lists

# Longitudes along the equator, in input order.
SESSIONS = {
    "a": [0, 1, 2, 3],
    "b": [0, 0.1, 0.2, 0.3],
    "c": [0, 5, 10],
    "d": [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "e": [0, 2, 1, 3],
}


def make_checkin_line(session, lon, time="2024-01-01 00:30:00", offset="-60"):
    return f"1{session}{lon}\tuser\t{session}\t{time}\t{offset}\t0\t{lon}\tFood\tCafé"


def tweet_line(text, city="York", epoch=MONDAY_EPOCH, country="US"):
    return (
        f"{epoch}\tLand\t{country}\tcity\t{city}\ten\tName\thandle\t0\t5\t{text}\t1\t2"
    )


def make_session_lines(session):
    return [make_checkin_line(session, lon) for lon in SESSIONS[session]]


RECORDS = [line for session in SESSIONS for line in make_session_lines(session)]


@pytest.fixture
def checkins(tmp_path):
    return write_files(
        tmp_path / "check ins",
        a="\n".join(["header", *RECORDS[:2]]),
        b="\n".join(["header", "", *RECORDS[2:]]),
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def sentiment_inputs(tmp_path):
    # Synthetic tweet texts.
    york_texts = [
        "good good #GOOD!",
        "good bad",
        "good,bad",
        "not good",
        "mixed",
        "Great",
        "b4ad",
        "123",
    ]
    lines = [
        "header",
        *map(tweet_line, york_texts),
        tweet_line("good", country="us"),
        *[tweet_line("bad", "York Haven", MONDAY_EPOCH + 4 * 86400)] * 2,
    ]
    return (
        write_files(tmp_path / "tweets", a="\n".join(lines)),
        write_files(tmp_path / "positive", a="good\nmixed\nGreat\n\n"),
        write_files(tmp_path / "negative", a="bad\r\nmixed\r\n"),
    )


def test_sentiment_report_sums_polarity_and_overwrites_on_rerun(
    spark, sentiment_inputs, output
):
    tweet_files.report_sentiment(spark, *sentiment_inputs, output)
    assert read_output_lines(output) == ["York Haven Friday\t-2", "York Monday\t0"]
    cli.main(
        [
            "sentiment-report",
            *sentiment_inputs,
            output,
            "--legacy-weekday",
            "--n-files",
            "1",
        ]
    )
    assert read_output_lines(output) == ["York Haven Saturday\t-2", "York Tuesday\t0"]


def test_local_time_changes_only_the_time_field(spark, tmp_path, output):
    lines = [
        make_checkin_line("s", 1) + "\t",
        "2\tshort",
        make_checkin_line("s", 2, offset="n/a"),
    ]
    input_dir = write_files(
        tmp_path / "in", a=lines[0], b="\n".join(["header", *lines[1:]])
    )
    checkin_files.rewrite_in_local_time(spark, input_dir, output)
    assert read_output_lines(output) == [
        make_checkin_line("s", 1, time="2023-12-31 23:30:00") + "\t",
        "2\tshort",
        make_checkin_line("s", 2, time="", offset="n/a"),
    ]


def test_rewrite_and_validation_preserve_line_order_across_splits(
    spark, tmp_path, output
):
    lines = [
        make_checkin_line("s" * (n % 9), n % 180, offset="0") + str(n)
        for n in range(3000)
    ]
    input_dir = write_files(
        tmp_path / "in", a="\n".join(lines[:70]), b="\n".join(lines[70:])
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 8000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, small_partition_conf):
        checkin_files.rewrite_in_local_time(spark, input_dir, f"{output}/local")
        intake.validate_lines(spark, input_dir, input_dir, f"{output}/intake")
    assert read_output_lines(f"{output}/local") == lines
    assert read_output_lines(f"{output}/intake/accepted/checkin_lines") == lines


def test_city_tagging_and_census(spark, tmp_path, output, either_scale):
    gazetteer = (
        "Alpha\t0\t1\t\tX\nBeta\t0\t-1\t\tX\nAlpha\t0\t179\t\tY\nGamma\t80\t0\t\tZ"
    )
    cities = write_files(tmp_path / "cities", a=gazetteer)
    tags = {0: "Alpha\tX", -30: "Beta\tX", -179: "Alpha\tY", 999: "\t"}
    input_dir = write_files(
        tmp_path / "in", a="\n".join(make_checkin_line("s", lon) for lon in tags)
    )
    checkin_files.tag_with_cities(spark, input_dir, cities, output)
    assert sorted(read_output_lines(output)) == sorted(
        f"{make_checkin_line('s', lon)}\t{tag}" for lon, tag in tags.items()
    )
    assert collect_sorted_tuples(
        checkin_files.take_census(spark, input_dir, cities)
    ) == [(1, 4, 1, 2, 3)]


def test_tagging_without_valid_cities_fails_and_preserves_output(
    spark, tmp_path, checkins, output
):
    checkin_files.export_first_records(spark, checkins, output, 1)
    cities = write_files(tmp_path / "cities", a="Lost\t999\t0\t\tX")
    with pytest.raises(ValueError, match="gazetteer"):
        checkin_files.tag_with_cities(spark, checkins, cities, output)
    assert read_output_lines(output) == RECORDS[:1]


def test_histogram_includes_all_sizes_unless_truncated(spark, checkins, output):
    checkin_files.report_session_sizes(spark, checkins, output)
    assert read_output_lines(output) == ["3, 1", "4, 3", "9, 1"]
    checkin_files.report_session_sizes(spark, checkins, output, legacy_truncate=True)
    assert read_output_lines(output) == ["3, 1"]


def test_distances_follow_input_order_across_files(spark, checkins):
    distances = collect_sorted_tuples(
        checkin_files.measure_sessions(spark, checkins), "session_id", "distance_km"
    )
    degrees = {session: km / DEGREE_KM for session, km in distances}
    assert degrees == pytest.approx({"a": 3, "b": 0.3, "d": 0.8, "e": 5})


def test_top_sessions_are_ranked_by_size_not_distance(
    spark, checkins, output, either_scale
):
    checkin_files.export_top_sessions(spark, checkins, output)
    assert read_output_lines(output) == [
        f"[{', '.join(make_session_lines(session))}]" for session in "dae"
    ]


@pytest.mark.parametrize("piece_bytes", [1, 150, 300])
def test_writes_one_line_per_session_for_any_chunk_size(
    spark, checkins, output, piece_bytes
):
    sessions_df = checkin_files.export_top_sessions(spark, checkins, output, top=0)
    write_session_lists(sessions_df, output, piece_bytes=piece_bytes)
    lines = [f"[{', '.join(make_session_lines(session))}]" for session in "dae"]
    assert read_output_lines(output) == lines
    assert len(list(Path(output).rglob("part-*"))) > 1

    chunks = collect_sorted_tuples(read_session_lists(spark, output))
    assert [
        "".join(text for n, _, text in chunks if n == rank) for rank in (1, 2, 3)
    ] == lines
    with pytest.raises(ValueError, match="rank 1"):
        write_session_lists(sessions_df, output, n_files=1, piece_bytes=piece_bytes)


def test_tagging_preserves_line_order_across_splits(
    spark, tmp_path, output, either_scale
):
    lines = [make_checkin_line("s", n * 7 % 180) + str(n) for n in range(1500)]
    files = {"day 9%": "\n".join(lines[:70]), "day 10é": "\n".join(lines[70:])}
    input_dir = write_files(tmp_path / "in", **files)
    cities = write_files(tmp_path / "cities", a="Alpha\t0\t1\t\tX")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 8000}):
        checkin_files.tag_with_cities(spark, input_dir, cities, output)
    assert read_output_lines(output) == [f"{line}\tAlpha\tX" for line in lines]


def test_ordered_rewrite_filesystem_calls_do_not_grow_with_split_count(
    spark, tmp_path, monkeypatch
):
    def counting_init(self, *args):
        n_calls[-1] += 1
        original_init(self, *args)

    original_init, n_calls = HadoopPath.__init__, []
    monkeypatch.setattr(HadoopPath, "__init__", counting_init)
    for n_splits in (10, 1000):
        lines = [f"{i * 7919 % 10_000:049}" for i in range(2 * n_splits)]
        input_dir = write_files(tmp_path / f"in-{n_splits}", a="\n".join(lines))
        output = tmp_path / f"out-{n_splits}"
        n_calls.append(0)
        with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
            checkin_files.rewrite_in_local_time(spark, input_dir, str(output))
        assert (
            len(list(output.rglob("part-*"))) == n_splits
            and (output / "_SUCCESS").exists()
        )
        assert read_output_lines(output) == lines
    assert n_calls[0] == n_calls[1]


def test_ordered_output_is_read_back_in_order(spark, checkins, output, tmp_path):
    checkin_files.rewrite_in_local_time(spark, checkins, output)
    exported = checkin_files.export_first_records(
        spark, output, str(tmp_path / "again"), 0
    )
    assert collect_sorted_tuples(exported) == list(
        enumerate(read_output_lines(output), 1)
    )


@pytest.mark.parametrize("n", [0, 2, 3, 1000])
def test_export_first_records(spark, checkins, output, n):
    exported = checkin_files.export_first_records(spark, checkins, output, n)
    assert read_output_lines(output) == RECORDS[: n or None]
    assert collect_sorted_tuples(exported) == list(enumerate(RECORDS[: n or None], 1))


def test_negative_record_limit_fails_and_preserves_output(spark, checkins, output):
    checkin_files.export_first_records(spark, checkins, output, 2)
    with pytest.raises(ValueError, match="negative"):
        checkin_files.export_first_records(spark, checkins, output, -1)
    assert read_output_lines(output) == RECORDS[:2]


def test_job_does_not_overwrite_input_or_unrelated_files(spark, tmp_path, checkins):
    with pytest.raises(ValueError, match="would replace the input"):
        checkin_files.export_first_records(spark, checkins, str(tmp_path), 2)
    notes_dir = write_files(tmp_path / "notes", todo="keep me")
    with pytest.raises(FileExistsError):
        checkin_files.export_first_records(spark, checkins, notes_dir, 2)
    assert (tmp_path / "notes" / "todo.txt").read_text() == "keep me"


def test_validation_either_accepts_or_quarantines_each_line(spark, tmp_path, output):
    # Synthetic malformed lines, keyed by rejection reason.
    invalid_lines = {
        "not_record": "header",
        "field_count": "1\tshort",
        "bad_time": make_checkin_line("s", 999, time="soon", offset="x"),
        "bad_offset": make_checkin_line("s", 999, offset="60.0"),
        "bad_position": make_checkin_line("s", 999),
    }
    checkins = write_files(
        tmp_path / "c", a="\n".join([*invalid_lines.values(), *RECORDS])
    )
    tweets = write_files(
        tmp_path / "t", a="\n".join([tweet_line("fine"), tweet_line("a\ttab")])
    )

    with pytest.raises(
        intake.InvalidRecordError, match="checkin_lines, line 2: field_count"
    ):
        intake.validate_lines(spark, checkins, tweets, output, strict=True)
    assert not (tmp_path / "output").exists()

    assert collect_sorted_tuples(
        intake.validate_lines(spark, checkins, tweets, output)
    ) == [
        *[
            ("checkin_lines", n, *rejection)
            for n, rejection in enumerate(invalid_lines.items(), 1)
        ],
        ("tweet_lines", 2, "field_count", tweet_line("a\ttab")),
    ]
    assert read_output_lines(f"{output}/accepted/checkin_lines") == RECORDS
    assert read_output_lines(f"{output}/accepted/tweet_lines") == [tweet_line("fine")]


def test_strict_validation_does_not_fail_on_headers(
    spark, checkins, sentiment_inputs, output
):
    quarantine = intake.validate_lines(
        spark, checkins, sentiment_inputs[0], output, strict=True
    )
    assert set(collect_sorted_tuples(quarantine, "reason")) == {("not_record",)}


def test_cli_saves_results_and_lists_queries(spark, checkins, output, capsys):
    cli.main(["session-distances", checkins, "--min-checkins", "9", "--save", output])
    assert collect_sorted_tuples(spark.read.parquet(output), "session_id") == [("d",)]
    cli.main(["list"])
    assert "city_weekday_sentiment" in capsys.readouterr().out


@pytest.mark.parametrize("n", [0, 3])
def test_write_first_rows_handles_ties_duplicates_and_nulls(spark, output, n):
    rows = [(10, "b"), (9, None), (10, "a"), (9, None), (11, "")]
    write_first_rows(spark.createDataFrame(rows, "seq int, line string"), output, n)
    assert (
        read_output_lines(output)
        == ["9\t", "9\t", "10\ta", "10\tb", "11\t"][: n or None]
    )


def test_cli_exports_first_rows_of_query(spark, data_root, output):
    data_dir = str(data_root / "sf0.001")
    options = ["--first", "5", "--order-by", "n_checkins", "--descending"]
    cli.main(["export-query", "session_sizes", data_dir, output, *options])
    sizes = collect_sorted_tuples(
        cli.run_query(spark, "session_sizes", data_dir), "session_id", "n_checkins"
    )
    largest = sorted(sizes, key=lambda row: (-row[1], row[0]))[:5]
    assert read_output_lines(output) == [f"{session}\t{n}" for session, n in largest]


def test_session_export_recovers_from_executor_loss(spark, checkins, output, tmp_path):
    checkin_files.export_top_sessions(spark, checkins, output)
    with lost_executors(spark):
        checkin_files.export_top_sessions(spark, checkins, str(tmp_path / "again"))
    assert read_output_lines(str(tmp_path / "again")) == read_output_lines(output)
