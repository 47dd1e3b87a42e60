"""Tests for session path matching and simplification against brute-force references."""

import json
import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.helpers import (
    connect_duckdb,
    make_df,
    great_circle_km,
    collect_sorted_tuples,
    unit_vector,
    read_output_lines,
)
from trailmood.jobs.publishing import export_session_map
from trailmood.operators.map_lines import build_geojson_features, simplify_paths
from trailmood.operators.path_matching import find_matching_paths
from trailmood.plans.shared_sql import HAS_VALID_COORDS
from trailmood.settings import TASK_BLOCK_ROWS, spark_settings


def make_checkins_df(spark, tracks):
    rows = [
        {"session_id": name, "lat": lat, "lon": lon}
        for name in tracks
        for lat, lon in tracks[name]
    ]
    return make_df(spark, "checkins", rows)


def frechet_km(a, b):
    dp = {(-1, -1): 0.0}
    for i, j in np.ndindex(len(a), len(b)):
        prev_min = min(
            dp.get(cell, math.inf) for cell in [(i - 1, j), (i, j - 1), (i - 1, j - 1)]
        )
        dp[i, j] = max(prev_min, great_circle_km(a[i], b[j]))
    return dp[len(a) - 1, len(b) - 1]


def max_arc_deviation_km(positions):
    """Return the maximum distance from an interior point to the sampled arc between the endpoints."""
    start, *interior, end = (np.array(unit_vector(*position)) for position in positions)
    max_deviation = 0.0
    for point in np.unique(interior, axis=0):
        centre = 0.5
        for radius in (0.5, 0.005, 0.00005):
            fractions = np.linspace(centre - radius, centre + radius, 201).clip(0, 1)
            arc = start + fractions[:, None] * (end - start)
            chords = np.linalg.norm(
                arc / np.linalg.norm(arc, axis=1)[:, None] - point, axis=1
            )
            centre = fractions[chords.argmin()]
        max_deviation = max(max_deviation, 6372.8 * chords.min())
    return max_deviation


def assert_valid_simplification(paths, retained_rows):
    n_redundant = 0
    for path in paths:
        indices = [
            index for index, (row_ord, _) in enumerate(path) if row_ord in retained_rows
        ]
        positions = [position for _, position in path]
        assert (indices[0], indices[-1]) == (0, len(path) - 1)
        assert all(
            max_arc_deviation_km(positions[a : b + 1]) <= 1.0001
            for a, b in pairwise(indices)
        )
        n_redundant += sum(
            max_arc_deviation_km(positions[a : b + 1]) < 1
            for a, b in zip(indices, indices[2:])
        )
    assert retained_rows <= {row_ord for path in paths for row_ord, _ in path}
    assert n_redundant <= 0.05 * len(retained_rows)


def test_path_matching_equals_brute_force_on_shared_routes(spark):
    rng = random.Random(1)

    def add_jitter(lat, lon):
        return lat + rng.gauss(0, 0.0013), lon + rng.gauss(0, 0.0013)

    routes = [
        [(rng.random() / 30, rng.random() / 30) for _ in range(n % 3 + 2)]
        for n in range(5)
    ]
    waypoints = {f"s{n}": sorted(routes[n % 5] * (n % 2 + 1)) for n in range(120)}
    tracks = {
        s: [add_jitter(*stop) for stop in [(0, 0), *waypoints[s], (0.03, 0)]]
        for s in waypoints
    }
    pairs = combinations(sorted(tracks), 2)
    distances = {pair: frechet_km(*map(tracks.get, pair)) for pair in pairs}
    expected = {pair: km for pair, km in distances.items() if km <= 0.5}
    actual = collect_sorted_tuples(find_matching_paths(make_checkins_df(spark, tracks)))
    assert 300 < len(actual) == len(expected) < 1300
    assert {(a, b): km for a, b, km in actual} == pytest.approx(expected)


@pytest.mark.parametrize("tile_points", [1024, 4])
def test_path_matching_equals_brute_force_across_antimeridian(spark, tile_points):
    rng = random.Random(0)

    def sample_position(step):
        return (
            60 + rng.gauss(0, 0.001),
            (359.97 + 0.01 * step + rng.gauss(0, 0.002)) % 360 - 180,
        )

    tracks = {
        f"s{n}": [
            sample_position(step) for step in range(6) for _ in range(rng.randint(1, 2))
        ]
        for n in range(30)
    }
    tracks["same"] = [position for position in tracks["s0"] for _ in range(2)]
    tracks["backwards"] = tracks["s0"][::-1]
    pairs = combinations(sorted(tracks), 2)
    distances = {pair: frechet_km(*map(tracks.get, pair)) for pair in pairs}
    expected = {pair: km for pair, km in distances.items() if km <= 0.5}
    tracks |= {
        name: [(0, 0), (0, 1), (0, 0), (0, 2)] for name in ("three places", "three too")
    }
    matches_df = find_matching_paths(
        make_checkins_df(spark, tracks), tile_points=tile_points
    )
    actual = {(a, b): km for a, b, km in collect_sorted_tuples(matches_df)}
    assert actual == pytest.approx(expected) and matches_df.count() == len(actual)
    assert actual["s0", "same"] == 0 and 50 < len(actual) < 450


@pytest.mark.parametrize("block_rows", [TASK_BLOCK_ROWS.default, 200])
def test_path_matching_writes_few_intermediate_rows_in_dense_area(
    spark, rows_written, block_rows
):
    rng = random.Random(2)
    venues = [(45 + rng.random() / 90, 7 + rng.random() / 65) for _ in range(60)]
    tracks = {f"s{n}": rng.sample(venues, rng.randint(4, 7)) for n in range(120)}
    tracks["dawdler"] = [
        (lat + step / 1e6, lon) for lat, lon in tracks["s0"] for step in range(20)
    ]
    pairs = combinations(sorted(tracks), 2)
    distances = {pair: frechet_km(*map(tracks.get, pair)) for pair in pairs}
    expected = {pair: km for pair, km in distances.items() if km <= 0.5}
    with spark_settings(spark, {TASK_BLOCK_ROWS.key: block_rows}):
        actual = collect_sorted_tuples(
            find_matching_paths(make_checkins_df(spark, tracks))
        )
    assert 20 < len(actual) == len(expected) and ("dawdler", "s0") in expected
    assert {(a, b): km for a, b, km in actual} == pytest.approx(expected)
    assert sum(rows_written) < 4 * len(tracks) + len(actual)


def test_simplifies_long_paths_across_chunk_boundaries(spark):
    rng = random.Random(0)
    tracks = {
        "terminal": [(10.0, 10.0)] * 57,
        "straight": [(0.0, step / 10) for step in range(50)],
        "winding": [(rng.gauss(0, 0.008), step / 50) for step in range(60)],
    }
    excluded_tracks = {"short": [(0, 0)] * 3, "lone": [(0, 0), *[(99, 0)] * 3]}
    checkins_df = make_checkins_df(spark, tracks | excluded_tracks)
    retained = collect_sorted_tuples(
        simplify_paths(checkins_df, chunk_legs=8), "row_ord"
    )
    assert retained[:4] == [(1,), (57,), (58,), (107,)] and len(set(retained)) == len(
        retained
    )
    rows = collect_sorted_tuples(checkins_df, "row_ord", "session_id", "lat", "lon")
    paths = [[(row[0], row[2:]) for row in rows if row[1] == name] for name in tracks]
    assert_valid_simplification(paths, {row_ord for (row_ord,) in retained})


def test_simplification_keeps_a_point_between_antipodes(spark):
    checkins_df = make_checkins_df(spark, {"s": [(0, 0), (0, 60), (0, 120), (0, 180)]})
    assert simplify_paths(checkins_df).count() == 3


def test_splits_lines_at_antimeridian_and_max_length(spark):
    points_df = make_checkins_df(
        spark, {"s": [(0, 170), (0, -170), (0, -160), (5, -160)]}
    )
    features = [
        json.loads(line)
        for *_, line in collect_sorted_tuples(
            build_geojson_features(points_df, feature_legs=2)
        )
    ]
    assert [feature["geometry"]["coordinates"] for feature in features] == [
        [[170, 0], [180, 0]],
        [[-180, 0], [-170, 0], [-160, 0]],
        [[-160, 0], [-160, 5]],
    ]


def test_exports_session_map_for_sample_archive(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    sessions = connect_duckdb(data_dir).sql(f"""SELECT session_id,
                   list((row_ord, (lat, lon)) ORDER BY row_ord) FILTER ({HAS_VALID_COORDS}) AS path
            FROM checkins WHERE session_id IS NOT NULL
            GROUP BY session_id HAVING count(*) >= 4 AND len(path) >= 2""")
    paths = dict(sessions.fetchall())
    simplified_df = export_session_map(spark, data_dir, str(tmp_path))
    assert_valid_simplification(
        paths.values(), {row.row_ord for row in simplified_df.collect()}
    )
    exported_ids = {
        json.loads(line)["properties"]["session_id"]
        for line in read_output_lines(tmp_path)
    }
    assert exported_ids == set(paths)
