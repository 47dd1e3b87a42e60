"""Test nearest-neighbour searches and geometric medians against brute force."""

import random

import numpy as np
import pytest

from tests.helpers import make_df, great_circle_km, collect_sorted_tuples, unit_vector
from trailmood.operators.anchors import compute_geometric_medians
from trailmood.operators.gazetteer import Gazetteer
from trailmood.plans import people
from trailmood.primitives.proximity import join_nearest_sites
from trailmood.settings import SITES_PER_CELL, spark_settings
from trailmood.sources.archive import read_table


def random_positions_near(rng, lat, lon, degrees, n):
    """Return ``n`` random positions near (lat, lon), wrapping at the antimeridian."""
    offsets = [
        (rng.uniform(-degrees, degrees), rng.uniform(-degrees, degrees))
        for _ in range(n)
    ]
    return [(lat + dlat, (lon + dlon + 180) % 360 - 180) for dlat, dlon in offsets]


def random_global_positions(rng, n):
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)]


def edge_case_positions(seed):
    rng = random.Random(seed)
    polar = [(rng.uniform(89.999, 90), rng.uniform(-180, 180)) for _ in range(40)]
    return (
        random_global_positions(rng, 60)
        + random_positions_near(rng, -17, 180, 0.002, 80)
        + random_positions_near(rng, 48, 11, 1, 40)
        + polar
    )


def nearest_by_brute_force(point, sites, k, max_km=1e9):
    ranked = sorted(
        (great_circle_km(point, site), n) for n, site in enumerate(sites, 1)
    )
    return [
        (*point, rank, n) for rank, (km, n) in enumerate(ranked[:k], 1) if km <= max_km
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_cities(spark, either_scale, k):
    cities = edge_case_positions(1)
    cities += cities[55:65] * 4
    points = edge_case_positions(2)
    gazetteer = Gazetteer(
        make_df(spark, "cities", [{"lat": y, "lon": x} for y, x in cities])
    )
    actual = gazetteer.candidates(
        spark.createDataFrame(points, "lat double, lon double"), k
    )
    assert collect_sorted_tuples(actual) == sorted(
        r for p in points for r in nearest_by_brute_force(p, cities, k)
    )


def test_nearest_city_breaks_ties_by_input_order(spark, either_scale):
    cities = make_df(
        spark, "cities", [{"lat": 10, "lon": lon} for lon in (21, 19, 39, 41)]
    )
    checkins = make_df(
        spark, "checkins", [{"lat": 12.5, "lon": 20}, {"lat": 12.5, "lon": 40}, {}]
    )
    tagged = Gazetteer(cities).tag(checkins)
    assert collect_sorted_tuples(tagged, "row_ord", "city_ord") == [
        (1, 1),
        (2, 3),
        (3, None),
    ]


@pytest.mark.parametrize("sites_per_cell", [2, 1000])
def test_nearest_site_within_radius(spark, sites_per_cell):
    sites = edge_case_positions(3)
    points = edge_case_positions(4)
    site_rows = [(n, *site) for n, site in enumerate(sites, 1)]
    with spark_settings(spark, {SITES_PER_CELL.key: sites_per_cell}):
        actual = join_nearest_sites(
            spark.createDataFrame(points, "lat double, lon double"),
            spark.createDataFrame(site_rows, "n int, site_lat double, site_lon double"),
            ["n"],
            max_km=0.03,
        )
    expected = [
        row for point in points for row in nearest_by_brute_force(point, sites, 1, 0.03)
    ]
    assert 50 < len(expected) < 120
    assert collect_sorted_tuples(actual, "lat", "lon", "site_rank", "n") == sorted(
        expected
    )


def search_min_mean_km(positions):
    """Estimate the minimum mean distance by multi-start random search with a decaying step size."""
    rng = np.random.default_rng(0)
    places, weights = np.unique(np.array(positions), axis=0, return_counts=True)
    points = np.array([unit_vector(*place) for place in places])
    candidates = np.vstack([points, rng.normal(size=(1000, 3))])
    for step_size in 0.2 * 0.6 ** np.arange(30):
        candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
        costs = (
            np.arccos(np.clip(candidates @ points.T, -1, 1)) @ weights / weights.sum()
        )
        best = candidates[np.argsort(costs)[:6]]
        candidates = np.vstack(
            [best, np.repeat(best, 20, axis=0) + step_size * rng.normal(size=(120, 3))]
        )
    return 6372.8 * costs.min()


def assert_near_optimal(anchors, tracks):
    rows = anchors.collect()
    assert sorted(row.user_id for row in rows) == sorted(tracks)
    for row in rows:
        track = tracks[row.user_id]
        mean_km = np.mean(
            [great_circle_km((row.lat, row.lon), place) for place in track]
        )
        assert row.n_checkins == len(track)
        assert row.mean_km == pytest.approx(mean_km, abs=1e-3)
        assert row.mean_km <= 1.001 * search_min_mean_km(track) + 0.01, row.user_id


@pytest.mark.parametrize("max_gathered_places", [50_000, 10])
def test_anchor_points_are_near_optimal(spark, max_gathered_places):
    rng = random.Random(5)
    tracks = {
        "still": [(48.0, 11.0)] * 3,
        "antipodes": [(0.0, 0.0), (0.0, 180.0)],
        "narrow majority": [(40.0, -75.0)] * 251 + [(48.0, 11.0)] * 249,
        "dateline": random_positions_near(rng, -17, 180, 0.5, 300) + [(0.0, 0.0)] * 20,
        "two homes": random_positions_near(rng, 35, 139, 0.01, 301)
        + random_positions_near(rng, 40, -75, 0.3, 300),
        "pole": [(89.0, lon) for lon in range(-180, 180, 20)],
        **{f"scattered {n}": random_global_positions(rng, n) for n in range(3, 60)},
    }
    rows = [
        {"user_id": user, "lat": y, "lon": x}
        for user in tracks
        for y, x in tracks[user]
    ]
    checkins = make_df(
        spark, "checkins", [*rows, {"user_id": "lost"}, {"lat": 1, "lon": 1}]
    )
    assert_near_optimal(
        compute_geometric_medians(checkins, max_gathered_places), tracks
    )


def test_anchor_points_are_near_optimal_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    is_valid = "user_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180"
    tracks = {}
    for row in read_table(spark, data_dir, "checkins").filter(is_valid).collect():
        tracks.setdefault(row.user_id, []).append((row.lat, row.lon))
    assert_near_optimal(people.user_anchor_points(spark, data_dir), tracks)
