"""Test repairs, place regulars, re-identification risk, gravity and churn on fixed and random data."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    at,
    connect_duckdb,
    make_df,
    great_circle_km,
    get_reference_sql,
    collect_sorted_tuples,
)
from trailmood.jobs.inputs import read_checkin_archive
from trailmood.jobs.publishing import repair_archive
from trailmood.models.gravity import fit_gravity
from trailmood.models.lapse import predict_churn
from trailmood.operators.exposure import compute_reidentification_risk
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.regulars import get_holders_as_of, compute_holder_periods
from trailmood.plans import learning, publishing, travel, travel_sql
from trailmood.sources.archive import TABLE_SCHEMAS

DAY = 86_400


def write_dataset(output_dir, **rows_by_table):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_fits_gravity_model(pairs_pdf):
    log_km = np.log1p(pairs_pdf.distance_km)
    for city_col in ("from_city_ord", "to_city_ord"):
        totals = pairs_pdf.groupby(city_col).sum()
        assert np.allclose(totals.expected_moves, totals.n_moves, rtol=1e-3)
    assert pairs_pdf.expected_moves @ log_km == pytest.approx(
        pairs_pdf.n_moves @ log_km, rel=1e-3
    )
    assert pairs_pdf.decay.nunique() == 1 and (pairs_pdf.expected_moves > 0).all()

    factors_pdf = pairs_pdf.assign(
        product=np.log(pairs_pdf.expected_moves) + pairs_pdf.decay * log_km
    )
    factor_matrix = factors_pdf.pivot(
        index="from_city_ord", columns="to_city_ord", values="product"
    )
    assert not ((factor_matrix - factor_matrix.iloc[0]).std(axis=1) > 1e-6).any()


def test_repair_job_swaps_coords_imputes_values_logs_changes_and_is_idempotent(
    spark, tmp_path
):
    def make_checkin(user, session, seconds, tz_offset_min, lat, lon, category):
        fields = {
            "user_id": user,
            "session_id": session,
            "tz_offset_min": tz_offset_min,
        }
        return fields | {
            "utc_time": at(seconds),
            "lat": lat,
            "lon": lon,
            "category": category,
        }

    rows = [
        make_checkin("ann", "s", 100, 60, 10, 120, "Park"),
        make_checkin("", "s", 50, None, 120, 10, ""),
        make_checkin("bob", "t", 0, 30, 10, 120, "Food"),
        make_checkin("cem", "t", 0, 45, 10, 120.1, None),
        make_checkin(None, "t", 0, None, 50, 50, None),
    ]
    data_dir = write_dataset(tmp_path, checkins=rows, cities=[{"lat": 10, "lon": 120}])
    for _ in range(2):
        repaired_df = repair_archive(spark, data_dir, f"{tmp_path}/out")
    columns = "row_ord", "user_id", "tz_offset_min", "lat", "category", "n_repairs"
    assert collect_sorted_tuples(repaired_df, *columns) == [
        (1, "ann", 60, 10, "Park", 0),
        (2, "ann", 60, 10, "Food", 4),
        (3, "bob", 30, 10, "Food", 0),
        (4, "cem", 45, 10, None, 0),
        (5, None, None, 50, None, 0),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/log")) == [
        (2, "category", "", "Food"),
        (2, "lat", "120.0", "10.0"),
        (2, "lon", "10.0", "120.0"),
        (2, "tz_offset_min", None, "60"),
        (2, "user_id", "", "ann"),
    ]


def test_current_holder_keeps_place_on_tie(spark):
    days_by_user = {"zoe": [0, 1, 1], "abe": [2, 3, 9], "eve": [50, 51]}
    rows = [
        {"user_id": user, "lat": 1, "lon": 1, "utc_time": at(day * DAY)}
        for user in days_by_user
        for day in days_by_user[user]
    ]
    periods_df = compute_holder_periods(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(periods_df.drop("lat", "lon")) == [
        (date(2024, 1, 2), date(2024, 1, 9), "zoe", 2),
        (date(2024, 1, 10), date(2024, 2, 2), "abe", 3),
        (date(2024, 2, 21), None, "eve", 2),
    ]
    for month_day, holders in {
        (1, 9): [("zoe",)],
        (2, 3): [],
        (12, 1): [("eve",)],
    }.items():
        assert (
            collect_sorted_tuples(
                get_holders_as_of(periods_df, lit(date(2024, *month_day))), "user_id"
            )
            == holders
        )


def test_holder_periods_match_reference_sql_with_frequent_holder_changes(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        {
            "user_id": rng.choice("abcdé"),
            "lat": 0,
            "lon": int(30 * rng.random() ** 2),
            "utc_time": at(rng.randrange(150 * DAY)),
        }
        for _ in range(1500)
    ]
    data_dir = write_dataset(tmp_path, checkins=rows)
    query = publishing.place_regular_history_job
    periods = query(spark, data_dir).toArrow()
    assert periods.num_rows > 150
    assert_matches_sql(periods, get_reference_sql(query), data_dir)


@pytest.mark.parametrize("first_cells", [32, 3])
def test_anonymity_set_sizes_match_brute_force_with_users_in_many_cells(
    spark, first_cells
):
    rng = random.Random(0)
    cells_by_user = {
        f"u{n}": set(rng.sample(range(40), rng.randint(1, 6))) for n in range(300)
    }
    cells_by_user |= {f"rover{n}": set(rng.sample(range(40), 38)) for n in range(5)}
    cells_by_user |= {
        "twin": set(range(100, 170)),
        "other twin": set(range(100, 170)),
        "hermit": {0, 99},
    }
    cells_by_user |= {
        "star": set(range(120, 160)),
        "shadow": set(range(120, 162)),
        "fan": {160, 161},
    }
    cells_by_user |= {f"passer-by{cell}": {cell} for cell in range(120, 160)}
    users_by_cell = defaultdict(set)
    for user, cells in cells_by_user.items():
        for cell in cells:
            users_by_cell[cell].add(user)
    expected = []
    for user, cells in sorted(cells_by_user.items()):
        min_cell_users = min(len(users_by_cell[cell]) for cell in cells)
        min_pair_users = min(
            (
                len(users_by_cell[a] & users_by_cell[b])
                for a, b in combinations(cells, 2)
            ),
            default=min_cell_users,
        )
        expected.append((1, user, len(cells), min_cell_users, min_pair_users))
    rows = [
        {"user_id": user, "lat": -0.5, "lon": cell}
        for user in cells_by_user
        for cell in cells_by_user[user]
    ]
    risk_df = compute_reidentification_risk(
        make_df(spark, "checkins", rows * 2), [1], first_cells
    )
    assert collect_sorted_tuples(risk_df) == expected


def test_gravity_model_preserves_observed_flow_totals(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pairs_pdf = travel.city_gravity_model(spark, data_dir).toArrow().to_pandas()
    assert_fits_gravity_model(pairs_pdf)
    flows = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(travel_sql.CITY_FLOWS).fetchall()
    }
    origins, destinations = map(set, zip(*flows))
    expected = {
        (src, dst): flows.get((src, dst), 0)
        for src in origins
        for dst in destinations - {src}
    }
    assert (
        pairs_pdf.set_index(["from_city_ord", "to_city_ord"]).n_moves.to_dict()
        == expected
    )


def run_gravity_fit(spark, city_coords, moves):
    cities = [{"lat": lat, "lon": lon} for lat, lon in city_coords]
    rows = [
        {"user_id": str(user), "utc_time": at(step), **cities[city]}
        for user, move in enumerate(moves)
        for step, city in enumerate(move)
    ]
    gazetteer = Gazetteer(make_df(spark, "cities", cities))
    return (
        fit_gravity(make_df(spark, "checkins", rows), gazetteer).toArrow().to_pandas()
    )


def test_gravity_model_recovers_known_distance_decay(spark):
    rng = np.random.default_rng(0)
    city_coords = rng.uniform(0, 10, (25, 2)).tolist()
    city_sizes = rng.uniform(1, 5, 25)
    moves = [
        (src, dst)
        for src, dst in np.ndindex(25, 25)
        if (km := great_circle_km(city_coords[src], city_coords[dst]))
        for _ in range(
            rng.poisson(40_000 * city_sizes[src] * city_sizes[dst] * (1 + km) ** -1.7)
        )
    ]
    pairs_pdf = run_gravity_fit(spark, city_coords, moves)
    assert_fits_gravity_model(pairs_pdf)
    assert pairs_pdf.decay[0] == pytest.approx(1.7, abs=0.05)


@pytest.mark.parametrize("moves", [[(0, 1)], [(0, 1), (1, 0), (2, 3), (3, 2), (3, 2)]])
def test_gravity_model_fits_flows_without_finite_decay_estimate(spark, moves):
    assert_fits_gravity_model(
        run_gravity_fit(spark, [(0, 0), (0, 1), (40, 0), (40, 2)], moves)
    )


def test_churn_model_beats_constant_and_recency_baselines_without_leakage(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    users_pdf = learning.user_lapse_prediction(spark, data_dir).toArrow().to_pandas()
    users_pdf = users_pdf.sort_values("user_id", ignore_index=True)
    ground_truth = connect_duckdb(data_dir).sql(
        """
        SELECT user_id, max(utc_time) FILTER (utc_time < '2024-03-18') AS last_seen,
               NOT bool_or(utc_time::DATE BETWEEN '2024-03-18' AND '2024-03-31') AS lapsed
        FROM checkins WHERE user_id NOT NULL GROUP BY ALL HAVING last_seen NOT NULL ORDER BY ALL"""
    )
    assert (
        list(users_pdf.drop(columns="risk").itertuples(index=False))
        == ground_truth.fetchall()
    )
    assert (
        (users_pdf.risk - users_pdf.lapsed) ** 2
    ).mean() < 0.7 * users_pdf.lapsed.var()
    risk_rank = users_pdf.risk.rank()
    recency_rank = users_pdf.last_seen.rank(ascending=False)
    assert risk_rank[users_pdf.lapsed].mean() > recency_rank[users_pdf.lapsed].mean()

    train_df = read_checkin_archive(spark, data_dir).where(
        "utc_time < TIMESTAMP_NTZ '2024-03-18 00:00:00'"
    )
    train_only_predictions = collect_sorted_tuples(
        predict_churn(train_df, learning.HOLDOUT_START), "user_id", "risk"
    )
    assert [risk for _, risk in train_only_predictions] == pytest.approx(
        users_pdf.risk.tolist(), abs=1e-5
    )


def test_churn_risk_is_one_half_with_insufficient_history(spark):
    visits = [("", 0), ("b", 0), ("b", 14)]
    rows = [{"user_id": user, "utc_time": at(day * DAY)} for user, day in visits]
    predictions_df = predict_churn(make_df(spark, "checkins", rows), date(2024, 1, 2))
    assert collect_sorted_tuples(predictions_df) == [
        ("", at(0), True, 0.5),
        ("b", at(0), False, 0.5),
    ]
