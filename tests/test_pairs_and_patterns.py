"""Test boundary cases and data skew in the user-pairing and session-mining jobs."""

import random
from itertools import combinations

import duckdb
import pytest

from tests.helpers import (
    DEGREE_KM,
    make_arrow_table,
    at,
    make_df,
    collect_sorted_tuples,
)
from trailmood.operators import companions, encounters, sessions
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.patterns import mine_frequent_category_sequences
from trailmood.operators.similarity import find_similar_users
from trailmood.operators.travel import find_popular_routes
from trailmood.plans.people_sql import ENCOUNTER_HOPS


def make_visit(user, place, seconds=0):
    return {"user_id": user, "lat": 1.0, "lon": place / 1000, "utc_time": at(seconds)}


def test_encounter_requires_checkins_within_ten_minutes(spark, either_scale):
    rows = [
        make_visit("ann", 1, 10),
        make_visit("ann", 1, 599),
        make_visit("ann", 1, 300),
        make_visit("bo", 1, 900),
    ]
    for place in (2, 3):
        rows += [
            make_visit("ann", place, 5000),
            make_visit("bo", place, 5600),
            make_visit("cy", place, 5000),
        ]
    rows.append(make_visit("cy", 1, 1501))
    pairs_df = companions.find_companion_pairs(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(pairs_df) == [("ann", "bo", 3, at(300))]


def test_companion_pairs_count_hot_place_without_enumerating_all_pairs(spark):
    users = [f"fan {i:05}" for i in range(60_000)]
    rows = [make_visit(user, 0, i % 1200) for i, user in enumerate(users)]
    rows += [
        make_visit(user, place, 9000)
        for user in (users[5], users[605])
        for place in (1, 2)
    ]
    pairs_df = companions.find_companion_pairs(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(pairs_df) == [(users[5], users[605], 3, at(5))]


def test_encounter_hops_traverse_large_clique_and_chain(spark):
    users = [f"fan {i:05}" for i in range(40_000)]
    rows = [make_visit(user, 0, i % 600) for i, user in enumerate(users)]
    rows += [
        make_visit(users[7], 1),
        *[make_visit(f"link {n}", 1, 600 * n) for n in (1, 2, 3)],
    ]
    rows += [
        make_visit("too late", 1, 2401),
        make_visit("apart", 2),
        make_visit("apart too", 2),
    ]
    assert collect_sorted_tuples(
        encounters.compute_encounter_hops(make_df(spark, "checkins", rows))
    ) == [
        *[
            (user, 0, None) if user == users[7] else (user, 1, users[7])
            for user in users
        ],
        ("link 1", 1, users[7]),
        ("link 2", 2, "link 1"),
        ("link 3", 3, "link 2"),
    ]


def test_encounter_hops_select_source_among_uniformly_arriving_users(spark):
    rows = [
        make_visit(f"{second:04} {n:02}", 0, second)
        for second in range(3000)
        for n in range(50)
    ]
    hops_df = encounters.compute_encounter_hops(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(hops_df.filter("hops = 0"), "user_id") == [
        ("0600 00",)
    ]
    users_per_hop = [
        n for _, n in collect_sorted_tuples(hops_df.groupBy("hops").count())
    ]
    assert users_per_hop == [1, 1201 * 50 - 1, 600 * 50, 600 * 50, 599 * 50]


@pytest.mark.parametrize(("seed", "crowd_seconds"), [(0, 900), (1, 6000)])
def test_encounter_source_and_hops_match_reference_sql_on_dense_graph(
    spark, seed, crowd_seconds
):
    rng = random.Random(seed)
    rows = [
        make_visit(str(rng.randrange(150)), 0, rng.randrange(crowd_seconds))
        for _ in range(900)
    ]
    for _ in range(900):
        rows.append(
            make_visit(
                str(rng.randrange(170)), rng.randrange(30), rng.randrange(20_000)
            )
        )
    conn = duckdb.connect().register("checkins", make_arrow_table("checkins", rows))
    hops_df = encounters.compute_encounter_hops(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(hops_df) == sorted(conn.sql(ENCOUNTER_HOPS).fetchall())


def test_similar_users_match_brute_force_with_large_sets_and_hot_place(
    spark, either_scale
):
    rng = random.Random(0)
    place_sets = {
        f"u{n}": {0, *rng.sample(range(40), rng.randrange(3, 14))} for n in range(80)
    }
    place_sets |= {
        "big": set(range(3000)),
        "bigger": set(range(12_000)),
        "other": set(range(900, 3900)),
    }
    rows = [
        make_visit(user, place)
        for user, places in place_sets.items()
        for place in places
    ]
    eligible_users = sorted(user for user in place_sets if len(place_sets[user]) >= 5)
    expected = [
        (
            a,
            b,
            len(place_sets[a] & place_sets[b]),
            len(place_sets[a] & place_sets[b]) / len(place_sets[a] | place_sets[b]),
        )
        for a, b in combinations(eligible_users, 2)
        if 4 * len(place_sets[a] & place_sets[b]) >= len(place_sets[a] | place_sets[b])
    ]
    assert ("big", "bigger", 3000, 0.25) in expected
    assert (
        collect_sorted_tuples(find_similar_users(make_df(spark, "checkins", rows)))
        == expected
    )


def test_pruning_long_sessions_preserves_all_patterns(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices("abcde", [20, 8, 3, 1, 1], k=rng.randrange(1, 25))
        for _ in range(50)
    ]
    rows = [
        {"session_id": str(session), "category": category, "utc_time": at(step // 2)}
        for session, sequence in enumerate(sequences)
        for step, category in enumerate(sequence)
    ]
    support = {}
    for sequence in sequences:
        for pattern in {
            p for length in (2, 3, 4) for p in combinations(sequence, length)
        }:
            padded = pattern + (None,) * (4 - len(pattern))
            support[padded] = support.get(padded, 0) + 1
    patterns_df = mine_frequent_category_sequences(
        make_df(spark, "checkins", rows), long_session_rows=3
    )
    assert {row[:4]: row[4] for row in collect_sorted_tuples(patterns_df)} == support


def test_very_long_routes_are_reported_only_when_shared(spark):
    long_route = [1, 2] * 600
    routes = {
        "a": long_route,
        "b": [1, *long_route],
        "c": [*long_route, 1],
        "d": [2, 1],
        "e": [2, 2, 1],
    }
    rows = [
        {"session_id": session, "lat": 0, "lon": city}
        for session in routes
        for city in routes[session]
    ]
    gazetteer = Gazetteer(
        make_df(spark, "cities", [{"lat": 0, "lon": 1}, {"lat": 0, "lon": 2}])
    )
    assert collect_sorted_tuples(
        find_popular_routes(make_df(spark, "checkins", rows), gazetteer)
    ) == [
        (">".join(map(str, long_route)), 1200, 2),
        ("2>1", 2, 2),
    ]


def test_session_distance_supports_both_orderings_and_inclusive_thresholds(spark):
    rows = [
        {"session_id": "s", "lat": 0, "lon": x, "utc_time": at(x)}
        for x in (0, 2, 999, 1, 3)
    ]
    checkins_df = make_df(
        spark, "checkins", [*rows, {"session_id": "s", "lat": 0, "lon": 4}]
    )
    [(_, n_checkins, row_order_km)] = collect_sorted_tuples(
        sessions.session_distances(checkins_df)
    )
    [(_, _, time_order_km)] = collect_sorted_tuples(
        sessions.session_distances(checkins_df, in_time_order=True)
    )
    assert (n_checkins, row_order_km, time_order_km) == pytest.approx(
        (6, 6 * DEGREE_KM, 3 * DEGREE_KM)
    )
    assert sessions.session_distances(checkins_df, 6, row_order_km).count() == 1
    assert sessions.session_distances(checkins_df, 7, row_order_km).count() == 0
