"""Test that cost scales linearly on skewed data and comparisons are balanced across tasks."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.helpers import MONDAY_EPOCH, at, make_df, collect_sorted_tuples, unit_vector
from trailmood.functions.geo import chord_length
from trailmood.operators.companions import find_companion_pairs
from trailmood.operators.encounters import compute_encounter_hops
from trailmood.operators.path_matching import find_matching_paths
from trailmood.operators.surroundings import (
    aggregate_checkin_events,
    count_nearby,
    select_tweet_events,
)
from trailmood.primitives.joins import join_in_blocks


def make_visit(user, place, seconds):
    return {
        "user_id": f"{user:06}",
        "lat": 1.0,
        "lon": place / 1000,
        "utc_time": at(seconds),
    }


def test_encounter_source_selection_scales_linearly_with_two_hotspots(
    spark, rows_written
):
    write_totals = []
    for n_users in (25_000, 50_000):
        rows = [
            make_visit(n, place, n * place % 600)
            for n in range(n_users)
            for place in (1, 7)
        ]
        rows += [make_visit(n, 10 + n // 2, 9000) for n in range(n_users)]
        rows += [make_visit(777, 2, 0), make_visit(n_users, 2, 0)]
        rows += [make_visit(n, 3 + n // 2, 90_000) for n in range(20)]
        hops = compute_encounter_hops(make_df(spark, "checkins", rows))
        counts_by_hop = hops.groupBy("hops", "via_user").count()
        assert collect_sorted_tuples(counts_by_hop) == [
            (0, None, 1),
            (1, "000777", n_users),
        ]
        write_totals.append(sum(rows_written) - sum(write_totals))
    assert write_totals[1] < 2.2 * write_totals[0]


def test_companion_search_scales_linearly_when_hotspot_users_visit_busier_places_alone(
    spark, rows_written
):
    write_totals = []
    for n_users in (25_000, 50_000):
        rows = [make_visit(n, 0, n % 600) for n in range(n_users)]
        for place in (1, 2):
            rows += [make_visit(n, place, 3600 * (n + 1)) for n in range(n_users)]
            rows += [
                make_visit(100_000 * place + n, place, 0) for n in range(n_users + 1)
            ]
            rows.append(make_visit(1, place, 3600))
        pairs = find_companion_pairs(make_df(spark, "checkins", rows))
        assert collect_sorted_tuples(pairs) == [("000000", "000001", 3, at(0))]
        write_totals.append(sum(rows_written) - sum(write_totals))
    assert write_totals[1] < 2.2 * write_totals[0]


def test_block_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).select(when(col("id") < 3000, 0).otherwise(col("id")), "id")
    pairs = join_in_blocks(df.toDF("place", "a"), df.toDF("place", "b"), ["place"])
    partition_stats = pairs.groupBy(spark_partition_id()).agg(
        count("*"), F.sum(pairs.a * pairs.b)
    )
    _, row_counts, product_sums = zip(*partition_stats.collect())
    assert sum(row_counts) == 3000**2 + 6000
    assert sum(product_sums) == sum(range(3000)) ** 2 + sum(
        n * n for n in range(3000, 9000)
    )
    assert max(row_counts) < sum(row_counts) / 4


def test_count_nearby_matches_brute_force_with_spatial_skew(spark):
    rng = np.random.default_rng(0)
    spread = np.where(np.arange(12_000) < 4000, 0.004, 0.3)[:, None]
    places = 40 + rng.uniform(-1, 1, (2, 12_000, 2)) * spread
    places[1, :500] = places[1, 0]
    times = rng.integers(0, 3600, (2, 12_000)).tolist()
    tweets = [
        {"lat": y, "lon": x, "utc_epoch_s": MONDAY_EPOCH + t}
        for (y, x), t in zip(places[0], times[0])
    ]
    checkins = [
        {"lat": y, "lon": x, "utc_time": at(t)}
        for (y, x), t in zip(places[1], times[1])
    ]
    actual = count_nearby(
        select_tweet_events(make_df(spark, "tweets", tweets)),
        aggregate_checkin_events(make_df(spark, "checkins", checkins)),
    )

    checkin_vectors = np.array([unit_vector(*place) for place in places[1]])
    checkin_times = np.array(times[1])
    expected = []
    for row_ord, (place, time) in enumerate(zip(places[0], times[0]), 1):
        nearby = np.flatnonzero(checkin_vectors @ unit_vector(*place) > 1 - 1e-8)
        chords = np.linalg.norm(checkin_vectors[nearby] - unit_vector(*place), axis=1)
        nearby = nearby[chords <= chord_length(0.5)]
        expected.append(
            (row_ord, np.count_nonzero(abs(checkin_times[nearby] - time) <= 1800))
        )
    assert collect_sorted_tuples(actual) == [pair for pair in expected if pair[1]]


def test_path_matching_prunes_sessions_sharing_only_endpoints(spark, rows_written):
    write_totals = []
    for n_sessions in (10_000, 20_000):
        session_waypoints = (
            np.random.default_rng(0).uniform(0, 0.2, (n_sessions, 4, 2)).tolist()
        )
        session_waypoints[1] = session_waypoints[0]
        rows = [
            {"session_id": str(session), "lat": lat, "lon": lon}
            for session, waypoints in enumerate(session_waypoints)
            for lat, lon in [(0, 0), *waypoints, (0.2, 0.2)]
        ]
        rows_written.clear()
        assert collect_sorted_tuples(
            find_matching_paths(make_df(spark, "checkins", rows))
        ) == [("0", "1", 0.0)]
        assert max(rows_written) <= len(rows)
        write_totals.append(sum(rows_written))
    assert write_totals[1] < 2.2 * write_totals[0]
