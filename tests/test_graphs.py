"""Test connected components, PageRank and region detection against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import at, connect_duckdb, make_df, collect_sorted_tuples
from trailmood.jobs.inputs import read_checkin_archive, gazetteer_in
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.regions import detect_travel_regions
from trailmood.plans import travel
from trailmood.plans.shared_sql import HAS_VALID_COORDS
from trailmood.plans.travel_sql import CITY_FLOWS
from trailmood.primitives import graphs
from trailmood.scratch import materialize
from trailmood.settings import spark_settings


def test_connected_components_span_partitions_and_long_chains(spark, either_scale):
    shuffled = random.Random(0).sample(range(3000, 5000), 2000)
    groups = [list(range(2000)), shuffled, [7000]]
    edges = [pair for group in groups for pair in zip(group, group[1:] or group)]
    edges += [(9999, leaf) for leaf in range(9000, 9999)]
    groups.append(list(range(9000, 10000)))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = graphs.connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    assert collect_sorted_tuples(components_df) == sorted(
        (n, min(group), len(group)) for group in groups for n in group
    )


def power_iteration(nodes, weights):
    node_index = {node: i for i, node in enumerate(nodes)}
    source, target = (
        np.array([node_index[edge[endpoint]] for edge in weights])
        for endpoint in (0, 1)
    )
    weight = np.array(list(weights.values()), float)
    out_weight = np.bincount(source, weight, len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            target, scores[source] * weight / out_weight[source], len(nodes)
        )
        scores = 0.15 / len(nodes) + 0.85 * (
            contributions + scores[out_weight == 0].sum() / len(nodes)
        )
    return dict(zip(nodes, scores))


def test_pagerank_handles_hub_cycle_and_dangling_nodes(spark):
    weights = {(0, leaf): 1 + leaf % 3 for leaf in range(1, 9000)}
    weights |= {(leaf, 0): 1 for leaf in range(1, 8000)} | {
        (5, 9001): 9,
        (9001, 9002): 1,
    }
    weights[9002, 9001] = 1
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = graphs.pagerank(
        spark.range(9004).toDF("node"),
        materialize(
            spark.createDataFrame(edges, "source long, target long, weight long"),
            "edges",
        ),
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        power_iteration(range(9004), weights), rel=0.01
    )


def test_pagerank_iterations_write_rows_per_range_not_per_node(
    spark, either_scale, rows_written
):
    rng = random.Random(0)
    nodes = range(-1000, 2000)
    weights = {
        (node, rng.choice(nodes)): rng.randint(1, 5) for node in nodes if node % 7
    }
    weights |= {(hub, leaf): 1 for hub in (0, 1500) for leaf in nodes[:2900]}
    weights |= {(leaf, 0): 2 for leaf in nodes[::3]}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = graphs.pagerank(
        spark.range(nodes.start, nodes.stop).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
    )
    assert [node for node, _ in collect_sorted_tuples(scores_df)] == list(nodes)
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        power_iteration(nodes, weights), rel=0.01
    )
    assert sum(count >= len(nodes) for count in rows_written) <= 1


def test_place_pagerank_matches_reference_on_edge_cases(spark, awkward_dir):
    sql = f"SELECT session_id, (lat, lon) FROM checkins WHERE {HAS_VALID_COORDS} AND session_id IS NOT NULL"
    rows = (
        connect_duckdb(awkward_dir)
        .sql(f"{sql} ORDER BY session_id, row_ord")
        .fetchall()
    )
    moves = Counter(
        (src, dst)
        for (session, src), (next_session, dst) in zip(rows, rows[1:])
        if session == next_session and src != dst
    )
    scores = {
        (lat, lon): score
        for lat, lon, score in collect_sorted_tuples(
            travel.place_pagerank(spark, awkward_dir)
        )
    }
    assert scores == pytest.approx(
        power_iteration(list({place for _, place in rows}), moves), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def build_city_graph(data_dir):
    """Return the cities with at least one move, their countries and a symmetric move-count matrix."""
    conn = connect_duckdb(data_dir)
    flows = conn.sql(CITY_FLOWS).fetchall()
    cities = sorted({city for flow in flows for city in flow[:2]})
    weights = np.zeros((len(cities), len(cities)))
    for origin, destination, n_moves, *_ in flows:
        weights[cities.index(origin), cities.index(destination)] += n_moves
    country_by_city = dict(conn.sql("SELECT city_ord, country FROM cities").fetchall())
    return (
        cities,
        np.array([repr(country_by_city[city]) for city in cities]),
        weights + weights.T,
    )


@pytest.mark.parametrize(
    ("folder", "block_links"),
    [("sf0.01", 100_000), ("awkward", 100_000), ("awkward", 40)],
)
def test_region_modularity_meets_country_baseline_and_is_locally_optimal(
    spark, data_root, awkward_dir, folder, block_links
):
    data_dir = awkward_dir if folder == "awkward" else str(data_root / folder)
    cities, countries, weights = build_city_graph(data_dir)
    weighted_degree = weights.sum(axis=1)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(weighted_degree, weighted_degree) / total_weight
    ) / total_weight
    regions_df = detect_travel_regions(
        read_checkin_archive(spark, data_dir),
        gazetteer_in(spark, data_dir),
        block_links,
    )
    assert collect_sorted_tuples(regions_df, "city_ord", "n_moves") == list(
        zip(cities, weighted_degree)
    )

    regions = np.array([region for *_, region in collect_sorted_tuples(regions_df)])
    assert all(region == cities[list(regions).index(region)] for region in regions)
    region_modularity, country_modularity = (
        modularity_matrix[ids[:, None] == ids].sum() for ids in (regions, countries)
    )
    assert region_modularity >= country_modularity - 1e-12
    membership = (regions[:, None] == np.append(np.unique(regions), -1)).astype(float)
    assignment_gain = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    merge_gain = membership.T @ modularity_matrix @ membership
    assert (
        assignment_gain.max(axis=1) - (assignment_gain * membership).sum(axis=1)
    ).max() < 1e-9
    assert (merge_gain - np.diag(merge_gain.diagonal())).max() < 1e-9


def test_blockwise_detection_recovers_40_synthetic_regions_from_2000_cities(spark):
    rng = random.Random(0)
    cities = [{"lat": n // 50, "lon": n % 50, "country": "X"} for n in range(2000)]
    routes = [
        [rng.randrange(region, 2000, 40) for _ in range(700)] for region in range(40)
    ]
    routes.append([rng.randrange(2000) for _ in range(500)])
    rows = [
        {"user_id": str(user), "utc_time": at(step), **cities[city]}
        for user, route in enumerate(routes)
        for step, city in enumerate(route)
    ]
    gazetteer = Gazetteer(make_df(spark, "cities", cities))
    regions_df = detect_travel_regions(
        make_df(spark, "checkins", rows), gazetteer, block_links=15_000
    )
    assert collect_sorted_tuples(regions_df, "city_ord", "region_id") == [
        (n + 1, n % 40 + 1) for n in range(2000)
    ]
