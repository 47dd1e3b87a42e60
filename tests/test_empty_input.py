"""Test that every query handles empty input tables."""

import pytest

from tests.helpers import run_queries_concurrently
from trailmood.plans.catalog import all_queries

QUERIES_REQUIRING_CITIES = {
    "checkin_city_tagging_job",
    "checkin_enriched_table",
    "gazetteer_update_reassignment",
}

# Row counts for queries that return rows even on empty input.
EXPECTED_ROW_COUNTS = {
    "approx_checkin_census": 4,
    "checkin_census_job": 1,
    "count_checkins": 1,
    "count_cities": 1,
    "count_countries": 1,
    "count_sessions": 1,
    "count_users": 1,
    "lexicon_vs_ratings": 9,
    "place_activity_rollup": 1,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    return run_queries_concurrently(spark, empty_dir, all_queries())


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in QUERIES_REQUIRING_CITIES]
)
def test_returns_no_rows_or_zero_counts(results, name):
    rows = results[name].result().to_pylist()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    counts = [
        row[column]
        for row in rows
        for column in row
        if column.startswith(("n_", "estim"))
    ]
    assert all(count == 0 for count in counts)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_CITIES))
def test_city_tagging_jobs_reject_empty_gazetteer(results, name):
    with pytest.raises(ValueError, match="gazetteer"):
        results[name].result()
