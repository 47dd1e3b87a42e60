"""Tests that every query with an exact SQL equivalent matches its reference SQL."""

import pytest

from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    run_queries_concurrently,
    get_reference_sql,
)
from trailmood.plans.catalog import all_queries
from trailmood.settings import spark_settings

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "awkward-large-scale"])
def outcomes(request, spark, data_root, awkward_dir):
    """Run the selected queries and return the data directory and their results."""
    data_dir = str(data_root / "sf0.01") if request.param == "sample" else awkward_dir
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]
    overrides = LARGE_SCALE_SETTINGS if request.param.endswith("large-scale") else {}
    with spark_settings(spark, overrides):
        return data_dir, run_queries_concurrently(spark, data_dir, query_names)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, results = outcomes
    assert_matches_sql(
        results[name].result(), get_reference_sql(EXACT_QUERIES[name]), data_dir
    )
