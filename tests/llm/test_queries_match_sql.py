"""Tests that corpus queries expressible in SQL match their reference SQL on DuckDB."""

import duckdb
import pytest

from tests.helpers import get_reference_sql
from trailmood.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.similar_embeddings,
        queries.near_duplicate_groups,
        queries.benchmark_matches,
        queries.infilling_examples,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    actual = query(spark, str(data_dir)).toArrow()
    expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.schema.names[:2]]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
