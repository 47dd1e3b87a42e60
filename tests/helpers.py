"""Test data builders, pure-Python reference formulas and result comparison helpers."""

import importlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from trailmood import settings
from trailmood.plans.catalog import all_queries
from trailmood.sources.archive import TABLE_SCHEMAS

MONDAY = datetime(2024, 1, 1)
MONDAY_EPOCH = 1704067200
DEGREE_KM = 111.2263

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

LARGE_SCALE_SETTINGS = {
    settings.MIN_PIECE_ROWS.key: 2,
    settings.BROADCAST_BYTES.key: -1,
    settings.INLINE_LEXICON_WORDS.key: 0,
    settings.INLINE_GAZETTEER_ENTRIES.key: 0,
    settings.SITES_PER_CELL.key: 16,
    settings.CROWD_USERS.key: 1,
    settings.JOIN_BLOCK_ROWS.key: 2,
    settings.UNDIVIDED_COMMIT_BYTES.key: 0,
    settings.STATE_LIST_ROWS.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}


def at(seconds):
    """Return the timestamp ``seconds`` after the start of Monday, 1 January 2024."""
    return MONDAY + timedelta(seconds=seconds)


def make_arrow_table(table_name, rows):
    """Build the named Arrow table from dicts. Missing fields are null and ordinals start at 1."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(field, ARROW_TYPES[data_type]) for field, data_type in fields])
    numbered_rows = [
        {"row_ord": ordinal, "city_ord": ordinal, "checkin_id": str(ordinal), **row}
        for ordinal, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_us_tweet(text, city="York", **fields):
    """Build an English tweet from a US city, timestamped at ``MONDAY_EPOCH`` by default."""
    place = {"country_code": "US", "place_type": "city", "lang": "en", "city": city}
    return {
        **place,
        "utc_epoch_s": MONDAY_EPOCH,
        "tz_offset_min": 0,
        "text": text,
        **fields,
    }


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def great_circle_km(start, end):
    """Compute great-circle distance from unit vectors, independently of the haversine formula."""
    a, b = unit_vector(*start), unit_vector(*end)
    antipode = [-component for component in b]
    return 2 * 6372.8 * math.atan2(math.dist(a, b), math.dist(a, antipode))


def unit_vector(lat, lon):
    phi, lam = math.radians(lat), math.radians(lon)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def write_files(folder, **contents):
    """Write each keyword argument verbatim to ``<name>.txt`` and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (Path(folder) / f"{name}.txt").write_bytes(text.encode())
    return str(folder)


def read_output_lines(folder):
    """Read the lines of all part files in an output directory without using Spark."""
    text = b"".join(part.read_bytes() for part in sorted(Path(folder).rglob("part-*")))
    return text.decode().split("\n")[:-1]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def get_reference_sql(query):
    """Return a query's reference SQL, or None if it has no exact SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    module = (
        importlib.import_module(module_name)
        if importlib.util.find_spec(module_name)
        else None
    )
    return getattr(module, query.__name__.upper(), None)


def run_queries_concurrently(spark, data_dir, names, catalog=all_queries):
    """Run the named queries and return completed futures of their Arrow tables, keyed by name.

    Queries run concurrently because a single one would leave cores idle.
    """
    queries = catalog()
    with ThreadPoolExecutor(6) as pool:
        return {
            n: pool.submit(lambda q: q(spark, data_dir).toArrow(), queries[n])
            for n in names
        }


def assert_matches_sql(actual, sql, data_dir):
    """Assert that the schema and rows match the SQL result, in any order, with float tolerance."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table):
    # Compare temporal values as strings, since Python cannot represent Spark's full range.
    columns = [
        c.cast(pa.string()) if pa.types.is_temporal(c.type) else c
        for c in table.columns
    ]
    floats_last = sorted(columns, key=lambda column: pa.types.is_floating(column.type))
    return sorted(zip(*[column.to_pylist() for column in floats_last]), key=_sort_key)


def _sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _same_value(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-8, abs_tol=1e-9)
    return ours == theirs
