"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.awkward_data import write_edge_case_dataset, write_empty_dataset
from tests.helpers import LARGE_SCALE_SETTINGS
from trailmood.session import build_session
from trailmood.settings import spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale(spark):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    with spark_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small-scale", "large-scale"])
def either_scale(request):
    """Run a test once with the default thresholds and once with ``large_scale``."""
    if request.param == "large-scale":
        request.getfixturevalue("large_scale")


@pytest.fixture
def rows_written(monkeypatch):
    """Return a list that records the row count of every Parquet write."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(
            sum(pq.read_metadata(part).num_rows for part in Path(path).glob("part-*"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
