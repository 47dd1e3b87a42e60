"""Test anonymization against a reference implementation in sparse and dense areas."""

import math
import random
from collections import defaultdict

import pytest

from tests.helpers import MONDAY, MONDAY_EPOCH, at, make_df
from trailmood.operators.anonymity import anonymize_checkins
from trailmood.settings import TASK_BLOCK_ROWS, spark_settings


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(0)
    return [
        {
            "user_id": rng.choice(["", *"abcdefgh"]),
            "lat": rng.gauss(0, spread),
            "lon": rng.gauss(0.5, spread),
            "utc_time": at(int(rng.gauss(0, 400_000 * spread))),
            "category": rng.choice([None, "", "Pub", "Pub"]),
        }
        for spread in [0.003, 0.02, 0.1, 0.5, 2] * 400
    ]


def reference_anonymize(visits):
    remaining = dict(enumerate(visits, 1))
    result = {
        row_ord: (*[None] * 5, visit["category"])
        for row_ord, visit in remaining.items()
    }
    for level in range(9):
        groups = defaultdict(list)
        for row_ord, visit in remaining.items():
            hours = (MONDAY_EPOCH + (visit["utc_time"] - MONDAY).total_seconds()) / 3600
            coords = visit["lat"] * 128, visit["lon"] * 128, hours
            cell = tuple(math.floor(coord / 2**level) for coord in coords)
            groups[cell, visit["category"]].append(row_ord)
        for (cell, category), members in groups.items():
            if (
                n_users := len({remaining[row_ord]["user_id"] for row_ord in members})
            ) >= 5:
                for row_ord in members:
                    result[row_ord] = (level, *cell, n_users, category)
                    del remaining[row_ord]
    return result


def blurred(spark, visits):
    rows = anonymize_checkins(make_df(spark, "checkins", visits)).collect()
    assert len(rows) == len(visits)
    return {row.row_ord: row[1:] for row in rows}


def test_sparse_areas_are_generalized_without_materializing_each_level(
    spark, visits, rows_written
):
    actual = blurred(spark, visits)
    assert actual == reference_anonymize(visits)
    assert {group[0] for group in actual.values()} == {None, *range(9)}
    assert sum(rows_written) < len(visits) / 2


def test_areas_exceeding_task_row_limit_match_reference(spark, visits):
    with spark_settings(spark, {TASK_BLOCK_ROWS.key: 50}):
        assert blurred(spark, visits) == reference_anonymize(visits)
