"""Test column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit

from tests.helpers import DEGREE_KM, MONDAY_EPOCH
from trailmood.functions import clock, fields, geo, text


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def time(value):
    return lit(value).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("coordinates", "km"),
    [
        ((0, 0, 0, 1), DEGREE_KM),
        ((36.12, -86.67, 33.94, -118.40), 2887.2600),
        ((0, 179.5, 0, -179.5), DEGREE_KM),
        ((8, 0, -8, 180), 20020.7417),
    ],
)
def test_haversine(spark, coordinates, km):
    distance = geo.haversine_km(*map(lit, coordinates))
    assert evaluate(spark, distance) == pytest.approx(km, abs=1e-4)


def test_haversine_is_zero_for_same_point_and_null_for_missing_coordinate(spark):
    assert evaluate(spark, geo.haversine_km(*map(lit, (48.1, 11.5, 48.1, 11.5)))) == 0.0
    assert (
        evaluate(spark, geo.haversine_km(*map(lit, (48.1, None, 48.1, 11.5)))) is None
    )


@pytest.mark.parametrize(
    ("lat", "lon", "located"),
    [
        (90, -180, True),
        (0, 0, True),
        (90.1, 0, False),
        (0, 999, False),
        (math.nan, 0, False),
    ],
)
def test_has_valid_coordinates(spark, lat, lon, located):
    assert evaluate(spark, geo.has_valid_coordinates(lit(lat), lit(lon))) is located


@pytest.mark.parametrize(
    ("utc", "offset", "expected"),
    [
        ("2024-01-01 00:30:00", -60, "2023-12-31 23:30:00"),
        ("2024-02-28 20:00:00", 345, "2024-02-29 01:45:00"),
        ("2024-03-10 01:30:00", 60, "2024-03-10 02:30:00"),
        ("0001-01-01 00:01:00", -1, "0001-01-01 00:00:00"),
        ("0001-01-01 00:00:00", -1, None),
        ("9999-12-31 23:59:59", 1, None),
    ],
)
def test_local_time_ignores_session_time_zone(spark, utc, offset, expected):
    assert (
        evaluate(
            spark, clock.format_timestamp(clock.local_time(time(utc), lit(offset)))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("epoch", "offset", "day", "weekday", "legacy"),
    [
        (MONDAY_EPOCH, 0, date(2024, 1, 1), "Monday", "Tuesday"),
        (MONDAY_EPOCH, -300, date(2023, 12, 31), "Sunday", "Monday"),
        (-1, 0, date(1969, 12, 31), "Wednesday", "Thursday"),
        (2**63 - 1, -(2**63 // 60) - 1, date(1969, 12, 31), "Wednesday", "Thursday"),
        (604800 * 10**12, 0, None, "Thursday", "Friday"),
    ],
)
def test_epoch_to_local_date_and_weekday(spark, epoch, offset, day, weekday, legacy):
    epoch_and_offset = lit(epoch).cast("bigint"), lit(offset).cast("bigint")
    assert evaluate(spark, clock.epoch_to_local_date(*epoch_and_offset)) == day
    assert evaluate(spark, clock.epoch_weekday_name(*epoch_and_offset)) == weekday
    assert (
        evaluate(spark, clock.epoch_weekday_name(*epoch_and_offset, legacy=True))
        == legacy
    )


def test_hour_start_and_week_start_in_dst_gap(spark):
    gap_timestamp = time("2024-03-10 02:59:59.9")
    assert evaluate(spark, clock.hour_start(gap_timestamp)) == datetime(2024, 3, 10, 2)
    assert evaluate(spark, clock.week_start(gap_timestamp)) == date(2024, 3, 4)


@pytest.mark.parametrize(
    ("message", "expected"),
    [
        ("good  #GOOD!", ["good", "good"]),
        ("good,bad café b4ad 123", ["goodbad", "caf", "bad"]),
        ("no\u00a0break \u212aelvin İt", ["nobreak", "elvin", "t"]),
        (None, []),
    ],
)
def test_tokens(spark, message, expected):
    assert evaluate(spark, text.tokens(lit(message))) == expected


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        (
            "int",
            {"+60": 60, "-0300": -300},
            ["60.0", " 60", "60 ", "٣", "", "2147483648"],
        ),
        ("bigint", {"0" * 20 + "7": 7}, ["9" * 20, "1e3"]),
        (
            "double",
            {" 1.5E0 ": 1.5, ".5": 0.5, "-5.": -5.0},
            ["NaN", "48,25", "1d", "1e999", "."],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2023-02-29 00:00:00",
                "2024-03-10T02:30:00",
                "2024-03-10",
                "2024-03-10 24:00:00",
            ],
        ),
    ],
)
def test_parse_field(spark, data_type, accepted, rejected):
    parsed = [
        fields.parse_field(lit(value), data_type) for value in [*accepted, *rejected]
    ]
    assert evaluate(spark, array(*parsed)) == [
        *accepted.values(),
        *[None] * len(rejected),
    ]


@pytest.mark.parametrize(
    ("line", "expected"),
    [("a\tb", "a\tb"), ("a\t\tc", "a\t\t$1"), ('a\tb\t\t"d\t\t', 'a\tb\t$1\t"d\t\t')],
)
def test_replace_field_preserves_rest_of_line(spark, line, expected):
    assert evaluate(spark, fields.replace_field(lit(line), 2, lit("$1"))) == expected
