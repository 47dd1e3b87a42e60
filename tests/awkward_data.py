"""Generate a small edge-case dataset. All records, including malformed lines, are synthetic.

A third of the check-ins belong to one hot session spanning many locations. Timestamps and
coordinates have ties, ``row_ord`` has gaps beyond 32 bits and differs from file order, and every
optional field is sometimes null or an edge-case value.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from trailmood.sources.archive import TABLE_SCHEMAS
from trailmood.sources.layouts import CHECKIN, TWEET

CITY_ROWS = [
    ("York", 40.0, -75.0, "Westland"),
    ("York Haven", 40.2, -75.1, "Westland"),
    ("Twin", 40.2, -75.1, "Northland"),
    ("York", 41.1, -74.2, "Northland"),
    ("Dateline East", -17.0, 179.9, "Isles"),
    ("Dateline West", -17.1, -179.7, "Isles"),
    ("Polar", 89.9, 10.0, ""),
    (None, 0.3, 0.1, "Nameless"),
    ("Stateless", 48.0, 11.0, None),
    ("Unvisited", -60.0, -60.0, "Southland"),
    ("Nowhere", None, 3.0, "Westland"),
    ("Off the map", 999.0, 3.0, "Westland"),
    ("Not a number", math.nan, 3.0, "Westland"),
]
EDGE_CASE_COORDINATES = [
    (-17.0, 180.0),
    (-17.0, 179.9995),
    (-17.0002, -179.9996),
    (90.0, 0.0),
    (0.0, 0.0),
]
INVALID_COORDINATES = [
    (None, None),
    (math.nan, 1.0),
    (1.0, math.inf),
    (999.0, 0.0),
    (10.0, -180.5),
]
USERS = ["7", "007", "", " 7", "Zoë", "😀", "～", *map(str, range(20, 35)), None]
CATEGORIES = ["Eating", "Eating", "eating", "Work", "Transit", "", '12" Records', None]
POSITIVE_WORDS = [
    "good",
    "good",
    "fine",
    "mixed",
    "Great",
    "",
    "  ",
    "; comment",
    "it's",
    "café",
]
NEGATIVE_WORDS = ["bad", "awful", "mixed", "", "2-faced", "\u00a0"]
WORDS = [
    *[
        "good",
        "#GOOD!",
        "fine",
        "bad",
        "b4ad",
        "awful",
        "mixed",
        "Great",
        "good,bad",
        "not",
    ],
    *[
        "café",
        "123",
        "",
        "\u212aind",
        "İ",
        "good\u00a0bad",
        "rain",
        "match",
        "train",
        '"quote',
    ],
]
BAD_FIELDS = [
    *[
        "",
        "n/a",
        "NaN",
        "Infinity",
        "48,25",
        "1.5E0",
        "+60",
        "60.0",
        "-0300",
        "9" * 20,
        "1e999",
    ],
    *[
        " 12 ",
        ".5",
        "5.",
        "0x10",
        "1d",
        "٣",
        "60 ",
        "2147483648",
        "2024-02-30 10:00:00",
    ],
    *[
        "2024-03-10T02:30:00",
        "2024-3-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
    ],
    *[
        "0000-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
    ],
]
NON_RECORDS = [
    "",
    "id\tuser\ttime",
    " 5\tx",
    "-5\tx",
    '"5\tx',
    "# note",
    "\ufeff5\tx",
    "²\tx",
]
SHORT_RECORDS = ["5", "5\t\t\t", "٣\t7\tshort", "𝟗\t7"]

# The night daylight saving time starts in New York.
START = datetime(2024, 3, 10, 1, 40)
START_EPOCH = 1710034800


def write_edge_case_dataset(folder, seed=0):
    rng = random.Random(seed)
    locations = EDGE_CASE_COORDINATES + [
        (
            round(lat + rng.uniform(-0.01, 0.01), 6),
            round(lon + rng.uniform(-0.01, 0.01), 6),
        )
        for _, lat, lon, _ in CITY_ROWS[:9] * 3
    ]
    tweets = _with_row_ord(rng, [_make_tweet(rng, locations) for _ in range(500)])
    checkin_lines = [
        _make_tsv_line(rng, _make_checkin(rng, locations), CHECKIN) for _ in range(400)
    ]
    tweet_lines = [
        _make_tsv_line(rng, _make_tweet(rng, locations), TWEET) for _ in range(200)
    ]
    city_lines = [
        "",
        "Short\t1",
        "Bad\t4,5\t6\tXX\tWestland",
        "9 Elms\t 4e1 \t-75.01\t\tWestland",
    ]
    city_lines += [
        f"{n or ''}\t{lat}\t{lon}\tXX\t{c or ''}\tmore" for n, lat, lon, c in CITY_ROWS
    ]
    _write_tables(
        folder,
        checkins=_with_row_ord(
            rng, [_make_checkin(rng, locations) for _ in range(900)]
        ),
        tweets=tweets,
        tweet_labels=[
            {
                "row_ord": rng.choice([*tweets, {"row_ord": -1}])["row_ord"],
                "label": label,
            }
            for label in [-1, 0, 1, 1, 9, None] * 40
        ],
        cities=[
            {
                "city_ord": 2**33 - 5 * i,
                **dict(zip(("city", "lat", "lon", "country"), city)),
            }
            for i, city in enumerate(CITY_ROWS)
        ],
        checkin_lines=_make_line_rows(
            rng, checkin_lines + NON_RECORDS * 5 + SHORT_RECORDS
        ),
        tweet_lines=_make_line_rows(rng, tweet_lines + NON_RECORDS * 5 + SHORT_RECORDS),
        city_lines=_make_line_rows(rng, city_lines),
        positive_words=[{"word": word} for word in POSITIVE_WORDS],
        negative_words=[{"word": word} for word in NEGATIVE_WORDS],
    )
    return str(folder)


def write_empty_dataset(folder):
    _write_tables(folder, **{name: [] for name in TABLE_SCHEMAS})
    return str(folder)


def _write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")


def _with_row_ord(rng, rows):
    ordinals = rng.sample(range(-(2**20), 2**45), len(rows))
    return [{**row, "row_ord": ordinal} for row, ordinal in zip(rows, ordinals)]


def _make_line_rows(rng, lines):
    return _with_row_ord(rng, [{"line": line} for line in lines])


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_offset_seconds(rng):
    day = rng.choice([0, 0, 0, 1, 8, 9, -9])
    return day * 86400 + rng.choice(
        [0, 599, 600, 601, 1200, 1800, 3000, 3000 + 21600, 46201]
    )


def _make_checkin(rng, locations):
    is_hot_key = rng.random() < 1 / 3
    user = "hot" if is_hot_key else rng.choice(USERS)
    user_locations = (
        locations
        if is_hot_key
        else random.Random(USERS.index(user) // 3).sample(locations, 7)
    )
    lat, lon = _maybe_edge_case(rng, rng.choice(user_locations), *INVALID_COORDINATES)
    time = START + timedelta(seconds=_random_offset_seconds(rng))
    return {
        "checkin_id": rng.choice(["", "0"]) + str(rng.randrange(500)),
        "user_id": user,
        "session_id": (
            "hot"
            if is_hot_key
            else _maybe_edge_case(rng, f"{user}_{rng.randrange(8)}", "", None)
        ),
        "utc_time": _maybe_edge_case(
            rng, time, None, datetime.min, datetime(9999, 12, 31, 23, 59, 59)
        ),
        "tz_offset_min": _maybe_edge_case(
            rng, rng.choice([0, 60, -300, 345]), None, 2**31 - 1, -(2**31)
        ),
        "lat": lat,
        "lon": lon,
        "category": rng.choice(CATEGORIES),
        "subcategory": rng.choice(["Café, Bar", " padded ", "", None, "long" * 500]),
    }


def _make_tweet(rng, locations):
    lat, lon = rng.choice(locations)
    lat, lon = _maybe_edge_case(
        rng, (round(lat - rng.uniform(0, 0.0015), 6), lon), *INVALID_COORDINATES
    )
    text = " ".join(rng.choices(WORDS, k=rng.randrange(8)))
    return {
        "utc_epoch_s": _maybe_edge_case(
            rng,
            START_EPOCH + _random_offset_seconds(rng),
            None,
            -1,
            2**63 - 1,
            -(2**63),
        ),
        "country_name": "United States",
        "country_code": _maybe_edge_case(rng, "US", "us", "US ", None),
        "place_type": _maybe_edge_case(rng, "city", "City", "poi", None),
        "city": rng.choice(
            ["York", "York", "York Haven", "york", "", "😀", "～", None]
        ),
        "lang": _maybe_edge_case(rng, "en", "en-gb", "es", None),
        "username": "Some One",
        "screen_name": rng.choice(USERS),
        "tz_offset_min": _maybe_edge_case(
            rng, rng.choice([0, -300, 345]), None, 2**63 - 1, -(2**62)
        ),
        "n_friends": rng.choice([-1, 10, None]),
        "text": _maybe_edge_case(rng, text, None, "", "rain " * 2000 + "bad"),
        "lat": lat,
        "lon": lon,
    }


def _make_tsv_line(rng, row, layout):
    fields = ["" if row[name] is None else str(row[name]) for name in layout.names]
    if rng.random() < 0.4:
        non_string_indices = [
            i
            for i, data_type in enumerate(layout.types.values())
            if data_type != "string"
        ]
        fields[rng.choice(non_string_indices)] = rng.choice(BAD_FIELDS)
    return "\t".join(
        _maybe_edge_case(rng, fields, fields[:-2], [*fields, ""], [*fields, "surplus"])
    )
