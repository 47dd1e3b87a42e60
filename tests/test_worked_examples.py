"""Edge-case tests for queries, using small inputs and hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    DEGREE_KM,
    MONDAY_EPOCH,
    make_arrow_table,
    at,
    collect_sorted_tuples,
    make_us_tweet,
)
from trailmood.jobs import publishing
from trailmood.plans import audits, people, places, sentiment, sessions, travel, words

DAY = 86_400

# Cities 1, 2 and 3 lie on the equator at longitudes 0, 10 and 20.
SHARED_TABLES = {
    "cities": [
        {"lat": 0, "lon": 10 * n, "country": country} for n, country in enumerate("XXY")
    ],
    "positive_words": [{"word": word} for word in ("good", "fine", "mixed")],
    "negative_words": [{"word": word} for word in ("bad", "mixed")],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_and_collect(query, *args, **tables):
        for name, rows in (SHARED_TABLES | tables).items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return collect_sorted_tuples(query(spark, str(tmp_path), *args))

    return run_and_collect


def seen(user, lon, seconds=0, lat=0.0, **fields):
    event = {"lat": lat, "lon": lon, "utc_time": at(seconds)}
    return {"user_id": user, "session_id": user, **event, **fields}


def approx(rows):
    return [pytest.approx(row) for row in rows]


def test_city_flows_median_averages_middle_values_for_even_count(run):
    trips = [("a", 0, 10), ("a", 100, 120), ("b", 0, 50), ("c", 0, 1000)]
    rows = [
        row
        for user, start, end in trips
        for row in (seen(user, 0, start), seen(user, 10, end))
    ]
    assert run(travel.city_flows, checkins=rows) == [
        (1, 2, 4, 3, 35.0),
        (2, 1, 1, 1, 90.0),
    ]


def test_city_stays_are_ordered_by_event_time_and_allow_revisits(run):
    rows = [seen("a", 1, 30), seen("a", 0, 0), seen("a", 4, 10), seen("a", 9, 20)]
    assert run(travel.city_stays, checkins=rows) == [
        ("a", 1, 1, at(0), at(10), 2),
        ("a", 2, 2, at(20), at(20), 1),
        ("a", 3, 1, at(30), at(30), 1),
    ]


def test_round_trip_counts_two_border_crossings(run):
    rows = [seen("a", lon) for lon in (0, 10, 20, 999, 20, 0)] + [
        seen("b", 0),
        seen("b", 10),
    ]
    assert run(travel.cross_border_sessions, checkins=rows) == [("a", 2, 2, "X", "X")]


def test_impossible_travel_applies_speed_and_distance_thresholds(run):
    rows = [seen("a", 0, 0), seen("a", 1, 400), seen("a", 2, 801), seen("a", 2.4, 801)]
    assert run(travel.impossible_travel, checkins=rows) == approx(
        [(2, "a", 1, DEGREE_KM, 400)]
    )


def test_trajectory_starts_new_segment_after_1000_rows(run):
    assert run(sessions.session_trajectories, checkins=[seen("a", 0)] * 1001) == [
        ("a", 1, 1000, 1, ",".join(map(str, range(1, 1001)))),
        ("a", 2, 1, 1001, "1001"),
    ]


def test_row_is_out_of_order_only_if_strictly_older_than_a_preceding_row(run):
    rows = [
        seen("a", 0, 0),
        seen("a", 2, 20),
        seen("a", 1, 10),
        seen("b", 0, 5),
        seen("b", 1, 5),
    ]
    expected = [("a", 3, 1, 3 * DEGREE_KM, 2 * DEGREE_KM)]
    assert run(sessions.session_order_audit, checkins=rows) == approx(expected)


def test_hotspot_connects_diagonal_cells_across_antimeridian(run):
    cells = [(0.0, 179.999), (0.01, 180.0), (0.03, 180.0)]
    rows = [seen(user, lon, lat=lat) for user in "abc" for lat, lon in cells]
    rows += [seen(user, 180.0, lat=0.02) for user in "abb"]
    assert run(places.checkin_hotspots, checkins=rows) == [
        (0, 23039, 3, 0, 23039, 2),
        (1, -23040, 3, 0, 23039, 2),
        (3, -23040, 3, 3, -23040, 1),
    ]


def test_density_grid_floors_negative_coordinates(run):
    assert run(
        places.checkin_density_grid, checkins=[seen("a", -0.01), seen(None, -0.2)]
    ) == [
        (1, 0, -1, 2, 1),
        (8, 0, -2, 1, 0),
        (8, 0, -1, 1, 1),
        (64, 0, -13, 1, 0),
        (64, 0, -1, 1, 1),
    ]


def test_rolling_active_users_uses_seven_day_window(run):
    rows = [seen("a", 0, DAY - 1), seen("b", 10, 6 * DAY), seen("b", 0, 7 * DAY)]
    assert run(people.rolling_active_users, checkins=rows) == [
        ("X", date(2024, 1, 1), 1, 1),
        ("X", date(2024, 1, 7), 1, 2),
        ("X", date(2024, 1, 8), 1, 1),
    ]


def test_retention_weeks_start_on_monday(run):
    rows = [
        seen("a", 0, 14 * DAY),
        seen("a", 0, 7 * DAY - 1),
        seen("b", 0),
        seen("c", 0, 7 * DAY),
    ]
    assert run(people.weekly_user_retention, checkins=rows) == [
        (date(2024, 1, 1), 0, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 0.5),
        (date(2024, 1, 8), 0, 1, 1.0),
    ]


def test_home_city_tie_resolves_to_first_listed_city(run):
    rows = [seen("a", 10), seen("a", 0), *[seen("b", 10)] * 3]
    assert run(people.city_visitor_share, checkins=rows) == [
        (1, 1, 0, 1, 0.0),
        (2, 1, 1, 4, 0.25),
    ]


def test_tied_cities_share_rank_and_next_rank_is_skipped(run):
    posts = [("A", "x", "good")] * 3 + [
        ("A", "y", "bad"),
        ("B", "x", "good"),
        ("B", "x", ""),
    ]
    tweets = [
        make_us_tweet(text, city, screen_name=author)
        for city, author, text in [*posts, ("C", "x", "")]
    ]
    assert run(sentiment.city_mood_ranking, tweets=tweets) == [
        ("A", 4, 2, 0.5, 0.0, 1),
        ("B", 2, 1, 0.5, 0.5, 1),
        ("C", 1, 1, 0.0, 0.0, 3),
    ]


def test_sentiment_baseline_uses_28_day_lookback(run):
    posts = [(0, "good"), (0, "bad"), *[(28, "good")] * 4, (29, "bad")]
    tweets = [
        make_us_tweet(text, utc_epoch_s=MONDAY_EPOCH + day * DAY) for day, text in posts
    ]
    assert run(sentiment.daily_sentiment_shocks, tweets=tweets) == [
        ("York", date(2024, 1, 1), 2, 0.0, None, None),
        ("York", date(2024, 1, 29), 4, 1.0, 0.0, 2.0),
        ("York", date(2024, 1, 30), 1, -1.0, 1.0, None),
    ]


def test_word_ties_break_alphabetically_and_negative_list_takes_precedence(run):
    tweets = [make_us_tweet("Good! fine mixed #mixed bad good,bad")]
    assert run(words.top_sentiment_words, tweets=tweets) == [
        ("York", -1, 1, "mixed", 2),
        ("York", -1, 2, "bad", 1),
        ("York", 1, 1, "fine", 1),
        ("York", 1, 2, "good", 1),
    ]


def test_duplicate_checkin_is_compared_with_previous_version(run):
    versions = [("7", 0), ("07", 5), ("7", 1), ("7", 1)]
    rows = [seen("a", lon, checkin_id=checkin_id) for checkin_id, lon in versions]
    assert run(audits.resent_checkins, checkins=rows) == [
        (3, "7", 1, "lon"),
        (4, "7", 3, ""),
    ]


def test_visit_spans_consecutive_checkins_with_exclusive_end(run):
    rows = [seen("a", 0, 0), seen("a", 5, 7200), seen("a", 0, 7200), seen("a", 1, 9000)]
    rows += [seen("b", 0, 9000), seen("c", 0, 10_000)]
    assert run(places.place_occupancy, checkins=rows) == [
        (0, 0, 3, 7800.0, 2, at(10_000)),
        (0, 1, 1, 7200.0, 1, at(9000)),
    ]


def test_released_rows_do_not_count_toward_coarser_anonymity_groups(run, tmp_path):
    rows = [seen(user, 0) for user in "abcde"] + [seen("f", 0, 3600), seen(None, 0)]
    rows += [
        seen(user, 0, 3600 * n, category="")
        for user, n in zip("abcde", [0, 0, 1, 2, 3])
    ]
    hour = MONDAY_EPOCH // 3600
    suppressed = (None,) * 5
    groups = [(0, 0, 0, hour, 5)] * 5 + [suppressed] * 2 + [(2, 0, 0, hour // 4, 5)] * 5
    actual = run(publishing.release_checkins, f"{tmp_path}/release", checkins=rows)
    assert actual == [(row_ord, *group) for row_ord, group in enumerate(groups, 1)]
    released_rows = [
        tuple(row.values()) for row in pq.read_table(tmp_path / "release").to_pylist()
    ]
    assert released_rows == [(0, 0, 0, hour, None)] * 5 + [(2, 0, 0, hour // 4, "")] * 5


def test_nearby_places_with_same_subcategory_merge_transitively(run, tmp_path):
    visits = {
        (0, "Pub"): 3,
        (0.0008, "Pub"): 2,
        (0.0016, "Pub"): 1,
        (0.0001, ""): 9,
        (999, ""): 1,
    }
    rows = [
        seen("a", lon, subcategory=subcategory)
        for (lon, subcategory), n in visits.items()
        for _ in range(n)
    ]
    assert run(publishing.catalog_venues, f"{tmp_path}/out", checkins=rows) == [
        (0, 0, 3, "Pub", 0, 0, 6),
        (0, 0.0001, 9, None, 0, 0.0001, 9),
        (0, 0.0008, 2, "Pub", 0, 0, 6),
        (0, 0.0016, 1, "Pub", 0, 0, 6),
    ]
    assert sorted(pq.read_table(tmp_path / "out/venues")["n_checkins"].to_pylist()) == [
        6,
        9,
    ]
    tagged = pq.read_table(tmp_path / "out/checkins").sort_by("row_ord")
    assert tagged["venue_lon"].to_pylist() == [0] * 6 + [0.0001] * 9 + [None]
