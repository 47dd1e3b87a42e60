"""Tests that counting check-ins near tweets is exact and efficient when both are dense."""

import numpy as np
import pytest

from tests.helpers import (
    MONDAY_EPOCH,
    at,
    make_df,
    great_circle_km,
    collect_sorted_tuples,
)
from trailmood.operators.surroundings import (
    aggregate_checkin_events,
    count_nearby,
    select_tweet_events,
)
from trailmood.settings import TASK_BLOCK_ROWS, spark_settings


@pytest.mark.parametrize("block_rows", [TASK_BLOCK_ROWS.default, 150])
def test_count_nearby_writes_few_rows_per_tweet_in_dense_area(
    spark, rows_written, block_rows
):
    rng = np.random.default_rng(0)
    tweet_coords, venue_coords = (
        rng.uniform(-0.006, 0.006, (n, 2)).tolist() for n in (400, 200)
    )
    tweet_times, checkin_times = (60 * rng.integers(-45, 45, n) for n in (400, 4000))
    venue_ids = rng.integers(0, 200, 4000)
    tweets = [
        {"lat": lat, "lon": lon, "utc_epoch_s": MONDAY_EPOCH + time}
        for (lat, lon), time in zip(tweet_coords, tweet_times.tolist())
    ]
    checkins = [
        {
            "lat": venue_coords[venue_id][0],
            "lon": venue_coords[venue_id][1],
            "utc_time": at(time),
        }
        for venue_id, time in zip(venue_ids, checkin_times.tolist())
    ]
    invalid_time_tweet = {"lat": 0.0, "lon": 0.0, "utc_epoch_s": 2**62}
    with spark_settings(spark, {TASK_BLOCK_ROWS.key: block_rows}):
        result_df = count_nearby(
            select_tweet_events(
                make_df(spark, "tweets", [*tweets, invalid_time_tweet])
            ),
            aggregate_checkin_events(make_df(spark, "checkins", checkins)),
        )

    is_close = np.array(
        [[great_circle_km(a, b) <= 0.5 for b in venue_coords] for a in tweet_coords]
    )
    expected = (
        is_close[:, venue_ids] & (abs(tweet_times[:, None] - checkin_times) <= 1800)
    ).sum(axis=1)
    assert collect_sorted_tuples(result_df) == list(enumerate(expected.tolist(), 1))
    assert sum(rows_written) < 3 * len(tweets)
