"""Test sketch error bounds on inputs large enough to trigger approximation."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, sqrt, translate, when

from tests.helpers import DEGREE_KM, connect_duckdb, make_df, collect_sorted_tuples
from trailmood.operators import sketches
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.lexicon import Lexicon
from trailmood.plans import estimates
from trailmood.plans.shared_sql import (
    CITY_CHECKINS,
    HAS_VALID_COORDS,
    session_summaries_sql,
    tokenized_tweets_sql,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def run_reference_sql(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_census(spark, data_dir):
    [exact_counts] = run_reference_sql(
        data_dir,
        f"""SELECT count(DISTINCT user_id), count(DISTINCT checkin_id), count(DISTINCT session_id),
                   count(DISTINCT (lat, lon)) FILTER ({HAS_VALID_COORDS}) FROM checkins""",
    )
    expected = dict(zip(["users", "checkins", "sessions", "places"], exact_counts))
    actual = dict(
        collect_sorted_tuples(estimates.approx_checkin_census(spark, data_dir))
    )
    assert actual == pytest.approx(expected, rel=0.03)


def test_city_reach(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        f"""SELECT city_ord, period, count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest(['all', date_trunc('week', utc_time)::DATE::VARCHAR]) AS period
                  FROM {CITY_CHECKINS} WHERE user_id IS NOT NULL AND utc_time IS NOT NULL)
            GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(estimates.approx_city_reach(spark, data_dir))
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.03)


def test_session_distance_quantiles(spark, data_dir):
    distances_by_country = dict(
        run_reference_sql(
            data_dir,
            f"""SELECT country, list(distance_km) FROM {session_summaries_sql()}
                JOIN (SELECT session_id, first(country ORDER BY row_ord) AS country
                      FROM {CITY_CHECKINS} GROUP BY session_id) USING (session_id)
                WHERE n_checkins >= 4 AND country IS NOT NULL GROUP BY country""",
        )
    )
    actual = collect_sorted_tuples(
        estimates.approx_session_distance_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in actual] == [
        (c, p) for c in sorted(distances_by_country) for p in (50, 90, 99)
    ]
    for country, percentile, n_sessions, km in actual:
        ranked_distances = enumerate(sorted(distances_by_country[country]), 1)
        ranks = [
            rank for rank, value in ranked_distances if abs(value - km) <= 1e-9 * km
        ]
        assert n_sessions == len(distances_by_country[country])
        target_rank = percentile / 100 * n_sessions
        assert min(abs(rank - target_rank) for rank in ranks) <= n_sessions / 500 + 1


def test_quantiles_when_sessions_exceed_sketch_capacity(spark):
    n_sessions = 100_000
    session = col("id") % n_sessions
    checkins = spark.range(4 * n_sessions).select(
        col("id").alias("row_ord"),
        session.cast("string").alias("session_id"),
        lit(0.0).alias("lat"),
        when(col("id") < n_sessions, 0.0).otherwise(session / n_sessions).alias("lon"),
    )
    gazetteer = Gazetteer(
        make_df(spark, "cities", [{"lat": 0, "lon": 0, "country": "X"}])
    )
    actual = sketches.session_distance_quantiles(checkins, gazetteer)
    degrees = [km / DEGREE_KM for (km,) in collect_sorted_tuples(actual, "distance_km")]
    assert degrees == pytest.approx([0.5, 0.9, 0.99], abs=0.001)


def assert_frequent_words(actual, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {word: count for word, count, _ in actual}
    assert {n_tokens for *_, n_tokens in actual} == {total}
    assert {
        word for word in exact_counts if exact_counts[word] >= 0.001 * total
    } <= set(estimated_counts)
    for word, count in estimated_counts.items():
        assert exact_counts[word] >= 0.0008 * total
        assert abs(count - exact_counts[word]) <= 0.0002 * total


def test_frequent_unlisted_words(spark, data_dir):
    sql = f"SELECT token, count(*) FROM {tokenized_tweets_sql()} WHERE lang = 'en' AND polarity = 0 GROUP BY 1"
    actual = collect_sorted_tuples(
        estimates.approx_frequent_unlisted_words(spark, data_dir)
    )
    assert_frequent_words(actual, dict(run_reference_sql(data_dir, sql)))


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id = when(col("id") % 2 == 0, col("id")).otherwise(floor(sqrt("id")))
    tweets = spark.range(600_000).select(
        translate(word_id.cast("string"), "0123456789", "abcdefghij").alias("text")
    )
    lexicon = Lexicon(
        make_df(spark, "positive_words", []), make_df(spark, "negative_words", [])
    )
    actual = collect_sorted_tuples(sketches.frequent_unlisted_words(tweets, lexicon))
    assert_frequent_words(actual, dict(tweets.groupBy("text").count().collect()))


def test_audience_overlap(spark, data_dir):
    exact_jaccard = dict(
        run_reference_sql(
            data_dir,
            f"""WITH members AS (
                    SELECT *, count(*) OVER (PARTITION BY city_ord) AS size
                    FROM (SELECT DISTINCT city_ord, user_id FROM {CITY_CHECKINS})
                    WHERE user_id IS NOT NULL)
                SELECT (a.city_ord, b.city_ord), count(*) / (a.size + b.size - count(*))
                FROM members a JOIN members b USING (user_id) WHERE a.city_ord < b.city_ord
                GROUP BY a.city_ord, b.city_ord, a.size, b.size""",
        )
    )
    pairs = estimates.approx_city_audience_overlap(spark, data_dir)
    actual = {row[:2]: row[2] for row in collect_sorted_tuples(pairs)}
    assert {pair for pair in exact_jaccard if exact_jaccard[pair] >= 0.1} <= set(actual)
    assert actual == pytest.approx(
        {pair: exact_jaccard[pair] for pair in actual}, abs=0.03
    )


def test_overlap_when_audiences_exceed_sketch_capacity(spark):
    audiences = {
        1: (0, 110_000),
        2: (90_000, 200_000),
        3: (0, 55_000),
        4: (199_000, 300_000),
    }
    first_df, *other_dfs = [
        spark.range(*user_range).selectExpr(
            "string(id) AS user_id", "0d AS lat", f"{city}d AS lon"
        )
        for city, user_range in audiences.items()
    ]
    checkins = reduce(DataFrame.union, other_dfs, first_df)
    gazetteer = Gazetteer(
        make_df(spark, "cities", [{"lat": 0, "lon": city} for city in audiences])
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(sketches.audience_overlap(checkins, gazetteer))
    }
    assert actual == pytest.approx({(1, 2): 0.1, (1, 3): 0.5}, abs=0.03)
