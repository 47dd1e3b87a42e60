"""Tests for the physical plan properties that the main queries rely on to scale."""

import re

import pytest

from trailmood.plans import places, sentiment, sessions, words


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_sentiment_report_pushes_down_filter_and_shuffles_only_aggregates(plan_of):
    plan = plan_of(sentiment.city_weekday_sentiment)
    assert "EqualTo(country_code,US)" in plan
    assert "screen_name" not in plan
    assert count_nodes(plan, "Exchange") == 1
    assert "Python" not in plan


def test_tweet_polarity_has_no_shuffle(plan_of):
    assert count_nodes(plan_of(sentiment.tweet_polarity), "Exchange") == 0


def test_nearest_city_has_no_shuffle(plan_of):
    assert count_nodes(plan_of(places.nearest_city), "Exchange") == 0


@pytest.mark.parametrize(
    "query",
    [places.count_cities, places.top_places_per_city, places.nearest_city_candidates],
)
def test_city_search_uses_single_vectorized_udf(plan_of, query):
    plan = plan_of(query)
    assert count_nodes(plan, "ArrowEvalPython") == 1
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


def test_session_distance_reads_four_columns_and_shuffles_once(plan_of):
    plan = plan_of(sessions.session_distance)
    assert "struct<row_ord:bigint,session_id:string,lat:double,lon:double>" in plan
    assert count_nodes(plan, "Exchange") == 1


def test_top_words_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of(words.top_sentiment_words)
