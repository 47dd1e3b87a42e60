"""Test that the models beat simple baselines on held-out data and handle degenerate input."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    MONDAY_EPOCH,
    at,
    connect_duckdb,
    make_df,
    run_queries_concurrently,
    collect_sorted_tuples,
    make_us_tweet,
)
from trailmood.functions.clock import WEEKDAY_NAMES
from trailmood.models.automation import score_accounts, exclude_automated_accounts
from trailmood.models.effects import fit_effects
from trailmood.models.recommendations import recommend_places
from trailmood.models.segments import segment_users
from trailmood.models.topics import topic_sentiment
from trailmood.operators.lexicon import Lexicon
from trailmood.plans import learning
from trailmood.plans.catalog import all_queries
from trailmood.plans.shared_sql import (
    CITY_CHECKINS,
    HAS_VALID_COORDS,
    IS_ENGLISH_US_CITY_TWEET,
    scored_tweets_sql,
    weekday_totals_sql,
)
from trailmood.sources.archive import TABLE_SCHEMAS

MODELS = [
    name
    for name, query in all_queries().items()
    if query.__module__ == learning.__name__
]

# Maps each prediction query to the columns that held-out data must not influence.
PREDICTIONS = {
    "sentiment_classifier": ["row_ord", "predicted"],
    "tweet_city_prediction": ["row_ord", "predicted_city"],
    "next_category_prediction": ["row_ord", "predicted_category"],
    "place_recommendations": ["user_id", "place_rank", "lat", "lon"],
    "city_checkin_forecast": ["city_ord", "utc_date", "forecast"],
}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return a DuckDB connection to the sample archive with each model's output as a table."""
    data_dir = str(data_root / "sf0.1")
    conn = connect_duckdb(data_dir)
    for name, future in run_queries_concurrently(spark, data_dir, MODELS).items():
        conn.register(name, future.result())
    return conn


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    return run_queries_concurrently(spark, awkward_dir, MODELS)


def test_sentiment_classifier_beats_lexicon_baseline(sample):
    model_accuracy, lexicon_accuracy = sample.sql(
        f"""SELECT avg((predicted = label)::INT), avg((polarity = label)::INT)
            FROM sentiment_classifier JOIN tweet_labels USING (row_ord)
            JOIN {scored_tweets_sql()} USING (row_ord) WHERE held_out AND label IN (-1, 0, 1)"""
    ).fetchall()[0]
    assert model_accuracy > lexicon_accuracy + 0.05
    n_missing, n_texts, n_text_prediction_pairs = sample.sql(
        """SELECT count(*) - count(predicted), count(DISTINCT coalesce(text, '')),
                  count(DISTINCT (coalesce(text, ''), predicted))
           FROM tweets LEFT JOIN sentiment_classifier USING (row_ord) WHERE lang = 'en'"""
    ).fetchall()[0]
    assert (n_missing, n_texts) == (0, n_text_prediction_pairs)


def test_city_prediction_beats_majority_class_baseline(sample):
    model_accuracy, baseline_accuracy = sample.sql(
        f"""SELECT avg((predicted_city = actual_city)::INT),
                   avg((actual_city = (SELECT mode(city) FROM tweets WHERE {IS_ENGLISH_US_CITY_TWEET}))::INT)
            FROM tweet_city_prediction WHERE actual_city <> ''"""
    ).fetchall()[0]
    assert model_accuracy > baseline_accuracy + 0.3


def test_next_category_prediction_beats_best_first_order_markov_baseline(sample):
    model_accuracy, baseline_accuracy = sample.sql(
        """SELECT avg((predicted_category = actual_category)::INT),
                  avg((usual = actual_category)::INT)
           FROM (SELECT *, mode(actual_category) OVER (PARTITION BY prev_category) AS usual
                 FROM next_category_prediction)"""
    ).fetchall()[0]
    assert model_accuracy > baseline_accuracy


def test_recommendations_exclude_visited_places_and_beat_popularity_baseline(sample):
    train_places = defaultdict(set)
    holdout_places = defaultdict(set)
    recommendations = defaultdict(set)
    for user, place, is_train in sample.sql(
        f"""SELECT DISTINCT user_id, (lat, lon), utc_time < '2024-03-18' FROM checkins
            WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL AND utc_time IS NOT NULL"""
    ).fetchall():
        (train_places if is_train else holdout_places)[user].add(place)
    for user, _, *place in sample.sql("FROM place_recommendations").fetchall():
        recommendations[user].add(tuple(place))
    visitor_counts = Counter(
        place for places in train_places.values() for place in places
    )
    assert all(
        len((recommendations[user] & visitor_counts.keys()) - train_places[user]) == 10
        for user in train_places
    )

    popular_places = [place for place, _ in visitor_counts.most_common(500)]
    model_hits = sum(
        bool(recommendations[user] & holdout_places[user]) for user in train_places
    )
    baseline_hits = sum(
        bool(
            holdout_places[user].intersection(
                [p for p in popular_places if p not in train_places[user]][:10]
            )
        )
        for user in train_places
    )
    assert model_hits > 3 * baseline_hits


def test_forecast_beats_seasonal_naive_baseline(sample):
    model_mae, baseline_mae, n_wrong_actuals, n_missing = sample.sql(
        f"""WITH daily AS (
                SELECT city_ord, utc_time::DATE AS day, count(*) AS n
                FROM {CITY_CHECKINS} GROUP BY ALL)
            SELECT avg(abs(forecast - actual)), avg(abs(coalesce(past.n, 0) - actual)),
                   count(*) FILTER (actual <> coalesce(present.n, 0)),
                   14 * (SELECT count(DISTINCT city_ord) FROM daily WHERE day < '2024-03-18')
                       - count(*) FILTER (forecast >= 0)
            FROM city_checkin_forecast f
            LEFT JOIN daily present ON present.city_ord = f.city_ord AND present.day = utc_date
            LEFT JOIN daily past ON past.city_ord = f.city_ord
                                AND past.day = DATE '2024-03-10' + isodow(utc_date)::INT"""
    ).fetchall()[0]
    assert (n_wrong_actuals, n_missing) == (0, 0)
    assert model_mae < 0.85 * baseline_mae


def test_segments_are_compact_with_correct_centroid_distances(sample):
    checkins_pdf = sample.sql("SELECT user_id, category FROM checkins").df().dropna()
    counts = pd.crosstab(checkins_pdf.user_id, checkins_pdf.category).loc[
        lambda pdf: pdf.sum(axis=1) >= 10
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    users_pdf = sample.sql("FROM user_segments").df().set_index("user_id").sort_index()
    assert users_pdf.n_checkins.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(users_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert users_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(users_pdf)), users_pdf.segment]
    )
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.99
    assert (users_pdf.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_effects_match_ridge_regression_solution(spark):
    rng = random.Random(0)
    posts = [("A", rng.randrange(7), "loud", 1) for _ in range(300)]
    for n in range(600):
        posts.append(
            (rng.choice("ABC"), rng.randrange(7), f"u{n % 40}", rng.randint(-1, 1))
        )
    text_by_polarity = {0: "", 1: "good", -1: "bad"}
    tweets = [
        make_us_tweet(
            text_by_polarity[polarity],
            city,
            screen_name=author,
            utc_epoch_s=MONDAY_EPOCH + 86400 * day,
        )
        for city, day, author, polarity in posts
    ]
    lexicon = Lexicon(
        *[
            make_df(spark, "positive_words", [{"word": text_by_polarity[polarity]}])
            for polarity in (1, -1)
        ]
    )
    effects_df = fit_effects(
        make_df(spark, "tweets", [*tweets, make_us_tweet("no author")]), lexicon
    )

    post_features = [
        {("city", c), ("weekday", WEEKDAY_NAMES[d]), ("author", a)}
        for c, d, a, _ in posts
    ]
    feature_names = sorted(set.union(*post_features))
    design_matrix = np.array(
        [[name in features for name in feature_names] for features in post_features],
        float,
    )
    polarities = np.array([post[3] for post in posts])
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(len(feature_names))
    expected_effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (polarities - polarities.mean())
    )
    assert collect_sorted_tuples(effects_df) == [
        (*name, n_tweets, total, pytest.approx(effect, abs=0.002))
        for name, n_tweets, total, effect in zip(
            feature_names,
            design_matrix.sum(axis=0),
            polarities @ design_matrix,
            expected_effects,
        )
    ]


def test_known_automated_accounts_are_flagged_and_excluded(sample):
    flagged_pdf = sample.sql("FROM automated_account_detection WHERE is_automated").df()
    assert {"417", "bulletin_bot_417"} <= set(flagged_pdf.account)
    assert len(flagged_pdf) < 20
    human_tweets_sql = """(FROM tweets ANTI JOIN automated_account_detection
                ON screen_name = account AND source = 'tweets' AND is_automated)"""
    expected = sample.sql(
        f"FROM {weekday_totals_sql(human_tweets_sql)} ORDER BY ALL"
    ).fetchall()
    assert (
        sample.sql("FROM human_city_weekday_sentiment ORDER BY ALL").fetchall()
        == expected
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_return_non_null_results_on_edge_cases(awkward_results, name):
    result = awkward_results[name].result()
    assert result.num_rows > 0
    assert all(
        result[c].null_count == 0 for c in result.column_names if c != "actual_city"
    )


def test_held_out_data_does_not_leak_into_predictions(
    spark, awkward_dir, awkward_results, tmp_path
):
    is_last = """row_number() OVER (PARTITION BY session_id, category IS NULL
                                    ORDER BY utc_time DESC, row_ord DESC) = 1"""
    replacements = {
        "tweet_labels": "if(row_ord % 5 = 0, -1, label) AS label",
        "tweets": "if(row_ord % 5 = 0, 'Elsewhere', city) AS city",
        "checkins": f"""if(utc_time >= '2024-03-18', lat / 2, lat) AS lat,
            if(utc_time >= '2024-03-18' AND {is_last}, category || '!', category) AS category""",
    }
    conn = connect_duckdb(awkward_dir)
    for table in TABLE_SCHEMAS:
        columns = f"* REPLACE ({replacements[table]})" if table in replacements else "*"
        conn.sql(
            f"COPY (SELECT {columns} FROM {table}) TO '{tmp_path}/{table}.parquet'"
        )
    for name, perturbed_future in run_queries_concurrently(
        spark, str(tmp_path), PREDICTIONS
    ).items():
        columns = PREDICTIONS[name]
        original, perturbed = (
            future.result()
            .select(columns)
            .sort_by([(column, "ascending") for column in columns])
            for future in (awkward_results[name], perturbed_future)
        )
        assert original.equals(perturbed), name


def test_recommends_fewer_places_only_when_candidates_are_exhausted(
    spark, either_scale
):
    places_by_user = {"everywhere": range(13), "nearly": range(11), "homebody": [12]}
    rows = [
        {"user_id": user, "lat": 0, "lon": lon}
        for user in places_by_user
        for lon in places_by_user[user]
    ]
    recommendations_df = recommend_places(make_df(spark, "checkins", rows))
    assert collect_sorted_tuples(
        recommendations_df, "user_id", "place_rank", "lon"
    ) == [
        *[("homebody", lon + 1, lon) for lon in range(10)],
        ("nearly", 1, 12),
        ("nearly", 2, 11),
    ]


@pytest.mark.parametrize("n_profiles", [1, 5])
def test_few_distinct_profiles_each_get_a_segment(spark, n_profiles):
    work_days = {f"copy {n}": 0 for n in range(300)} | {
        f"u{n}": n for n in range(n_profiles)
    }
    rows = [
        {"user_id": user, "category": "Work" if day < n_work else ""}
        for user, n_work in work_days.items()
        for day in range(10)
    ]
    assignments = segment_users(make_df(spark, "checkins", rows)).collect()
    assert len({row.segment for row in assignments}) == n_profiles
    assert max(row.distance for row in assignments) < 1e-9


def test_topic_model_recovers_synthetic_topics_and_sentiment(spark):
    # Synthetic test messages.
    vocabularies = {
        "good": ["goal", "match", "team", "coach", "league", "pitch", "score", "cup"],
        "bad": ["rain", "storm", "wind", "cloud", "snow", "frost", "hail", "fog"],
        "the": ["train", "delay", "ticket", "platform", "rail", "seat", "fare", "line"],
    }
    rng = random.Random(0)
    texts = [
        " ".join([sentiment_word, *rng.sample(vocabularies[sentiment_word], 4)])
        for sentiment_word in list(vocabularies) * 100
    ]
    lexicon = Lexicon(
        make_df(spark, "positive_words", [{"word": "good"}]),
        make_df(spark, "negative_words", [{"word": "bad"}]),
    )
    tweets_df = make_df(
        spark, "tweets", [make_us_tweet(text) for text in [*texts, None]]
    )
    topics = collect_sorted_tuples(
        topic_sentiment(tweets_df, lexicon, 3), "sentiment", "n_tweets", "top_words"
    )
    assert [(*totals, set(words.split())) for *totals, words in topics] == [
        (-100, 100, set(vocabularies["bad"])),
        (0, 1, set()),
        (0, 100, set(vocabularies["the"])),
        (100, 100, set(vocabularies["good"])),
    ]


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    # Synthetic vocabulary; the last topic's words rank below 5,200 others by frequency.
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("bcdfg", repeat=6)]
    topic_specs = {"Ayr": (words[:2600], 4000), "Bath": (words[2600:5200], 4000)}
    topic_specs["Cork"] = (words[5200:5700], 150)
    tweets = [
        make_us_tweet(" ".join(rng.sample(vocabulary, 20)), city)
        for city, (vocabulary, n_tweets) in topic_specs.items()
        for _ in range(n_tweets)
    ]
    lexicon = Lexicon(
        make_df(spark, "positive_words", []), make_df(spark, "negative_words", [])
    )
    topics = topic_sentiment(
        make_df(spark, "tweets", tweets), lexicon, 3, block_tweets=1500
    ).collect()
    expected_counts = [(city, n_tweets) for city, (_, n_tweets) in topic_specs.items()]
    assert sorted((row.city, row.n_tweets) for row in topics) == expected_counts
    assert all(
        set(row.top_words.split()) <= set(topic_specs[row.city][0]) for row in topics
    )
    assert {row.topic for row in topics} == {1, 2, 3}


def test_vocabulary_replication_does_not_grow_with_block_count(spark, rows_written):
    # Synthetic vocabulary.
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("bcdfg", repeat=3)][:120]
    vocabularies = {"Ayr": words[:60], "Bath": words[60:]}
    n_cores = spark.sparkContext.defaultParallelism
    cities = list(vocabularies) * 150 * n_cores
    tweets = [
        make_us_tweet(" ".join(rng.sample(vocabularies[city], 12)), city)
        for city in cities
    ]
    lexicon = Lexicon(
        make_df(spark, "positive_words", []), make_df(spark, "negative_words", [])
    )
    topics_df = topic_sentiment(
        make_df(spark, "tweets", tweets), lexicon, 2, block_tweets=25
    )
    assert collect_sorted_tuples(topics_df, "city", "n_tweets") == [
        (city, 150 * n_cores) for city in vocabularies
    ]
    assert max(rows_written) <= len(tweets)


def test_segmentation_separates_profiles_with_high_cardinality_categories(spark):
    rows = [
        {"user_id": f"{user:03}", "category": category}
        for user in range(500)
        for category in [f"main {user % 5}"] * 15
        + [f"rare {user} {n}" for n in range(5)]
    ]
    assignments = collect_sorted_tuples(
        segment_users(make_df(spark, "checkins", rows)),
        "user_id",
        "segment",
        "distance",
    )
    assert len({(int(user) % 5, segment) for user, segment, _ in assignments}) == 5
    assert len({segment for _, segment, _ in assignments}) == 5
    assert [distance**2 for *_, distance in assignments] == pytest.approx(
        [5 * 0.05**2 * 0.99] * 500
    )


def test_each_synthetic_bot_type_is_flagged(spark, either_scale):
    # Synthetic test accounts and messages.
    rng = random.Random(0)

    def sample_daytime_seconds():
        return rng.randrange(60) * 86400 + rng.randrange(8 * 3600, 22 * 3600)

    def make_checkin(user, seconds, lon_spread=0.1):
        return {
            "user_id": user,
            "utc_time": at(seconds),
            "lat": 0,
            "lon": rng.random() * lon_spread,
        }

    def make_tweet(author, text):
        return make_us_tweet(
            text,
            screen_name=author,
            utc_epoch_s=MONDAY_EPOCH + sample_daytime_seconds(),
        )

    checkins, tweets = [], []
    for n in range(200):
        checkins += [
            make_checkin("person", sample_daytime_seconds()),
            make_checkin("clockwork", n * 86400),
        ]
        checkins += [
            make_checkin("terminal", sample_daytime_seconds(), 0),
            make_checkin("teleporter", sample_daytime_seconds(), 180),
        ]
        random_text = "".join(rng.choices("abcdef ", k=20))
        tweets += [make_tweet("writer", random_text), make_tweet("parrot", f"Sale {n}")]
    tweets = make_df(spark, "tweets", tweets)
    scores_df = score_accounts(make_df(spark, "checkins", checkins), tweets)
    flagged = {
        account
        for (account,) in collect_sorted_tuples(
            scores_df.where("is_automated"), "account"
        )
    }
    assert flagged == {"clockwork", "terminal", "teleporter", "parrot"}
    assert set(
        collect_sorted_tuples(
            exclude_automated_accounts(tweets, scores_df, "tweets"), "screen_name"
        )
    ) == {("writer",)}
