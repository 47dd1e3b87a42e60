"""DuckDB reference SQL for the sentiment queries."""

from trailmood.plans.places_sql import PLACE_CATEGORIES
from trailmood.plans.shared_sql import (
    HAS_VALID_COORDS,
    TWEET_DATE,
    TWEET_WEEKDAY,
    IS_ENGLISH_US_CITY_TWEET,
    km,
    scored_tweets_sql,
    tagged,
    weekday_totals_sql,
)

CITY_WEEKDAY_SENTIMENT = f"SELECT * FROM {weekday_totals_sql()}"

FILTER_TWEETS = f"""
SELECT row_ord, utc_epoch_s, tz_offset_min, city, screen_name, text FROM tweets WHERE {IS_ENGLISH_US_CITY_TWEET}"""

USER_LOCAL_WEEKDAY = f"SELECT screen_name, {TWEET_WEEKDAY} AS weekday FROM tweets"

WEEKDAY_LABELS = f"""
SELECT row_ord, {TWEET_DATE} AS local_date, dayname(local_date) AS weekday,
       dayname(local_date + 1) AS legacy_weekday
FROM tweets"""

TWEET_SCORES = f"SELECT row_ord, score FROM {scored_tweets_sql()}"

TWEET_POLARITY = f"""
SELECT row_ord, city, {TWEET_WEEKDAY} AS weekday, score, polarity FROM {scored_tweets_sql()}"""

CITY_MOOD_RANKING = f"""
SELECT city, sum(n)::BIGINT AS n_tweets, count(*) AS n_authors,
       sum(total) / sum(n) AS mean_polarity,
       CASE WHEN abs(avg(total / n)) < 1e-9 THEN 0 ELSE avg(total / n) END AS author_mean,
       rank() OVER (ORDER BY mean_polarity DESC) AS mood_rank
FROM (SELECT city, count(*) AS n, sum(polarity) AS total FROM {scored_tweets_sql()}
      WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL AND screen_name IS NOT NULL GROUP BY city, screen_name)
GROUP BY city"""

DAILY_SENTIMENT_SHOCKS = f"""
WITH used AS (
    SELECT city, {TWEET_DATE} AS local_date, polarity FROM {scored_tweets_sql()}
    WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL AND local_date IS NOT NULL)
SELECT d.city, d.local_date, n_tweets, mean_polarity, avg(polarity) AS baseline,
       CASE WHEN min(polarity) < max(polarity)
            THEN (mean_polarity - baseline) * sqrt(n_tweets) / stddev_pop(polarity) END AS z_score
FROM (SELECT city, local_date, count(*) AS n_tweets, avg(polarity) AS mean_polarity
      FROM used GROUP BY ALL) d
LEFT JOIN used e ON e.city = d.city AND e.local_date BETWEEN d.local_date - 28 AND d.local_date - 1
GROUP BY d.city, d.local_date, n_tweets, mean_polarity"""

LEXICON_VS_RATINGS = f"""
SELECT label, polarity, count(row_ord) AS n_ratings,
       n_ratings / nullif(sum(n_ratings) OVER (PARTITION BY label), 0) AS share
FROM (SELECT label, unnest([-1, 0, 1]) AS polarity FROM (SELECT unnest([-1, 0, 1]) AS label))
LEFT JOIN (SELECT * FROM tweet_labels JOIN {scored_tweets_sql()} USING (row_ord) WHERE lang = 'en')
USING (label, polarity)
GROUP BY label, polarity"""

CITY_MOOD_AND_ACTIVITY = f"""
WITH activity AS (
    SELECT lat, lon, dayname(utc_time + to_minutes(tz_offset_min)) AS weekday, NULL AS polarity
    FROM checkins
    UNION ALL SELECT lat, lon, {TWEET_WEEKDAY}, polarity FROM {scored_tweets_sql()} WHERE lang = 'en')
SELECT city_ord, weekday, count(*) - count(polarity) AS n_checkins, count(polarity) AS n_tweets,
       coalesce(sum(polarity), 0)::BIGINT AS sentiment
FROM {tagged("activity")} WHERE city_ord IS NOT NULL AND weekday IS NOT NULL
GROUP BY city_ord, weekday"""

VENUE_CATEGORY_SENTIMENT = f"""
SELECT category, count(*) AS n_tweets, sum(polarity)::BIGINT AS sentiment
FROM (SELECT category, polarity, {km("t.lat", "t.lon", "p.lat", "p.lon")} AS distance_km
      FROM (SELECT * FROM {scored_tweets_sql()} WHERE lang = 'en' AND {HAS_VALID_COORDS}) t
      JOIN {PLACE_CATEGORIES} p ON p.lat BETWEEN t.lat - 0.001 AND t.lat + 0.001
      WHERE distance_km <= 0.1
      QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY distance_km, p.lat, p.lon) = 1)
GROUP BY category"""
