"""DuckDB SQL for the expected results of the streaming jobs after processing the full archive."""

from trailmood.plans.sessions_sql import SESSION_LEGS
from trailmood.plans.shared_sql import (
    CITY_CHECKINS,
    HAS_VALID_COORDS,
    TWEET_TIME,
    IS_ENGLISH_US_CITY_TWEET,
    km,
    scored_tweets_sql,
    session_summaries_sql,
    weekday_totals_sql,
)

STREAM_CITY_WEEKDAY_SENTIMENT = f"SELECT * FROM {weekday_totals_sql()}"

STREAM_SLIDING_SENTIMENT = f"""
SELECT city, date_trunc('hour', utc_time) - to_hours(hour(utc_time) % 6 + back) AS window_start,
       count(*) AS n_tweets, count(*) FILTER (polarity = 1) AS n_positive,
       count(*) FILTER (polarity = -1) AS n_negative
FROM (SELECT city, polarity, {TWEET_TIME} AS utc_time, unnest([0, 6, 12, 18]) AS back
      FROM {scored_tweets_sql()} WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL)
WHERE utc_time IS NOT NULL GROUP BY ALL"""

STREAM_TWEETS_NEAR_CHECKINS = f"""
WITH used AS (
    SELECT row_ord, lat, lon, {TWEET_TIME} AS utc_time
    FROM tweets WHERE {HAS_VALID_COORDS} AND utc_epoch_s IS NOT NULL),
near AS (
    SELECT t.row_ord, count(*) AS n
    FROM used t JOIN (SELECT * FROM checkins WHERE {HAS_VALID_COORDS}) c
      ON c.utc_time BETWEEN t.utc_time - INTERVAL 1800 SECONDS
                        AND t.utc_time + INTERVAL 1800 SECONDS
    WHERE {km("t.lat", "t.lon", "c.lat", "c.lon")} <= 0.5 GROUP BY t.row_ord)
SELECT row_ord, coalesce(n, 0) AS n_checkins FROM used LEFT JOIN near USING (row_ord)"""

STREAM_CITY_HOURLY_CHECKINS = f"""
SELECT city_ord, date_trunc('hour', utc_time) AS hour_start, count(*) AS n_checkins,
       count(DISTINCT user_id) AS n_users
FROM {CITY_CHECKINS} WHERE utc_time IS NOT NULL GROUP BY ALL"""

STREAM_CHECKIN_DEDUP = """
SELECT checkin_id, * EXCLUDE (checkin_id)
FROM checkins QUALIFY row_number() OVER (PARTITION BY checkin_id ORDER BY row_ord) = 1"""

STREAM_SESSION_DISTANCE = (
    f"SELECT * FROM {session_summaries_sql()} WHERE n_checkins >= 4"
)

STREAM_LONG_SESSION_ALERTS = f"""
SELECT * FROM (
    SELECT session_id, row_ord, row_number() OVER w AS n_checkins, sum(leg_km) OVER w AS distance_km
    FROM checkins LEFT JOIN ({SESSION_LEGS}) USING (session_id, row_ord)
    WINDOW w AS (PARTITION BY session_id ORDER BY row_ord))
WHERE n_checkins >= 4 AND distance_km >= 50
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY row_ord) = 1"""

STREAM_GAP_SESSIONS = """
SELECT user_id, min(utc_time) AS start_time, max(utc_time) AS end_time, count(*) AS n_checkins
FROM (SELECT *, count(*) FILTER (utc_time > before + INTERVAL 6 HOURS)
                    OVER (PARTITION BY user_id ORDER BY utc_time) AS session_no
      FROM (SELECT *, lag(utc_time) OVER (PARTITION BY user_id ORDER BY utc_time) AS before
            FROM checkins WHERE user_id IS NOT NULL AND utc_time IS NOT NULL))
GROUP BY user_id, session_no"""
