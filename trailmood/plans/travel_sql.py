"""DuckDB SQL for the expected results of the travel queries."""

from trailmood.plans.shared_sql import CITY_CHECKINS, LEG_KM, HAS_VALID_COORDS

_USER_TRANSITIONS = f"""(
    SELECT *, lag(city_ord) OVER w AS prev_city_ord,
           (epoch_us(utc_time) - epoch_us(lag(utc_time) OVER w)) / 1e6 AS seconds
    FROM {CITY_CHECKINS} WHERE user_id IS NOT NULL AND utc_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY utc_time, row_ord))"""

CITY_FLOWS = f"""
SELECT prev_city_ord AS from_city_ord, city_ord AS to_city_ord, count(*) AS n_moves,
       count(DISTINCT user_id) AS n_users, median(seconds) AS median_seconds
FROM {_USER_TRANSITIONS} WHERE prev_city_ord <> city_ord GROUP BY ALL"""

CITY_STAYS = f"""
SELECT user_id, stay_no, city_ord, min(utc_time) AS first_seen, max(utc_time) AS last_seen,
       count(*) AS n_checkins
FROM (SELECT *, count(*) FILTER (prev_city_ord IS DISTINCT FROM city_ord)
                    OVER (PARTITION BY user_id ORDER BY utc_time, row_ord) AS stay_no
      FROM {_USER_TRANSITIONS})
GROUP BY ALL"""

CROSS_BORDER_SESSIONS = f"""
SELECT session_id, count(DISTINCT country) AS n_countries,
       count(*) FILTER (country <> prev_country) AS n_crossings,
       arg_min(country, row_ord) AS first_country, arg_max(country, row_ord) AS last_country
FROM (SELECT *, lag(country) OVER (PARTITION BY session_id ORDER BY row_ord) AS prev_country
      FROM {CITY_CHECKINS} WHERE session_id IS NOT NULL AND country IS NOT NULL)
GROUP BY session_id HAVING n_countries >= 2"""

POPULAR_ROUTES = f"""
SELECT route, n_stops, count(*) AS n_sessions
FROM (SELECT string_agg(city_ord, '>' ORDER BY row_ord) AS route, count(*)::INTEGER AS n_stops
      FROM (SELECT * FROM {CITY_CHECKINS} WHERE session_id IS NOT NULL
            QUALIFY lag(city_ord) OVER (PARTITION BY session_id ORDER BY row_ord)
                    IS DISTINCT FROM city_ord)
      GROUP BY session_id)
WHERE n_stops >= 2 GROUP BY route, n_stops HAVING n_sessions >= 2"""

IMPOSSIBLE_TRAVEL = f"""
SELECT * FROM (
    SELECT row_ord, user_id, lag(row_ord) OVER w AS prev_row_ord, {LEG_KM} AS distance_km,
           (epoch_us(utc_time) - epoch_us(lag(utc_time) OVER w)) // 1000000 AS seconds
    FROM checkins WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL AND utc_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY utc_time, row_ord))
WHERE distance_km >= 50 AND distance_km > 1000 * seconds / 3600"""

CATEGORY_TRANSITIONS = """
SELECT from_category, to_category, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability
FROM (SELECT lag(category) OVER w AS from_category, category AS to_category
      FROM checkins WHERE session_id IS NOT NULL AND category IS NOT NULL AND utc_time IS NOT NULL
      WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, row_ord))
WHERE from_category IS NOT NULL GROUP BY from_category, to_category"""


def _build_pattern_extension_cte(length: int) -> str:
    return f"""
patterns_{length} AS (
    SELECT session_id, list_append(pattern, category) AS pattern, min(seq) AS earliest_end
    FROM patterns_{length - 1} JOIN steps USING (session_id)
    WHERE seq > earliest_end GROUP BY 1, 2)"""


FREQUENT_CATEGORY_SEQUENCES = f"""
WITH steps AS (
    SELECT session_id, category, row_number() OVER (ORDER BY utc_time, row_ord) AS seq
    FROM checkins WHERE session_id IS NOT NULL AND category IS NOT NULL AND utc_time IS NOT NULL),
patterns_1 AS (
    SELECT session_id, [category] AS pattern, min(seq) AS earliest_end FROM steps GROUP BY 1, 2),
{",".join(_build_pattern_extension_cte(length) for length in (2, 3, 4))}
SELECT pattern[1] AS category_1, pattern[2] AS category_2, pattern[3] AS category_3,
       pattern[4] AS category_4, count(*) AS n_sessions
FROM (FROM patterns_2 UNION ALL FROM patterns_3 UNION ALL FROM patterns_4)
GROUP BY pattern HAVING 50 * count(*) >= (SELECT count(DISTINCT session_id) FROM steps)"""
