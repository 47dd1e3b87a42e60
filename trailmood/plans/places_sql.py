"""DuckDB reference SQL for the place and census queries."""

from trailmood.plans.shared_sql import (
    CITY_CHECKINS,
    LOCAL_TIME,
    HAS_VALID_COORDS,
    km,
    rank_cities_by_distance,
    tagged,
)

CHECKIN_LOCAL_TIME = f"""
SELECT row_ord, checkin_id, utc_time, tz_offset_min, {LOCAL_TIME} AS local_time FROM checkins"""

NEAREST_CITY = f"SELECT row_ord, checkin_id, city_ord, city, country FROM {tagged()}"

COUNT_USERS = "SELECT count(DISTINCT user_id) AS n_users FROM checkins"

COUNT_CHECKINS = "SELECT count(DISTINCT checkin_id) AS n_checkins FROM checkins"

COUNT_SESSIONS = "SELECT count(DISTINCT session_id) AS n_sessions FROM checkins"

COUNT_COUNTRIES = f"SELECT count(DISTINCT country) AS n_countries FROM {tagged()}"

COUNT_CITIES = (
    f"SELECT count(DISTINCT city || chr(9) || country) AS n_cities FROM {tagged()}"
)

_ACTIVITY_AGGREGATES = """count(*) AS n_checkins, count(DISTINCT user_id) AS n_users,
    count(DISTINCT session_id) AS n_sessions"""

PLACE_ACTIVITY_ROLLUP = f"""
WITH used AS {CITY_CHECKINS}
SELECT 'city' AS level, country, city, {_ACTIVITY_AGGREGATES} FROM used GROUP BY country, city
UNION ALL SELECT 'country', country, NULL, {_ACTIVITY_AGGREGATES} FROM used GROUP BY country
UNION ALL SELECT 'all', NULL, NULL, {_ACTIVITY_AGGREGATES} FROM used"""

CATEGORY_HOUR_PROFILE = """
SELECT *, n_checkins / sum(n_checkins) OVER (PARTITION BY category) AS share
FROM (SELECT category, dayname(clock) AS weekday, hour(clock)::INTEGER AS local_hour,
             count(*) AS n_checkins
      FROM (SELECT category, utc_time + to_minutes(tz_offset_min) AS clock FROM checkins)
      WHERE category IS NOT NULL AND clock IS NOT NULL GROUP BY ALL)"""

PLACE_CATEGORIES = f"""(
    SELECT lat, lon, category
    FROM checkins WHERE {HAS_VALID_COORDS} AND category IS NOT NULL GROUP BY lat, lon, category
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY count(*) DESC, category) = 1)"""

TOP_PLACES_PER_CITY = f"""
SELECT city_ord,
       row_number() OVER (PARTITION BY city_ord
                          ORDER BY n_users DESC, n_checkins DESC, lat, lon)::INTEGER AS place_rank,
       lat, lon, category, n_users, n_checkins
FROM (SELECT city_ord, lat, lon, count(DISTINCT user_id) AS n_users, count(*) AS n_checkins
      FROM {CITY_CHECKINS} GROUP BY ALL)
LEFT JOIN {PLACE_CATEGORIES} USING (lat, lon)
QUALIFY place_rank <= 10"""

NEAREST_CITY_CANDIDATES = f"""
SELECT lat, lon, city_rank::INTEGER AS city_rank, city_ord, city_km AS distance_km
FROM {rank_cities_by_distance("checkins")} WHERE city_rank <= 3"""

CITY_CATCHMENT = f"""
SELECT city_ord, city, count(row_ord) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM (SELECT * FROM cities WHERE {HAS_VALID_COORDS}) c
LEFT JOIN (SELECT * FROM checkins WHERE {HAS_VALID_COORDS}) v
       ON {km("v.lat", "v.lon", "c.lat", "c.lon")} <= 50
GROUP BY city_ord, city"""

CHECKIN_DENSITY_GRID = f"""
SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
       floor(lon * cells_per_degree)::INTEGER AS cell_x,
       count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM checkins WHERE {HAS_VALID_COORDS})
GROUP BY ALL"""

CHECKIN_HOTSPOTS = f"""
WITH RECURSIVE dense AS (
    SELECT floor(lat * 128)::INTEGER AS cell_y,
           floor(CASE WHEN lon = 180 THEN -180 ELSE lon END * 128)::INTEGER AS cell_x,
           count(DISTINCT user_id) AS n_users
    FROM checkins WHERE {HAS_VALID_COORDS} GROUP BY ALL HAVING n_users >= 3),
touching AS MATERIALIZED (
    SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS next_y, b.cell_x AS next_x
    FROM dense a JOIN dense b
      ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 46079)),
reach AS (
    SELECT *, cell_y AS y, cell_x AS x FROM dense
    UNION SELECT cell_y, cell_x, n_users, next_y, next_x FROM reach JOIN touching USING (y, x))
SELECT cell_y, cell_x, n_users, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x,
       count(*) AS hotspot_cells
FROM reach GROUP BY ALL"""


def _build_centre_update_cte(step: int) -> str:
    prev_cte = f"centres_{step - 1}"
    has_centroid = "sqrt(x * x + y * y + z * z) >= 1e-9"
    return f"""
centres_{step} AS MATERIALIZED (
    SELECT city_ord, city, country, coalesce(n, 0) AS n_checkins,
           CASE WHEN {has_centroid} THEN degrees(atan2(z, sqrt(x * x + y * y))) ELSE lat END AS lat,
           CASE WHEN {has_centroid} THEN degrees(atan2(y, x)) ELSE lon END AS lon
    FROM {prev_cte} LEFT JOIN (
        SELECT city_ord, count(*) AS n, avg(cos(radians(lat)) * cos(radians(lon))) AS x,
               avg(cos(radians(lat)) * sin(radians(lon))) AS y, avg(sin(radians(lat))) AS z
        FROM {tagged("checkins", prev_cte)} WHERE city_ord IS NOT NULL GROUP BY city_ord)
    USING (city_ord))"""


CITY_CENTRE_REFINEMENT = f"""
WITH centres_0 AS (SELECT * FROM cities WHERE {HAS_VALID_COORDS}),
{",".join(_build_centre_update_cte(step) for step in range(1, 6))}
SELECT city_ord, lat, lon, n_checkins FROM centres_5"""

TWEET_PLACE_CHECK = f"""
WITH stated AS (
    SELECT city AS stated_city, lat, lon FROM tweets WHERE place_type = 'city' AND city IS NOT NULL)
SELECT stated_city, city_ord, city AS nearest_city, coalesce(stated_city = city, false) AS agrees,
       count(*) AS n_tweets, avg(city_km) AS mean_km
FROM {tagged("stated")} WHERE city_ord IS NOT NULL GROUP BY ALL"""

PLACE_OCCUPANCY = f"""
WITH presences AS (
  SELECT user_id, lat, lon, utc_time AS since,
         least(lead(utc_time) OVER (PARTITION BY user_id ORDER BY utc_time, row_ord),
               utc_time + INTERVAL 7200 SECONDS) AS until
  FROM checkins WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL AND utc_time IS NOT NULL
  QUALIFY until > since),
counted AS (
  SELECT *, (SELECT count(*) FROM presences o WHERE o.lat = p.lat AND o.lon = p.lon
             AND o.since <= p.since AND p.since < o.until) AS n_present,
         since IS DISTINCT FROM lag(until) OVER (PARTITION BY user_id, lat, lon ORDER BY since)
           AS opens
  FROM presences p)
SELECT lat, lon, count(*) FILTER (opens) AS n_visits,
       sum(epoch(until - since)) / n_visits AS mean_visit_seconds, max(n_present) AS peak_users,
       first(since ORDER BY n_present DESC, since) AS peak_time
FROM counted GROUP BY lat, lon"""
