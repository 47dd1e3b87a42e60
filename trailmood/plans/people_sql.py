"""DuckDB reference SQL for the user-level queries."""

from trailmood.plans.shared_sql import CITY_CHECKINS, HAS_VALID_COORDS, km

CITY_VISITOR_SHARE = f"""
SELECT city_ord, count(*) FILTER (is_home) AS n_residents,
       count(*) FILTER (NOT is_home) AS n_visitors, sum(n)::BIGINT AS n_checkins,
       coalesce(sum(n) FILTER (NOT is_home), 0) / sum(n) AS visitor_share
FROM (SELECT city_ord, count(*) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city_ord) = 1 AS is_home
      FROM {CITY_CHECKINS} WHERE user_id IS NOT NULL GROUP BY user_id, city_ord)
GROUP BY city_ord"""

ROLLING_ACTIVE_USERS = f"""
WITH seen AS (
    SELECT DISTINCT country, user_id, utc_time::DATE AS day
    FROM {CITY_CHECKINS} WHERE user_id IS NOT NULL)
SELECT country, utc_date, count(DISTINCT user_id) FILTER (day = utc_date) AS users_1d,
       count(DISTINCT user_id) AS users_7d
FROM (SELECT DISTINCT country, day AS utc_date FROM seen) JOIN seen USING (country)
WHERE day BETWEEN utc_date - 6 AND utc_date GROUP BY country, utc_date"""

WEEKLY_USER_RETENTION = """
WITH seen AS (
    SELECT user_id, date_trunc('week', utc_time)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM checkins WHERE user_id IS NOT NULL AND utc_time IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT user_id) AS n_users, n_users / any_value(size) AS retention
FROM seen
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS size FROM seen GROUP BY cohort_week)
USING (cohort_week)
GROUP BY cohort_week, weeks_since"""

_CENTROID_DISTANCE_KM = km(
    "lat", "lon", "degrees(atan2(z, sqrt(x * x + y * y)))", "degrees(atan2(y, x))"
)

USER_MOBILITY_PROFILE = f"""
SELECT * REPLACE (CASE WHEN gyration_km < 0.001 THEN 0 ELSE gyration_km END AS gyration_km)
FROM (
    SELECT user_id, count(*) AS n_checkins, count(DISTINCT (lat, lon)) AS n_places,
           avg(log2(n_user / n_place)) AS entropy_bits,
           sqrt(avg(pow({_CENTROID_DISTANCE_KM}, 2))
                FILTER (sqrt(x * x + y * y + z * z) >= 1e-9)) AS gyration_km
    FROM (SELECT user_id, lat, lon, count(*) OVER w AS n_user,
                 count(*) OVER (PARTITION BY user_id, lat, lon) AS n_place,
                 avg(cos(radians(lat)) * cos(radians(lon))) OVER w AS x,
                 avg(cos(radians(lat)) * sin(radians(lon))) OVER w AS y,
                 avg(sin(radians(lat))) OVER w AS z
          FROM checkins WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id))
    GROUP BY user_id)"""

SIMILAR_USERS = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, lat, lon FROM checkins WHERE {HAS_VALID_COORDS}) QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM visits a JOIN visits b USING (lat, lon) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.25"""

_ENCOUNTERS = f"""(
    SELECT a.user_id AS user_a, b.user_id AS user_b, lat, lon,
           least(a.utc_time, b.utc_time) AS met_at
    FROM checkins a JOIN checkins b USING (lat, lon)
    WHERE {HAS_VALID_COORDS} AND a.user_id <> b.user_id
      AND abs(epoch_us(a.utc_time) - epoch_us(b.utc_time)) <= 600000000)"""

COMPANION_PAIRS = f"""
SELECT user_a, user_b, count(DISTINCT (lat, lon)) AS n_places, min(met_at) AS first_met
FROM {_ENCOUNTERS} WHERE user_a < user_b GROUP BY user_a, user_b HAVING n_places >= 3"""

COMPANION_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({COMPANION_PAIRS}),
links AS (SELECT user_a, user_b FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
reach AS (
    SELECT user_a AS user_id, user_a AS member FROM links
    UNION SELECT user_id, user_b FROM reach JOIN links ON member = user_a)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""

ENCOUNTER_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT user_a, user_b FROM {_ENCOUNTERS}),
source AS (SELECT user_a FROM links GROUP BY user_a ORDER BY count(*) DESC, user_a LIMIT 1),
reach (user_id, hops, via_user) USING KEY (user_id) AS (
    SELECT user_a, 0, NULL::VARCHAR FROM source
    UNION ALL
    SELECT user_b, min(hops) + 1, min(user_a) FROM reach JOIN links ON user_id = user_a
    WHERE user_b NOT IN (SELECT user_id FROM recurring.reach) GROUP BY user_b)
SELECT * FROM reach"""

USER_REIDENTIFICATION_RISK = f"""
WITH visits AS MATERIALIZED (
  SELECT DISTINCT n AS cells_per_degree, user_id, (floor(lat * n)::INT, floor(lon * n)::INT) AS cell
  FROM checkins, (VALUES (1), (8), (64)) AS grids(n) WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL),
pairs AS (
  SELECT cells_per_degree, user_id, a.cell = b.cell AS is_single,
         count(*) OVER (PARTITION BY cells_per_degree, a.cell, b.cell) AS crowd
  FROM visits a JOIN visits b USING (cells_per_degree, user_id) WHERE a.cell <= b.cell)
SELECT cells_per_degree, user_id, count(*) FILTER (is_single) AS n_cells,
       min(crowd) FILTER (is_single) AS crowd_one, min(crowd) AS crowd_two
FROM pairs GROUP BY ALL"""
