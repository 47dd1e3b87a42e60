"""DuckDB reference SQL for the publishing jobs."""

from trailmood.plans.shared_sql import HAS_VALID_COORDS, km, rank_cities_by_distance

_LEVELS = range(9)

_LEVEL_CTES = ",\n".join(
    f"""at{level} AS MATERIALIZED (
  SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cell_y, cell_x, slot, category) AS n_users
  FROM (SELECT row_ord, user_id, category, lat, lon, utc_time, {level} AS level,
               floor(lat * 128 / {2**level})::INT AS cell_y,
               floor(lon * 128 / {2**level})::INT AS cell_x,
               floor(epoch(utc_time) / {3600 * 2**level})::BIGINT AS slot
        FROM {f"at{level - 1} WHERE n_users < 5" if level else "eligible"}))"""
    for level in _LEVELS
)

CHECKIN_RELEASE_JOB = f"""
WITH eligible AS (FROM checkins WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL AND utc_time IS NOT NULL),
{_LEVEL_CTES},
released AS ({" UNION ALL ".join(f"FROM at{level} WHERE n_users >= 5" for level in _LEVELS)})
SELECT row_ord, level, cell_y, cell_x, slot, n_users
FROM checkins LEFT JOIN released USING (row_ord)"""

VENUE_CATALOG_JOB = f"""
WITH RECURSIVE places AS MATERIALIZED (
  SELECT lat, lon, sum(n)::BIGINT AS n_checkins,
         first(subcategory ORDER BY n DESC, subcategory) FILTER (subcategory <> '') AS subcategory,
         row_number() OVER (ORDER BY sum(n) DESC, lat, lon) AS place
  FROM (SELECT lat, lon, subcategory, count(*) AS n FROM checkins WHERE {HAS_VALID_COORDS} GROUP BY ALL)
  GROUP BY lat, lon),
pointers AS MATERIALIZED (
  SELECT a.place, min(b.place) AS target FROM places a JOIN places b
  ON a.subcategory IS NOT DISTINCT FROM b.subcategory
  WHERE abs(a.lat - b.lat) < 0.001 AND {km("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.1
  GROUP BY a.place),
chains AS (
  FROM pointers UNION SELECT c.place, p.target FROM chains c JOIN pointers p ON p.place = c.target)
SELECT p.lat, p.lon, p.n_checkins, p.subcategory, v.lat AS venue_lat, v.lon AS venue_lon,
       (sum(p.n_checkins) OVER (PARTITION BY venue))::BIGINT AS venue_checkins
FROM places p JOIN (SELECT place, min(target) AS venue FROM chains GROUP BY place) USING (place)
JOIN places v ON v.place = venue"""

_ORIGINAL_AND_SWAPPED_COORDS = (
    "(SELECT lat, lon FROM checkins UNION SELECT lon, lat FROM checkins)"
)

CHECKIN_REPAIR_JOB = f"""
WITH near AS MATERIALIZED (FROM {rank_cities_by_distance(_ORIGINAL_AND_SWAPPED_COORDS)} WHERE city_rank = 1 AND city_km <= 50),
placed AS MATERIALIZED (
  SELECT c.* EXCLUDE (lat, lon), a.city_ord IS NULL AND b.city_ord IS NOT NULL AS is_swapped,
         if(is_swapped, c.lon, c.lat) AS lat, if(is_swapped, c.lat, c.lon) AS lon,
         coalesce(a.city_ord, b.city_ord) AS city_ord
  FROM checkins c LEFT JOIN near a ON a.lat = c.lat AND a.lon = c.lon
  LEFT JOIN near b ON b.lat = c.lon AND b.lon = c.lat),
users AS (
  SELECT r.row_ord, min(o.user_id) AS fill FROM placed r JOIN placed o USING (session_id)
  WHERE coalesce(r.user_id, '') = '' AND session_id <> '' AND o.user_id <> ''
  GROUP BY ALL HAVING count(DISTINCT o.user_id) = 1),
categories AS (
  SELECT r.row_ord, o.category AS fill FROM placed r JOIN placed o USING (lat, lon, city_ord)
  WHERE coalesce(r.category, '') = '' AND o.category <> '' GROUP BY r.row_ord, o.category
  QUALIFY row_number() OVER (PARTITION BY r.row_ord ORDER BY count(*) DESC, fill) = 1),
offsets AS (
  SELECT r.row_ord,
         first(o.tz_offset_min
               ORDER BY abs(epoch_us(o.utc_time) - epoch_us(r.utc_time)), o.row_ord) AS fill
  FROM placed r JOIN placed o USING (city_ord)
  WHERE r.tz_offset_min IS NULL AND o.tz_offset_min IS NOT NULL
    AND r.utc_time IS NOT NULL AND o.utc_time IS NOT NULL
  GROUP BY ALL)
SELECT row_ord, coalesce(u.fill, user_id) AS user_id,
       coalesce(o.fill, tz_offset_min) AS tz_offset_min, lat, lon,
       coalesce(c.fill, category) AS category,
       is_swapped::INT + (u.fill NOT NULL)::INT + (c.fill NOT NULL)::INT + (o.fill NOT NULL)::INT
           AS n_repairs
FROM placed LEFT JOIN users u USING (row_ord) LEFT JOIN categories c USING (row_ord)
LEFT JOIN offsets o USING (row_ord)"""

PLACE_REGULAR_HISTORY_JOB = f"""
WITH RECURSIVE visits AS MATERIALIZED (
  SELECT DISTINCT lat, lon, user_id, utc_time::DATE AS day FROM checkins
  WHERE {HAS_VALID_COORDS} AND user_id IS NOT NULL AND utc_time IS NOT NULL),
scores AS (
  SELECT lat, lon, user_id, day + later::INT AS day, count(*) AS score
  FROM visits, range(30) AS days(later) GROUP BY ALL),
leaders AS MATERIALIZED (
  FROM scores WHERE score >= 2 AND day <= (SELECT max(day) FROM visits)
  QUALIFY score = max(score) OVER (PARTITION BY lat, lon, day)),
holders(lat, lon, day, score, user_id, since) AS (
  SELECT lat, lon, day, score, min(user_id), day
  FROM leaders ANTI JOIN (SELECT lat, lon, day + 1 AS day FROM leaders) USING (lat, lon, day)
  GROUP BY ALL
  UNION ALL
  SELECT l.lat, l.lon, l.day, l.score,
         if(bool_or(l.user_id = h.user_id), h.user_id, min(l.user_id)),
         if(bool_or(l.user_id = h.user_id), h.since, l.day)
  FROM holders h JOIN leaders l ON l.lat = h.lat AND l.lon = h.lon AND l.day = h.day + 1
  GROUP BY l.lat, l.lon, l.day, l.score, h.user_id, h.since)
SELECT lat, lon, since AS from_date, nullif(max(day), (SELECT max(day) FROM visits)) AS to_date,
       user_id, max(score)::INT AS peak_score
FROM holders GROUP BY lat, lon, since, user_id"""
