"""DuckDB reference SQL for the session queries."""

from trailmood.plans.shared_sql import (
    CHECKIN_FIELDS,
    LEG_KM,
    HAS_VALID_COORDS,
    histogram,
    km,
    ranked_sessions_sql,
    session_summaries_sql,
    top_session_rows_sql,
)

SESSION_SIZES = """
SELECT session_id, count(*) AS n_checkins
FROM checkins WHERE session_id IS NOT NULL GROUP BY session_id"""

SESSIONS_MIN_SIZE = f"{SESSION_SIZES} HAVING count(*) >= 4"

SESSION_SIZE_HISTOGRAM = f"SELECT n_checkins, n_sessions FROM {histogram()}"

SESSION_DISTANCE = f"SELECT * FROM {session_summaries_sql()} WHERE n_checkins >= 4"

SESSIONS_MIN_DISTANCE = f"{SESSION_DISTANCE} AND distance_km >= 50"

LONG_SESSIONS_RANKED = f"SELECT * FROM {ranked_sessions_sql()}"

TOP_SESSION_CHECKINS = f"""
SELECT session_rank, seq, row_ord, {CHECKIN_FIELDS} FROM {top_session_rows_sql()}"""

SESSION_LEGS = f"""
SELECT *, sum(leg_km) OVER (PARTITION BY session_id ORDER BY row_ord) AS total_km
FROM (SELECT row_ord, session_id, lag(row_ord) OVER w AS prev_row_ord, {LEG_KM} AS leg_km
      FROM checkins WHERE session_id IS NOT NULL AND {HAS_VALID_COORDS}
      WINDOW w AS (PARTITION BY session_id ORDER BY row_ord))"""

GREAT_CIRCLE_DISTANCE = f"""
SELECT *, {km("from_lat", "from_lon", "to_lat", "to_lon")} AS distance_km
FROM (SELECT session_id, arg_min(lat, row_ord) AS from_lat, arg_min(lon, row_ord) AS from_lon,
             arg_max(lat, row_ord) AS to_lat, arg_max(lon, row_ord) AS to_lon
      FROM checkins WHERE session_id IS NOT NULL AND {HAS_VALID_COORDS}
      GROUP BY session_id HAVING count(*) >= 2)"""

SESSION_TRAJECTORIES = """
SELECT session_id, (seq + 999) // 1000 AS segment_no, count(*)::INTEGER AS n_checkins,
       min(row_ord) AS first_row_ord, string_agg(checkin_id, ',' ORDER BY row_ord) AS checkin_ids
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY row_ord) AS seq
      FROM checkins WHERE session_id IS NOT NULL)
GROUP BY ALL"""

SESSION_ORDER_AUDIT = f"""
WITH used AS (
    SELECT *, max(utc_time) OVER (PARTITION BY session_id ORDER BY row_ord) > utc_time AS is_late
    FROM checkins WHERE {HAS_VALID_COORDS} AND utc_time IS NOT NULL)
SELECT session_id, arrived.n_checkins, n_late,
       arrived.distance_km AS input_order_km, happened.distance_km AS time_order_km
FROM {session_summaries_sql("used")} arrived
JOIN {session_summaries_sql("used", "utc_time, row_ord")} happened USING (session_id)
JOIN (SELECT session_id, count(*) AS n_late FROM used WHERE is_late GROUP BY session_id)
USING (session_id)"""
