"""DuckDB reference SQL for the data quality queries."""

from trailmood.plans.shared_sql import (
    CHECKIN_FIELDS,
    CITY_CHECKINS,
    HAS_VALID_COORDS,
    km,
)

_PREV_COORDS = "lag(lat) OVER w", "lag(lon) OVER w"
_NEXT_COORDS = "lead(lat) OVER w", "lead(lon) OVER w"

STRAY_POSITIONS = f"""
SELECT row_ord, session_id, lat, lon, there + back - bypass AS added_km
FROM (SELECT *, {km(*_PREV_COORDS, "lat", "lon")} AS there, {km("lat", "lon", *_NEXT_COORDS)} AS back,
             {km(*_PREV_COORDS, *_NEXT_COORDS)} AS bypass
      FROM checkins WHERE {HAS_VALID_COORDS} AND session_id IS NOT NULL
      WINDOW w AS (PARTITION BY session_id ORDER BY row_ord))
WHERE there >= 500 AND back >= 500 AND least(there, back) >= 10 * bypass"""

UNUSUAL_TIME_OFFSETS = f"""
SELECT *, first(tz_offset_min) OVER (PARTITION BY city_ord, utc_date
                                     ORDER BY n_users DESC, tz_offset_min) AS usual_offset_min
FROM (SELECT city_ord, utc_time::DATE AS utc_date, tz_offset_min,
             count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
      FROM {CITY_CHECKINS} WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL GROUP BY ALL)
QUALIFY tz_offset_min <> usual_offset_min"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER w THEN '{name}' END"
    for name in CHECKIN_FIELDS.split(", ")
)

RESENT_CHECKINS = f"""
SELECT row_ord, checkin_id, lag(row_ord) OVER w AS prev_row_ord,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM checkins WINDOW w AS (PARTITION BY checkin_id ORDER BY row_ord)
QUALIFY prev_row_ord IS NOT NULL"""
