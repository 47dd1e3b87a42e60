"""DuckDB reference SQL for the archive's text exports."""

from trailmood.plans.shared_sql import histogram, sentiment_report, top_session_rows_sql


def _format_double(column: str) -> str:
    """Return SQL that formats a double the way Spark does.

    Non-zero magnitudes below 1e-3 or at least 1e7 use scientific notation.
    """
    scientific = rf"""regexp_replace(printf('%.14E', {column}),
        '(\.\d+?)0*E\+?(-?)0*(\d+)', '\1E\2\3')"""
    return f"""CASE WHEN NOT isfinite({column}) THEN NULL
        WHEN {column} = 0 OR (abs({column}) >= 1e-3 AND abs({column}) < 1e7) THEN {column}::VARCHAR
        ELSE {scientific} END"""


_CHECKINS_WITH_LINE = f"""(
    SELECT *, concat(checkin_id, chr(9), user_id, chr(9), session_id, chr(9),
                     date_trunc('second', utc_time), chr(9), tz_offset_min, chr(9),
                     {_format_double("lat")}, chr(9), {_format_double("lon")}, chr(9),
                     category, chr(9), subcategory) AS line
    FROM checkins)"""

FIRST_ROWS = """
SELECT *, row_number() OVER (ORDER BY row_ord) AS seq FROM checkins QUALIFY seq <= 100"""

FORMAT_LINES = f"SELECT row_ord, line FROM {_CHECKINS_WITH_LINE}"

EXPORT_CHECKINS_TSV = """
SELECT checkin_id, coalesce(user_id, '') AS user_id, coalesce(session_id, '') AS session_id,
       date_trunc('second', utc_time) AS utc_time, tz_offset_min,
       CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(lon) THEN lon END AS lon,
       coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory
FROM checkins"""

SENTIMENT_SORTED = f"SELECT * FROM {sentiment_report()}"

SINK_SENTIMENT = f"SELECT line_no, line FROM {sentiment_report()}"

SINK_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_ord) AS line_no, line FROM {_CHECKINS_WITH_LINE}"""

SINK_HISTOGRAM = f"""
SELECT row_number() OVER (ORDER BY n_checkins) AS line_no, line FROM {histogram()}"""

SINK_TOP_SESSIONS = f"""
SELECT session_rank AS line_no, session_rank AS piece_no,
       '[' || string_agg(line, ', ' ORDER BY seq) || ']' AS line
FROM {top_session_rows_sql(_CHECKINS_WITH_LINE)} GROUP BY session_rank"""
