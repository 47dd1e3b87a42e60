"""DuckDB reference SQL for the text readers and file jobs."""

from trailmood.plans.shared_sql import (
    CHECKIN_FIELDS,
    DELIVERED_CHECKINS,
    DELIVERED_CITIES,
    DELIVERED_TWEETS,
    IS_RECORD,
    LEXICON,
    LOCAL_TIME,
    HAS_VALID_COORDS,
    PARSED_CHECKIN_LINES,
    PARSED_TWEET_LINES,
    TWEET_WEEKDAY,
    histogram,
    sentiment_report,
    session_summaries_sql,
    tagged,
    top_session_rows_sql,
)

SCAN_CHECKINS = f"SELECT line_no, {CHECKIN_FIELDS} FROM {DELIVERED_CHECKINS}"

SCAN_TWEETS = f"SELECT * EXCLUDE (row_ord, line, f) FROM {DELIVERED_TWEETS}"

SCAN_CITIES = f"SELECT * FROM {DELIVERED_CITIES}"

SCAN_WORD_LISTS = """
SELECT word, 1 AS polarity FROM positive_words UNION ALL SELECT word, -1 FROM negative_words"""

BUILD_LEXICON = f"SELECT word, polarity FROM {LEXICON}"

DROP_HEADER_LINES = f"SELECT row_ord, line FROM checkin_lines WHERE {IS_RECORD}"

PROJECT_FIELDS = f"SELECT row_ord, {CHECKIN_FIELDS} FROM {DELIVERED_CHECKINS}"

SENTIMENT_REPORT_JOB = f"SELECT * FROM {sentiment_report(DELIVERED_TWEETS)}"

USER_LOCAL_WEEKDAY_JOB = (
    f"SELECT screen_name, {TWEET_WEEKDAY} AS weekday FROM {DELIVERED_TWEETS}"
)

CHECKIN_LOCAL_TIME_JOB = f"""
SELECT checkin_id, {LOCAL_TIME} AS local_time,
       CASE WHEN len(f) < 4 THEN line
            ELSE array_to_string(f[:3] || [coalesce(local_time::VARCHAR, '')] || f[5:], chr(9))
       END AS line
FROM {DELIVERED_CHECKINS}"""

CHECKIN_CITY_TAGGING_JOB = f"""
SELECT checkin_id, city, country, concat(line, chr(9), city, chr(9), country) AS line
FROM {tagged(DELIVERED_CHECKINS, DELIVERED_CITIES)}"""

CHECKIN_CENSUS_JOB = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT checkin_id) AS n_checkins,
       count(DISTINCT session_id) AS n_sessions, count(DISTINCT country) AS n_countries,
       count(DISTINCT city || chr(9) || country) AS n_cities
FROM {tagged(DELIVERED_CHECKINS, DELIVERED_CITIES)}"""

SESSION_HISTOGRAM_JOB = f"SELECT * FROM {histogram(DELIVERED_CHECKINS)}"

SESSION_DISTANCE_JOB = (
    f"SELECT * FROM {session_summaries_sql(DELIVERED_CHECKINS)} WHERE n_checkins >= 4"
)

TOP_SESSIONS_EXPORT_JOB = f"""
SELECT session_rank::INTEGER AS session_rank, seq, session_id, n_checkins, distance_km, line
FROM {top_session_rows_sql(DELIVERED_CHECKINS)}"""

FIRST_ROWS_EXPORT_JOB = f"""
SELECT row_number() OVER (ORDER BY row_ord) AS seq, line
FROM checkin_lines WHERE {IS_RECORD} QUALIFY seq <= 100"""

VALIDATE_INPUT_LINES = f"""
SELECT * FROM (
    SELECT 'checkin_lines' AS source, line_no,
           CASE WHEN NOT {IS_RECORD} THEN 'not_record'
                WHEN len(f) <> 9 THEN 'field_count'
                WHEN utc_time IS NULL THEN 'bad_time'
                WHEN tz_offset_min IS NULL THEN 'bad_offset'
                WHEN {HAS_VALID_COORDS} IS NOT TRUE THEN 'bad_position' END AS reason,
           line
    FROM {PARSED_CHECKIN_LINES}
    UNION ALL
    SELECT 'tweet_lines', line_no,
           CASE WHEN NOT {IS_RECORD} THEN 'not_record'
                WHEN len(f) <> 13 THEN 'field_count'
                WHEN utc_epoch_s IS NULL THEN 'bad_time'
                WHEN tz_offset_min IS NULL THEN 'bad_offset' END,
           line
    FROM {PARSED_TWEET_LINES})
WHERE reason IS NOT NULL"""
