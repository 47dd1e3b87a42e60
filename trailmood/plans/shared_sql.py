"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Build SQL for the haversine distance in km between two points."""
    haversine = (
        f"(pow(sin(radians({to_lat} - {from_lat}) / 2), 2) + cos(radians({from_lat}))"
        f" * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {from_lon}) / 2), 2))"
    )
    return (
        f"(2 * 6372.8 * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0))))"
    )


# Parquet statistics exclude NaN, so DuckDB may skip a range check that NaN would fail.
HAS_VALID_COORDS = (
    "(isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180)"
)
LEG_KM = f"coalesce({km('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')}, 0)"
IS_RECORD = r"regexp_matches(line, '^\p{Nd}')"
IS_ENGLISH_US_CITY_TWEET = (
    "(country_code = 'US' AND place_type = 'city' AND lang = 'en')"
)

_LOCAL_SECONDS = "(utc_epoch_s::HUGEINT + 60 * tz_offset_min::HUGEINT)"
_IN_TIMESTAMP_RANGE = "BETWEEN -62135596800 AND 253402300799"

TWEET_WEEKDAY = (
    f"dayname(make_timestamp(({_LOCAL_SECONDS} % 604800)::BIGINT * 1000000))"
)
TWEET_DATE = f"""CASE WHEN {_LOCAL_SECONDS} {_IN_TIMESTAMP_RANGE}
    THEN make_timestamp({_LOCAL_SECONDS}::BIGINT * 1000000)::DATE END"""
TWEET_TIME = f"CASE WHEN utc_epoch_s {_IN_TIMESTAMP_RANGE} THEN make_timestamp(utc_epoch_s * 1000000) END"
LOCAL_TIME = """CASE WHEN year(utc_time + to_minutes(tz_offset_min)) BETWEEN 1 AND 9999
    THEN utc_time + to_minutes(tz_offset_min) END"""

LEXICON = """(
    SELECT word, min(polarity) AS polarity, count(DISTINCT polarity) = 2 AS in_both
    FROM (SELECT word, 1 AS polarity FROM positive_words
          UNION ALL SELECT word, -1 FROM negative_words)
    WHERE replace(word, ' ', '') <> '' GROUP BY word)"""


def _parse_integer(field_index: int, sql_type: str) -> str:
    return f"""CASE WHEN regexp_full_match(f[{field_index}], '[+-]?[0-9]+')
        THEN try_cast(f[{field_index}] AS {sql_type}) END"""


def _parse_double(field_index: int) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim(f[{field_index}]) AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match(f[{field_index}], '{pattern}') AND isfinite({value})
        THEN {value} END"""


def split_lines(table: str) -> str:
    """Build SQL that adds ``line_no`` and the list of tab-separated fields ``f`` to raw lines."""
    return f"""(
    SELECT row_ord, row_number() OVER (ORDER BY row_ord) AS line_no, line,
           string_split(line, chr(9)) AS f
    FROM {table})"""


PARSED_CHECKIN_LINES = f"""(
    SELECT row_ord, line_no, line, f, f[1] AS checkin_id, f[2] AS user_id, f[3] AS session_id,
           CASE WHEN length(f[4]) = 19 AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::VARCHAR = f[4]
                THEN try_cast(f[4] AS TIMESTAMP) END AS utc_time,
           {_parse_integer(5, "INTEGER")} AS tz_offset_min, {_parse_double(6)} AS lat, {_parse_double(7)} AS lon,
           f[8] AS category, f[9] AS subcategory
    FROM {split_lines("checkin_lines")})"""

PARSED_TWEET_LINES = f"""(
    SELECT row_ord, line_no, line, f, {_parse_integer(1, "BIGINT")} AS utc_epoch_s, f[2] AS country_name,
           f[3] AS country_code, f[4] AS place_type, f[5] AS city, f[6] AS lang, f[7] AS username,
           f[8] AS screen_name, {_parse_integer(9, "BIGINT")} AS tz_offset_min,
           {_parse_integer(10, "BIGINT")} AS n_friends, f[11] AS text,
           {_parse_double(12)} AS lat, {_parse_double(13)} AS lon
    FROM {split_lines("tweet_lines")})"""

DELIVERED_CHECKINS = f"(SELECT * FROM {PARSED_CHECKIN_LINES} WHERE {IS_RECORD})"
DELIVERED_TWEETS = f"(SELECT * FROM {PARSED_TWEET_LINES} WHERE {IS_RECORD})"
DELIVERED_CITIES = f"""(
    SELECT line_no AS city_ord, f[1] AS city, {_parse_double(2)} AS lat, {_parse_double(3)} AS lon,
           f[5] AS country
    FROM {split_lines("city_lines")})"""

CHECKIN_FIELDS = "checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory"


def rank_cities_by_distance(source: str, cities: str = "cities") -> str:
    """Build SQL that ranks cities by distance from each place, skipping invalid coordinates."""
    return f"""(
    SELECT p.lat, p.lon, city_ord, city, country,
           {km("p.lat", "p.lon", "c.lat", "c.lon")} AS city_km,
           row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY city_km, city_ord) AS city_rank
    FROM (SELECT DISTINCT lat, lon FROM {source} WHERE {HAS_VALID_COORDS}) p,
         (SELECT * FROM {cities} WHERE {HAS_VALID_COORDS}) c)"""


def tagged(source: str = "checkins", cities: str = "cities") -> str:
    """Build SQL that left joins each row to its nearest city (null for invalid coordinates)."""
    return f"""(
    SELECT r.*, city_ord, city, country, city_km
    FROM {source} r
    LEFT JOIN (SELECT * FROM {rank_cities_by_distance(source, cities)} WHERE city_rank = 1) USING (lat, lon))"""


CITY_CHECKINS = f"(SELECT * FROM {tagged()} WHERE city_ord IS NOT NULL)"


def session_summaries_sql(source: str = "checkins", order_by: str = "row_ord") -> str:
    """Build SQL for the check-in count and distance of each session in ``source``."""
    return f"""(
    SELECT session_id, n_checkins, coalesce(distance_km, 0) AS distance_km
    FROM (SELECT session_id, count(*) AS n_checkins FROM {source}
          WHERE session_id IS NOT NULL GROUP BY session_id)
    LEFT JOIN (SELECT session_id, sum(leg_km) AS distance_km
               FROM (SELECT session_id, {LEG_KM} AS leg_km FROM {source} WHERE {HAS_VALID_COORDS}
                     WINDOW w AS (PARTITION BY session_id ORDER BY {order_by}))
               GROUP BY session_id) USING (session_id))"""


def ranked_sessions_sql(source: str = "checkins") -> str:
    """Build SQL that ranks the long sessions in ``source`` by check-in count."""
    return f"""(
    SELECT session_id, row_number() OVER (ORDER BY n_checkins DESC, session_id) AS session_rank,
           n_checkins, distance_km
    FROM {session_summaries_sql(source)} WHERE n_checkins >= 4 AND distance_km >= 50)"""


def top_session_rows_sql(source: str = "checkins") -> str:
    """Build SQL for the rows of the top 100 sessions, numbered within each session as ``seq``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY row_ord) AS seq
    FROM {source} JOIN {ranked_sessions_sql(source)} USING (session_id) WHERE session_rank <= 100)"""


def tokenized_tweets_sql(source: str = "tweets") -> str:
    """Build SQL that explodes tweets into one row per token, with the token's polarity."""
    return f"""(
    SELECT t.*, coalesce(l.polarity, 0) AS polarity
    FROM (SELECT *, lower(regexp_replace(piece, '[^a-zA-Z]', '', 'g')) AS token
          FROM (SELECT *, unnest(string_split(text, ' ')) AS piece,
                       generate_subscripts(string_split(text, ' '), 1)::INTEGER AS token_no
                FROM {source})) t
    LEFT JOIN {LEXICON} l ON l.word = t.token
    WHERE token <> '')"""


def scored_tweets_sql(source: str = "tweets") -> str:
    """Build SQL that adds ``score`` and ``polarity`` to the tweets in ``source``."""
    return f"""(
    SELECT r.*, coalesce(total, 0)::BIGINT AS score, sign(coalesce(total, 0))::INTEGER AS polarity
    FROM {source} r
    LEFT JOIN (SELECT row_ord, sum(polarity) AS total FROM {tokenized_tweets_sql(source)} GROUP BY row_ord)
    USING (row_ord))"""


def weekday_totals_sql(source: str = "tweets") -> str:
    """Build SQL for tweet counts and sentiment totals per US city and local weekday."""
    return f"""(
    SELECT city, {TWEET_WEEKDAY} AS weekday,
           count(*) AS n_tweets, sum(polarity)::BIGINT AS sentiment
    FROM {scored_tweets_sql(source)}
    WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL AND weekday IS NOT NULL GROUP BY ALL)"""


def sentiment_report(source: str = "tweets") -> str:
    """Build SQL for the numbered lines of the sentiment report."""
    return f"""(
    SELECT city, weekday, sentiment, row_number() OVER (ORDER BY city || ' ' || weekday) AS line_no,
           city || ' ' || weekday || chr(9) || sentiment AS line
    FROM {weekday_totals_sql(source)})"""


def histogram(source: str = "checkins") -> str:
    """Build SQL that counts sessions by size and formats each count as a report line."""
    return f"""(
    SELECT n_checkins, count(*) AS n_sessions, n_checkins || ', ' || count(*) AS line
    FROM (SELECT count(*) AS n_checkins FROM {source}
          WHERE session_id IS NOT NULL GROUP BY session_id)
    GROUP BY n_checkins)"""
