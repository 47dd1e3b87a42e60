"""DuckDB reference SQL for the stored tables after a delivery is applied."""

from trailmood.plans.shared_sql import (
    CHECKIN_FIELDS,
    DELIVERED_CHECKINS,
    DELIVERED_CITIES,
    DELIVERED_TWEETS,
    LOCAL_TIME,
    session_summaries_sql,
    tagged,
    weekday_totals_sql,
)

_ARCHIVE_UNION_DELIVERY = f"""(
    SELECT false AS delivered, row_ord, {CHECKIN_FIELDS} FROM checkins
    UNION ALL SELECT true, row_ord, {CHECKIN_FIELDS} FROM {DELIVERED_CHECKINS})"""

CHECKIN_ENRICHED_TABLE = f"""
SELECT row_ord, checkin_id, {LOCAL_TIME} AS local_time, local_time::DATE AS local_date,
       city_ord, city, country, city_km
FROM {tagged()}"""

CHECKIN_UPSERT = f"""
SELECT {CHECKIN_FIELDS},
       CASE WHEN NOT delivered THEN 'kept'
            WHEN bool_and(delivered) OVER (PARTITION BY checkin_id) THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM {_ARCHIVE_UNION_DELIVERY}
QUALIFY row_number() OVER (PARTITION BY checkin_id ORDER BY delivered DESC, row_ord DESC) = 1"""

SESSION_SUMMARY_INCREMENT = f"""
WITH everything AS {_ARCHIVE_UNION_DELIVERY}
SELECT session_id, n_checkins, n_new, distance_km
FROM {session_summaries_sql("everything", "delivered, row_ord")}
JOIN (SELECT session_id, count(*) FILTER (delivered) AS n_new FROM everything GROUP BY session_id)
USING (session_id)"""

SENTIMENT_TOTALS_INCREMENT = f"""
SELECT city, weekday, sum(n_tweets)::BIGINT AS n_tweets, sum(sentiment)::BIGINT AS sentiment,
       sum(added)::BIGINT AS added
FROM (SELECT *, 0 AS added FROM {weekday_totals_sql()}
      UNION ALL SELECT *, sentiment FROM {weekday_totals_sql(DELIVERED_TWEETS)})
GROUP BY city, weekday"""

GAZETTEER_UPDATE_REASSIGNMENT = f"""
SELECT row_ord, o.city AS old_city, o.country AS old_country,
       n.city AS new_city, n.country AS new_country
FROM {tagged()} o JOIN {tagged("checkins", DELIVERED_CITIES)} n USING (row_ord)
WHERE o.city IS DISTINCT FROM n.city OR o.country IS DISTINCT FROM n.country"""
