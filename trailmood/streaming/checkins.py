"""Streaming jobs on the check-in feed.

Deduplication, session distances and alerts depend on input order, so their files must arrive in
``row_ord`` order. All jobs accept out-of-order event times.

A job that maintains two tables commits the derived table first. A batch that fails between the
two commits therefore still sees its original input state when it is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
)

from trailmood.functions.clock import hour_start
from trailmood.functions.columns import all_not_null
from trailmood.operators.checkins import deduplicate_keep_first, located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.sessions import (
    MIN_CHECKINS,
    MIN_DISTANCE_KM,
    PATH_COLUMNS,
    extend_summaries,
    find_first_long_session_rows,
    is_long_session,
    summarize_sessions,
)
from trailmood.operators.users import build_activity_spans, merge_spans
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.sinks.tables import AppendTable, KeyedTable
from trailmood.sources.archive import TABLE_SCHEMAS
from trailmood.streaming.base import StreamJob
from trailmood.streaming.state import ChangelogStateJob, StatefulJob


class CheckinDeduplication(StatefulJob):
    """Deduplicates by ``checkin_id``, keeping the first record however late a duplicate arrives.

    The state is a running row count per id. An id is new if its batch count equals that total.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/checkins", TABLE_SCHEMAS["checkins"])

    def rows(self, checkins_df: DataFrame) -> DataFrame:
        return checkins_df

    def states(self, df: DataFrame) -> DataFrame:
        return df.groupBy("checkin_id").count()

    def update(self, df: DataFrame, state_df: DataFrame, label: str) -> None:
        seen_df = state_df.join(self.states(df), ["checkin_id", "count"], "left_anti")
        self.table.append(
            deduplicate_keep_first(df).join(seen_df, "checkin_id", "left_anti"), label
        )

    def result(self) -> DataFrame:
        deduplicated_df = self.table.read()
        return deduplicated_df.select(
            "checkin_id", *deduplicated_df.drop("checkin_id").columns
        )


class HourlyCityActivity(StreamJob):
    """Maintains check-in counts and exact distinct user counts per nearest city and UTC hour."""

    KEY = ("city_ord", "hour_start")

    def __init__(self, spark: SparkSession, folder: str, gazetteer: Gazetteer):
        super().__init__(spark, folder)
        self.gazetteer = gazetteer
        key_ddl = "city_ord bigint, hour_start timestamp_ntz"
        users_ddl = f"{key_ddl}, user_id string"
        counts_ddl = f"{key_ddl}, n_checkins bigint, n_users bigint"
        self.seen = AppendTable(spark, f"{folder}/users", users_ddl, ["hour_start"])
        self.counts = KeyedTable(
            spark, f"{folder}/counts", counts_ddl, self.KEY, ["hour_start"]
        )

    def prepare(self, checkins_df: DataFrame) -> DataFrame:
        hour_col = hour_start("utc_time").alias("hour_start")
        return located(checkins_df, "utc_time").select(
            "user_id", "lat", "lon", hour_col
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        key_cols = [*self.KEY, "user_id"]
        visits_df = materialize(
            self.gazetteer.assign(batch_df).groupBy(*key_cols).count(), "visits"
        )
        seen_df = self.seen.lookup(visits_df.select(*key_cols))
        flagged_df = visits_df.join(
            seen_df.withColumn("is_known", lit(True)), key_cols, "left"
        )
        flagged_df = materialize(flagged_df, "marked-visits")
        is_new_user = all_not_null("user_id") & col("is_known").isNull()
        increments_df = flagged_df.groupBy(*self.KEY).agg(
            F.sum("count").alias("n_checkins"), count_if(is_new_user).alias("n_users")
        )
        self.counts.add(materialize(increments_df, "gains"), label)
        self.seen.append(flagged_df.filter(is_new_user), label)

    def result(self) -> DataFrame:
        return self.counts.read()


class SessionDistances(ChangelogStateJob):
    """Maintains each session's check-in count and distance, including legs that span batches."""

    key_schema = "session_id string"
    state_schema = (
        "n_checkins bigint, distance_km double, last_lat double, last_lon double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "session_id string, n_checkins bigint, distance_km double"
        self.table = KeyedTable(
            spark, f"{folder}/sessions", schema, ["session_id"], lookup_by=()
        )

    def rows(self, checkins_df: DataFrame) -> DataFrame:
        return checkins_df.filter(all_not_null("session_id")).select(*PATH_COLUMNS)

    def fold(self, df: DataFrame, previous_df: DataFrame, label: str) -> None:
        updated_df = extend_summaries(previous_df, summarize_sessions(df))
        updated_df = materialize(updated_df, "extended-sessions")
        self.publish(df, previous_df, updated_df, label)
        self.remember(updated_df, label)

    def publish(
        self, df: DataFrame, previous_df: DataFrame, updated_df: DataFrame, label: str
    ) -> None:
        """Commit the output for a batch, given its previous and updated session summaries."""
        self.table.upsert(updated_df, label)

    def result(self) -> DataFrame:
        return self.table.read().filter(col("n_checkins") >= MIN_CHECKINS)


class LongSessionAlerts(SessionDistances):
    """Appends one alert per session, at the first row that meets the long-session thresholds."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "session_id string, row_ord bigint, n_checkins bigint, distance_km double",
        )

    def publish(
        self, df: DataFrame, previous_df: DataFrame, updated_df: DataFrame, label: str
    ) -> None:
        was_long = (col("n_checkins") - col("n_new") >= MIN_CHECKINS) & (
            col("earlier_km") >= MIN_DISTANCE_KM
        )
        # Only sessions that become long in this batch are evaluated row by row.
        newly_long_df = updated_df.filter(is_long_session() & ~was_long).select(
            "session_id"
        )
        previous_df, df = (
            materialize(
                join_lookup(input_df, newly_long_df, ["session_id"], "left_semi"),
                "crossing",
            )
            for input_df in (previous_df, df)
        )
        self.alerts.append(find_first_long_session_rows(previous_df, df), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class GapSessions(ChangelogStateJob):
    """Sessionizes each user's check-ins by inactivity gap; a late row may merge two sessions.

    A user's state lists their sessions: at most four per day, regardless of check-in volume.
    """

    KEY = ("user_id", "start_time")
    SESSION = "start_time timestamp_ntz, end_time timestamp_ntz, n_checkins bigint"

    key_schema = "user_id string"
    state_schema = f"sessions array<struct<{SESSION}>>"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{self.key_schema}, {self.SESSION}"
        self.table = KeyedTable(
            spark, f"{folder}/sessions", schema, self.KEY, lookup_by=()
        )

    def rows(self, checkins_df: DataFrame) -> DataFrame:
        return checkins_df.filter(all_not_null("user_id", "utc_time")).select(
            "user_id", "utc_time"
        )

    def fold(self, df: DataFrame, previous_df: DataFrame, label: str) -> None:
        existing_df = previous_df.select("user_id", inline("sessions"))
        merged_df = materialize(
            merge_spans(existing_df.unionByName(build_activity_spans(df))), "sessions"
        )
        previous_counts_df = existing_df.select(
            *self.KEY, col("n_checkins").alias("n_before")
        )
        joined_df = merged_df.join(previous_counts_df, list(self.KEY), "full")
        changes_df = joined_df.filter(~equal_null("n_checkins", "n_before"))
        self.table.upsert(changes_df, label, delete_where=col("n_checkins").isNull())
        sessions_col = collect_list(struct("start_time", "end_time", "n_checkins"))
        self.remember(
            merged_df.groupBy("user_id").agg(sessions_col.alias("sessions")), label
        )

    def result(self) -> DataFrame:
        return self.table.read()
