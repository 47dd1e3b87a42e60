"""Streaming jobs on the tweet feed. Their results do not depend on arrival order."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from trailmood.jobs.stores import SentimentStore
from trailmood.operators.checkins import located
from trailmood.operators.lexicon import Lexicon
from trailmood.operators.sentiment import city_weekday_sentiment, sliding_sentiment
from trailmood.operators.surroundings import (
    EVENT_KEYS,
    ZONE_KEYS,
    count_nearby,
    select_tweet_events,
    with_zone,
    explode_nearby_zones,
)
from trailmood.operators.tweets import filter_city_tweets
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.settings import STATE_LIST_ROWS
from trailmood.sinks.tables import AppendTable, KeyedTable
from trailmood.streaming.base import StreamJob
from trailmood.streaming.state import ChangelogStateJob


class _SentimentTotals(StreamJob):
    """Aggregates English tweets from US cities and upserts the changed rows after each batch.

    Each batch is aggregated independently and added to the totals table. That table is the only
    state, so the job can resume with a lexicon of a different size.
    """

    feeds = ("tweets",)
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.table = KeyedTable(spark, f"{folder}/totals", self.schema, self.key)

    @abstractmethod
    def totals(self, tweets: DataFrame) -> DataFrame:
        """Return additive aggregates of the given tweets, with the columns of ``schema``."""

    def prepare(self, tweets: DataFrame) -> DataFrame:
        return filter_city_tweets(tweets)

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        self.table.add(materialize(self.totals(batch), "totals"), batch_label)

    def result(self) -> DataFrame:
        return self.table.read()


class WeekdaySentiment(_SentimentTotals):
    """Maintains the running net sentiment per US city and local weekday."""

    schema = SentimentStore.SCHEMA
    key = SentimentStore.KEY

    def totals(self, tweets: DataFrame) -> DataFrame:
        return city_weekday_sentiment(tweets, self.lexicon)


class SlidingSentiment(_SentimentTotals):
    """Counts positive and negative tweets per US city in 24-hour windows sliding every 6 hours."""

    schema = (
        "city string, window_start timestamp_ntz, "
        "n_tweets bigint, n_positive bigint, n_negative bigint"
    )
    key = ("city", "window_start")

    def totals(self, tweets: DataFrame) -> DataFrame:
        return sliding_sentiment(tweets, self.lexicon)


class NearbyCheckinCounts(ChangelogStateJob):
    """Counts the check-ins near each tweet in space and time, whichever feed arrives first.

    State is keyed by spatiotemporal zone and holds a list of entries: check-ins with their counts,
    and tweets with their check-in count deltas. Entries are additive, so a batch reads the state of
    nearby zones and writes only its own entries, as a new part of each list. Once a list has
    ``N_PARTS`` parts, the next write compacts it into one. A zone that exceeds ``STATE_LIST_ROWS``
    spills to an overflow table, which is read only by batches that touch such a zone.
    """

    N_PARTS = 4
    ENTRY = (
        "is_tweet boolean, row_ord bigint, lat double, lon double, utc_time timestamp_ntz, "
        "n_checkins bigint"
    )
    ENTRY_KEY = ("is_tweet", "row_ord", *EVENT_KEYS)

    feeds = ("tweets", "checkins")
    key_schema = ", ".join(f"{name} bigint" for name in ZONE_KEYS)
    state_schema = f"is_crowded boolean, part int, entries array<struct<{ENTRY}>>"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = "row_ord bigint, n_checkins bigint"
        overflow_schema = f"{self.key_schema}, {self.ENTRY}"
        self.counts = KeyedTable(
            spark, f"{folder}/counts", counts_schema, ["row_ord"], lookup_by=()
        )
        self.crowds = AppendTable(spark, f"{folder}/crowds", overflow_schema, ZONE_KEYS)

    def rows(self, tweets: DataFrame, checkins: DataFrame) -> DataFrame:
        """Union both feeds into one event stream. Only tweets have a unique ``row_ord``."""
        tweet_events = select_tweet_events(tweets).withColumn("is_tweet", lit(True))
        checkin_events = located(checkins, "utc_time").select(
            lit(0).alias("row_ord"), *EVENT_KEYS
        )
        return tweet_events.unionByName(
            checkin_events.withColumn("is_tweet", lit(False))
        )

    def keys_of(self, events: DataFrame) -> DataFrame:
        return explode_nearby_zones(events)

    def remembered(self) -> Column:
        """Merge the latest part 0 and all later parts into one state, with the last part number."""
        log_record = struct("batch_no", "state")
        part_number = col("state.part")
        latest_by_part = [
            max_by(log_record, when(part_number == part, col("batch_no")))
            for part in range(self.N_PARTS)
        ]
        active_parts = F.filter(
            array(*latest_by_part),
            lambda part: part.batch_no >= latest_by_part[0].batch_no,
        )
        state = struct(
            latest_by_part[0].state.is_crowded.alias("is_crowded"),
            (size(active_parts) - 1).alias("part"),
            flatten(active_parts.state.entries).alias("entries"),
        )
        return when(latest_by_part[0].isNotNull(), state)

    def update(self, events: DataFrame, states: DataFrame, batch_label: str) -> None:
        # Zones changed by the previous batch are included, but only those near new events change.
        self.fold(
            events,
            states.filter("state IS NOT NULL").select(*ZONE_KEYS, "state.*"),
            batch_label,
        )

    def fold(self, events: DataFrame, prev_states: DataFrame, batch_label: str) -> None:
        # The overflow table is both read and written here, so commit it last and skip later retries.
        if self.crowds.has(batch_label):
            return
        new_entries = events.select(
            *self.ENTRY_KEY, (~col("is_tweet")).cast("bigint").alias("n_checkins")
        )
        tweet_counts = materialize(
            self._counted(new_entries, self._entries(prev_states)), "counted-tweets"
        )
        self.counts.upsert(tweet_counts, batch_label)

        count_deltas = tweet_counts.select(
            *self.ENTRY_KEY, col("n_gained").alias("n_checkins")
        )
        entries = with_zone(
            new_entries.filter("NOT is_tweet").union(count_deltas.dropna())
        )
        changed_zones = materialize(self._changed_zones(entries, prev_states), "zones")
        zones_to_compact = changed_zones.filter("part = 0 AND n_listed > 0").select(
            *ZONE_KEYS
        )
        if not zones_to_compact.isEmpty():
            prev_entries = join_lookup(prev_states, zones_to_compact, ZONE_KEYS).select(
                *ZONE_KEYS, inline("entries")
            )
            merged_entries = prev_entries.unionByName(
                join_lookup(entries, zones_to_compact, ZONE_KEYS)
            )
            merged_entries = merged_entries.groupBy(*ZONE_KEYS, *self.ENTRY_KEY)
            entries = join_lookup(
                entries, zones_to_compact, ZONE_KEYS, "left_anti"
            ).unionByName(merged_entries.agg(F.sum("n_checkins").alias("n_checkins")))

        overflow_zones = changed_zones.filter("is_crowded").select(*ZONE_KEYS)
        entries_by_zone = (
            join_lookup(entries, overflow_zones, ZONE_KEYS, "left_anti")
            .repartition(*ZONE_KEYS)
            .groupBy(*ZONE_KEYS)
        )
        entries_by_zone = entries_by_zone.agg(
            collect_list(struct(*self.ENTRY_KEY, "n_checkins")).alias("entries")
        )
        self.remember(
            changed_zones.join(entries_by_zone, ZONE_KEYS, "left"), batch_label
        )
        if not overflow_zones.isEmpty():
            self.crowds.append(
                join_lookup(entries, overflow_zones, ZONE_KEYS), batch_label
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _entries(self, zone_states: DataFrame) -> DataFrame:
        """Return the entries of the given zones from both the state and the overflow table."""
        entries = zone_states.select(inline("entries"))
        overflow_zones = zone_states.filter("is_crowded").select(*ZONE_KEYS)
        if overflow_zones.isEmpty():
            return entries
        return entries.unionByName(self.crowds.lookup(overflow_zones).drop(*ZONE_KEYS))

    def _counted(self, new_entries: DataFrame, prev_entries: DataFrame) -> DataFrame:
        """Return new or updated tweets with their total ``n_checkins`` and delta ``n_gained``."""
        is_tweet = col("is_tweet")
        all_entries = new_entries.withColumn("is_new", lit(True)).union(
            prev_entries.withColumn("is_new", lit(False))
        )
        # Count each pair once: new tweets with all check-ins, existing tweets with new check-ins.
        new_tweet_counts = count_nearby(
            new_entries.filter(is_tweet), all_entries.filter(~is_tweet)
        )
        prev_tweet_deltas = count_nearby(
            prev_entries.filter(is_tweet), new_entries.filter(~is_tweet)
        )
        tweets = all_entries.filter(is_tweet).join(
            new_tweet_counts.toDF("row_ord", "n_all"), "row_ord", "left"
        )
        tweets = tweets.join(
            prev_tweet_deltas.toDF("row_ord", "n_new"), "row_ord", "left"
        )
        prev_count = F.sum("n_checkins")
        is_new = F.max("is_new")
        n_all, n_new = (zeroifnull(F.max(name)) for name in ("n_all", "n_new"))
        updated_count = when(is_new, n_all).otherwise(prev_count + n_new)
        tweets = tweets.groupBy(*self.ENTRY_KEY).agg(
            updated_count.alias("n_checkins"),
            (updated_count - prev_count).alias("n_gained"),
            is_new.alias("is_new"),
        )
        return tweets.filter("is_new OR n_gained > 0")

    def _changed_zones(
        self, new_entries: DataFrame, prev_states: DataFrame
    ) -> DataFrame:
        """Return each zone with new entries, its updated ``is_crowded`` flag and next ``part``."""
        n_listed = array_size("entries").alias("n_listed")
        prev_zones = prev_states.select(*ZONE_KEYS, "is_crowded", "part", n_listed)
        zones = (
            new_entries.groupBy(*ZONE_KEYS).count().join(prev_zones, ZONE_KEYS, "left")
        )
        zones = zones.fillna({"is_crowded": False, "part": -1, "n_listed": 0})
        exceeds_limit = col("n_listed") + col("count") > STATE_LIST_ROWS.of(self.spark)
        is_crowded = col("is_crowded") | exceeds_limit
        next_part = when(is_crowded, 0).otherwise((col("part") + 1) % self.N_PARTS)
        return zones.withColumns({"is_crowded": is_crowded, "part": next_part}).drop(
            "count"
        )
