"""Shortest paths in the graph of user meetings, computed without enumerating all edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from trailmood.functions.clock import seconds_interval, time_bucket
from trailmood.operators.meetings import (
    MEETING_WINDOW_SECONDS,
    PLACE_KEYS,
    SLOT_KEYS,
    with_other_prefix,
    find_stays,
    explode_slot_shifts,
    is_meeting,
)
from trailmood.operators.users import merge_spans
from trailmood.primitives.joins import (
    join_in_blocks,
    join_lookup,
    with_group_aggregates,
)
from trailmood.primitives.ranking import get_first_per_group
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import discard, materialize
from trailmood.settings import CROWD_USERS

_N_TOP_CANDIDATES = 8


def compute_encounter_hops(
    checkins: DataFrame, window_seconds: int = MEETING_WINDOW_SECONDS
) -> DataFrame:
    """Return the minimum hop count from the highest-degree user to each reachable user.

    ``via_user`` is the predecessor with the lowest ID. The breadth-first search expands through
    slots rather than user pairs, so the cost of a crowd is linear in its size.
    """
    stays = _find_overlapping_spans(
        find_stays(checkins, window_seconds), window_seconds
    )
    source_user = _find_max_degree_user(stays, window_seconds)
    initial_frontier = stays.sparkSession.range(
        int(source_user is not None), numPartitions=1
    ).select(
        lit(source_user).cast("string").alias("user_id"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via_user"),
    )
    levels = [materialize(initial_frontier, "hop")]
    while not levels[-1].isEmpty():
        unreached = materialize(
            _filter_by_users(stays, levels[-1], "left_anti"), "unreached"
        )
        neighbours = _expand_frontier(
            unreached, _filter_by_users(stays, levels[-1]), window_seconds
        )
        level = neighbours.select("user_id", lit(len(levels)).alias("hops"), "via_user")
        levels.append(materialize(level, "hop"))
        discard(stays)
        stays = unreached
    return reduce(DataFrame.union, levels)


def _find_overlapping_spans(spans: DataFrame, window_seconds: int) -> DataFrame:
    """Return the spans that overlap others at the same place, with the overlap count ``n_met``.

    Each span is extended by the window. A sweep line then counts the spans that open before it
    closes, minus those that close before it opens. Spans at the same place that agree on both
    counts share a ``company`` key, which identifies their set of overlapping spans.
    """
    is_close_event = col("closes")
    closing_time = col("end_time") + seconds_interval(window_seconds)
    events = (
        materialize(spans, "spans")
        .withColumn("closes", explode(lit([False, True])))
        .withColumn(
            "at", when(is_close_event, closing_time).otherwise(col("start_time"))
        )
    )
    running_counts = Sequences.of(
        events, PLACE_KEYS, ["at", "closes", "user_id"]
    ).with_running_sum(
        n_opened=(~is_close_event).cast("int"), n_closed=is_close_event.cast("int")
    )
    n_overlaps = F.sum(
        when(is_close_event, col("n_opened") - 1).otherwise(-col("n_closed"))
    )
    overlap_key = struct(
        *PLACE_KEYS, n_overlaps.alias("n_met"), F.min("n_closed").alias("n_gone")
    )
    overlap_counts = running_counts.rows.groupBy(*spans.columns).agg(
        n_overlaps.alias("n_met"), overlap_key.alias("company")
    )
    return materialize(overlap_counts.filter(col("n_met") > 0), "spans-in-company")


def _find_max_degree_user(stays: DataFrame, window_seconds: int) -> str | None:
    """Return the user with the highest degree, pruning candidates by their upper bound."""

    def get_top_user(degrees: DataFrame) -> Row:
        return degrees.orderBy(desc("count"), "user_id").first()

    def count_partners(users: DataFrame) -> DataFrame:
        return (
            _find_partners(_filter_by_users(stays, users), stays, window_seconds)
            .groupBy("user_id")
            .count()
        )

    if stays.isEmpty():
        return None
    upper_bounds = materialize(
        stays.groupBy("user_id").agg(F.sum("n_met").alias("bound")), "bounds"
    )
    top_candidates = upper_bounds.orderBy(desc("bound"), "user_id").limit(
        _N_TOP_CANDIDATES
    )
    top_user = get_top_user(count_partners(top_candidates))
    tie_break_margin = (col("user_id") > top_user.user_id).cast("int")
    candidates = upper_bounds.filter(
        col("bound") >= top_user["count"] + tie_break_margin
    )
    if candidates.count() > _N_TOP_CANDIDATES:
        top_user = get_top_user(_count_exact_degrees(stays, candidates, window_seconds))
    return top_user.user_id


def _count_exact_degrees(
    stays: DataFrame, users: DataFrame, window_seconds: int
) -> DataFrame:
    """Return each user's exact partner ``count`` without enumerating all pairs in a crowd.

    A user's stays at most two windows apart are merged into a visit with exactly the same partners.
    Users whose crowded visits have identical ``company`` keys have the same degree within crowds,
    so it is computed for one representative. Partners from the representative's busiest visit are
    counted without being enumerated.
    """
    spans = stays.withColumn("n_checkins", lit(1))
    visits = merge_spans(spans, 2 * window_seconds, ["user_id", *PLACE_KEYS]).drop(
        "n_checkins"
    )
    visits = _find_overlapping_spans(visits, window_seconds)
    user_visits = materialize(_filter_by_users(visits, users), "own-visits")
    is_crowded = col("n_met") > CROWD_USERS.of(stays.sparkSession)
    crowded_visits = user_visits.filter(is_crowded)

    signature = array(*[bit_xor(xxhash64(lit(seed), "company")) for seed in range(2)])
    signatures = materialize(
        crowded_visits.groupBy("user_id").agg(signature.alias("habit")), "habits"
    )
    members = with_group_aggregates(signatures, ["habit"], stand_in=F.min("user_id"))
    representative_visits = materialize(
        _filter_by_users(crowded_visits, members.filter("user_id = stand_in")),
        "typical-visits",
    )
    order = [desc("n_met"), "start_time", *PLACE_KEYS]
    busiest_visits = materialize(
        get_first_per_group(representative_visits, ["user_id"], order), "busiest"
    )

    def find_uncounted_partners(
        new_visits: DataFrame, counted_visits: DataFrame
    ) -> DataFrame:
        """Return one row per partner a user meets in ``new_visits`` but not ``counted_visits``."""
        pairs = materialize(
            _find_partners(new_visits, stays, window_seconds), "partners"
        )
        probes = join_in_blocks(pairs, counted_visits, ["user_id"])
        visit_pairs = probes.join(
            with_other_prefix(visits, window_seconds), ["other_user_id", *PLACE_KEYS]
        )
        uncounted_pairs = pairs.join(
            visit_pairs.filter(is_meeting()), pairs.columns, "left_anti"
        )
        return uncounted_pairs.select("user_id", lit(1))

    def sum_by_user(counts: DataFrame) -> DataFrame:
        return (
            counts.toDF("user_id", "count")
            .groupBy("user_id")
            .agg(F.sum("count").alias("count"))
        )

    remaining_visits = representative_visits.join(
        busiest_visits, ["user_id", "company"], "left_anti"
    )
    overcount_corrections = _find_repeat_meetings(
        busiest_visits, visits, window_seconds
    ).select("user_id", lit(-1))
    busiest_counts = busiest_visits.select("user_id", "n_met").union(
        overcount_corrections
    )
    crowd_degrees = sum_by_user(
        busiest_counts.union(find_uncounted_partners(remaining_visits, busiest_visits))
    )
    crowd_degrees = materialize(
        crowd_degrees.toDF("stand_in", "count"), "crowd-degrees"
    )
    crowd_degrees = join_lookup(members, crowd_degrees, ["stand_in"]).select(
        "user_id", "count"
    )
    return sum_by_user(
        crowd_degrees.union(
            find_uncounted_partners(user_visits.filter(~is_crowded), crowded_visits)
        )
    )


def _find_repeat_meetings(
    spans: DataFrame, visits: DataFrame, window_seconds: int
) -> DataFrame:
    """Return one row each time a span overlaps two consecutive visits by the same user."""
    next_start = lead("start_time").over(
        Window.partitionBy("user_id", *PLACE_KEYS).orderBy("start_time")
    )
    window = seconds_interval(window_seconds)
    gaps = visits.select(
        *PLACE_KEYS,
        (col("end_time") + window).alias("gone"),
        (next_start - window).alias("back"),
    )
    gaps = gaps.filter("back IS NOT NULL")
    gaps = gaps.withColumn("slot", time_bucket("gone", window_seconds))
    probes = _explode_adjacent_slots(
        spans.filter("end_time > start_time"), window_seconds
    )
    return join_in_blocks(probes, gaps, SLOT_KEYS).filter(
        "start_time <= gone AND back <= end_time"
    )


def _explode_adjacent_slots(spans: DataFrame, window_seconds: int) -> DataFrame:
    first_slot, last_slot = (
        time_bucket(name, window_seconds) for name in ("start_time", "end_time")
    )
    return spans.withColumn("slot", explode(sequence(first_slot - 1, last_slot + 1)))


def _find_partners(
    spans: DataFrame, stays: DataFrame, window_seconds: int
) -> DataFrame:
    """Return distinct ``user_id``, ``other_user_id`` pairs that meet in the given stays or visits."""
    probes = _explode_adjacent_slots(spans, window_seconds)
    joined = join_in_blocks(probes, with_other_prefix(stays, window_seconds), SLOT_KEYS)
    return joined.filter(is_meeting()).select("user_id", "other_user_id").distinct()


def _filter_by_users(
    df: DataFrame, users: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookup(df, users.select("user_id"), ["user_id"], how)


def _expand_frontier(
    stays: DataFrame, frontier: DataFrame, window_seconds: int
) -> DataFrame:
    """Return users adjacent to the frontier; ``via_user`` is the lowest frontier user ID met."""
    window = seconds_interval(window_seconds)
    shift = col("shift")
    start = col("start_time")
    end = col("end_time")
    cutoff = col("reach")
    # A frontier stay covers all of its own slot, and each adjacent slot up to a cutoff time.
    candidates = (
        explode_slot_shifts(frontier)
        .withColumn(
            "reach", when(shift == 1, end + window).when(shift == -1, start - window)
        )
        .groupBy(*SLOT_KEYS, "shift", "reach")
        .agg(F.min("user_id").alias("via_user"))
    )
    # Prune candidates dominated by one with wider coverage and a lower user ID. Each of the rest
    # matches only stays the next one does not cover, so a stay joins at most one from each side.
    widest_first = Window.partitionBy(*SLOT_KEYS, "shift").orderBy(
        when(shift == 1, cutoff).desc(), cutoff
    )
    candidates = (
        candidates.withColumn("best", F.min("via_user").over(widest_first))
        .filter(col("via_user") == col("best"))
        .withColumn("next_reach", lead(cutoff).over(widest_first))
    )

    def is_within(limit: Column) -> Column:
        return limit.isNotNull() & when(shift == 1, start <= limit).otherwise(
            end >= limit
        )

    is_match = (shift == 0) | (is_within(cutoff) & ~is_within(col("next_reach")))
    matches = stays.join(candidates, SLOT_KEYS).filter(is_match)
    return matches.groupBy("user_id").agg(F.min("via_user").alias("via_user"))
