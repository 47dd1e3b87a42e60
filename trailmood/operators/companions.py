"""Finds companions (users who meet at multiple places) and their connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    greatest,
    least,
    size,
    struct,
    when,
)

from trailmood.functions.clock import seconds_interval
from trailmood.operators.meetings import (
    MEETING_WINDOW_SECONDS,
    PLACE_KEYS,
    SLOT_KEYS,
    with_other_prefix,
    find_stays,
    explode_slot_shifts,
    is_meeting,
)
from trailmood.primitives.graphs import connected_components
from trailmood.primitives.joins import join_in_blocks, join_lookup
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import materialize
from trailmood.settings import CROWD_USERS

_USER_PAIR_KEYS = ["user_a", "user_b"]


def find_companion_pairs(
    checkins: DataFrame,
    min_places: int = 3,
    window_seconds: int = MEETING_WINDOW_SECONDS,
) -> DataFrame:
    """Return user pairs that met at ``min_places`` or more places, with their first meeting time.

    Avoids a full self-join within crowds (slots above the ``CROWD_USERS`` threshold). If a pair's
    least crowded meeting is in a crowd, both users must also appear in larger crowds at
    ``min_places - 1`` other places. Only such users are paired within a crowd, and the candidate
    pairs are then looked up in all crowds. The result is exact.
    """
    # Source timestamps have one-second resolution, so each set has at most ``window_seconds`` items.
    stays = find_stays(checkins, window_seconds, times=collect_set("utc_time"))
    stays = materialize(stays, "stays")
    # A meeting is assigned to the slot of its later stay, so replicate each stay to the next slot.
    slot_stays = explode_slot_shifts(stays, [0, 1])
    is_crowd = col("count") > CROWD_USERS.of(stays.sparkSession)
    crowds = slot_stays.groupBy(*SLOT_KEYS).count().filter(is_crowd)
    crowds = materialize(
        crowds.select(*SLOT_KEYS, struct("count", *SLOT_KEYS).alias("crowd")), "crowds"
    )
    if crowds.isEmpty():
        meetings = _find_meetings(slot_stays, window_seconds)
    else:
        meetings = _find_candidate_meetings(
            slot_stays, crowds, min_places, window_seconds
        )
    pairs = meetings.groupBy(*_USER_PAIR_KEYS).agg(
        count_distinct(*PLACE_KEYS).alias("n_places"),
        F.min("met_at").alias("first_met"),
    )
    return pairs.filter(col("n_places") >= min_places)


def find_companion_groups(pairs: DataFrame) -> DataFrame:
    """Return the connected components of ``find_companion_pairs``, labelled by lowest user ID."""
    edges = pairs.select(col("user_a").alias("a"), col("user_b").alias("b"))
    return connected_components(edges).toDF("user_id", "group_id", "group_size")


def _find_meetings(slot_stays: DataFrame, window_seconds: int) -> DataFrame:
    other_stays = with_other_prefix(
        slot_stays.filter("shift = 0").drop("shift"), window_seconds
    )
    is_canonical_pair = (col("shift") == 1) | (col("user_id") < col("other_user_id"))
    return _select_meetings(
        join_in_blocks(slot_stays, other_stays, SLOT_KEYS).filter(is_canonical_pair),
        window_seconds,
    )


def _filter_smaller_crowds(crowded_stays: DataFrame, n_larger: int) -> DataFrame:
    """Keep rows whose user appears in a larger ``crowd`` at ``n_larger`` or more other places."""
    peaks = crowded_stays.groupBy("user_id", *PLACE_KEYS).agg(
        F.max("crowd").alias("peak")
    )
    peaks = top_per_group(peaks, ["user_id"], [desc("peak")], n_larger + 1, "nth")
    peaks = peaks.groupBy("user_id").agg(collect_list("peak").alias("peaks"))
    peaks = materialize(peaks, "peaks")

    def is_larger_elsewhere(peak: Column) -> Column:
        return (peak > col("crowd")) & (
            (peak.lat != col("lat")) | (peak.lon != col("lon"))
        )

    with_peaks = join_lookup(crowded_stays, peaks, ["user_id"])
    return with_peaks.filter(size(F.filter("peaks", is_larger_elsewhere)) >= n_larger)


def _find_candidate_meetings(
    slot_stays: DataFrame, crowds: DataFrame, min_places: int, window_seconds: int
) -> DataFrame:
    """Return all meetings of pairs that could reach ``min_places``. May contain duplicates."""
    crowded_stays = materialize(
        join_lookup(slot_stays, crowds, SLOT_KEYS), "crowded-stays"
    )
    candidate_stays = _filter_smaller_crowds(crowded_stays, min_places - 1).select(
        *slot_stays.columns
    )
    candidate_stays = candidate_stays.unionByName(
        join_lookup(slot_stays, crowds, SLOT_KEYS, "left_anti")
    )
    meetings = materialize(
        _find_meetings(materialize(candidate_stays, "searched"), window_seconds),
        "meetings",
    )

    # For each pair, probe from the user with fewer crowded stays.
    stay_counts = materialize(crowded_stays.groupBy("user_id").count(), "crowd-load")
    pairs = meetings.select(*_USER_PAIR_KEYS).distinct()
    for user_key in _USER_PAIR_KEYS:
        pairs = join_lookup(
            pairs, stay_counts.toDF(user_key, f"{user_key}_load"), [user_key]
        )
    a_is_probe_side = col("user_a_load") <= col("user_b_load")
    pairs = pairs.select(
        when(a_is_probe_side, col("user_a")).otherwise(col("user_b")).alias("user_id"),
        when(a_is_probe_side, col("user_b"))
        .otherwise(col("user_a"))
        .alias("other_user_id"),
    )
    crowded_stays = crowded_stays.drop("crowd", "shift")
    probes = join_in_blocks(materialize(pairs, "pairs"), crowded_stays, ["user_id"])
    stay_pairs = probes.join(
        with_other_prefix(crowded_stays, window_seconds), [*SLOT_KEYS, "other_user_id"]
    )
    return meetings.unionByName(_select_meetings(stay_pairs, window_seconds))


def _select_meetings(stay_pairs: DataFrame, window_seconds: int) -> DataFrame:
    """Return the sorted user pair, place and earliest matching check-in time of each meeting."""
    window_start = greatest("start_time", "other_start_time") - seconds_interval(
        window_seconds
    )
    matching_times = F.filter(
        concat("times", "other_times"), lambda time: time >= window_start
    )
    return stay_pairs.filter(is_meeting()).select(
        least("user_id", "other_user_id").alias("user_a"),
        greatest("user_id", "other_user_id").alias("user_b"),
        *PLACE_KEYS,
        array_min(matching_times).alias("met_at"),
    )
