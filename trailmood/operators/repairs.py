"""Repair check-ins using values from other check-ins so that fewer are excluded from reports.

A value is missing if it is null or empty. Missing values are imputed only from original feed
values, never from other imputed values, and are left unchanged if no source is available.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from trailmood.functions.clock import midnight
from trailmood.functions.columns import all_not_null
from trailmood.operators.checkins import with_nearest_city
from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.meetings import PLACE_KEYS
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.ranking import get_first_per_group
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_OTHER_AXIS = {"lat": "lon", "lon": "lat"}
_IMPUTED_COLUMNS = ("user_id", "category", "tz_offset_min")
_CITY_TIME_KEYS = ["city_ord", "utc_time"]


def repair_checkins(
    checkins: DataFrame, gazetteer: Gazetteer, max_km: float = 50.0
) -> DataFrame:
    """Return all check-ins with repairs applied, plus ``n_repairs`` and a per-field ``changes`` log.

    Each position is matched to the nearest city within ``max_km``, if any. Latitude and longitude
    are swapped if only the swapped position matches a city, which counts as one repair. A missing
    user is then imputed from the session if it has exactly one distinct user. For rows matched to a
    city, a missing category is filled with the most frequent one at that position, and a missing
    time zone offset with the offset observed closest in time in that city.
    """
    geocoded = materialize(_placed(checkins, gazetteer, max_km), "placed-checkins")
    city_checkins = geocoded.filter(all_not_null("city_ord"))
    enriched = geocoded
    for lookup, join_keys in (
        (_infer_session_users(geocoded), ["session_id"]),
        (_infer_place_categories(city_checkins), PLACE_KEYS),
        (_infer_tz_offsets(city_checkins), _CITY_TIME_KEYS),
    ):
        enriched = join_lookup(
            enriched, materialize(lookup, "fills"), join_keys, "left"
        )

    imputed = {
        name: when(_null_if_missing(name).isNull(), col(f"fill_{name}"))
        for name in _IMPUTED_COLUMNS
    }
    n_imputed = sum(value.isNotNull().cast("int") for value in imputed.values())
    changes = [
        _change_log_entry(name, col(name), value) for name, value in imputed.items()
    ]
    changes += [
        _change_log_entry(axis, col(other_axis), when(col("is_swapped"), col(axis)))
        for axis, other_axis in _OTHER_AXIS.items()
    ]
    return enriched.select(
        *[
            coalesce(imputed[c], c).alias(c) if c in imputed else c
            for c in checkins.columns
        ],
        (n_imputed + col("is_swapped").cast("int")).alias("n_repairs"),
        array_compact(array(*changes)).alias("changes"),
    )


def _placed(checkins: DataFrame, gazetteer: Gazetteer, max_km: float) -> DataFrame:
    """Correct swapped coordinates and add ``city_ord`` and ``is_swapped``."""

    def with_city(df: DataFrame, output_col: str) -> DataFrame:
        city = when(col("city_km") <= max_km, col("city_ord")).alias(output_col)
        return with_nearest_city(df, gazetteer).select(*df.columns, city)

    # Retry the lookup with swapped coordinates only for positions that matched no city.
    swapped_coords = {
        axis: when(isnull("as_sent"), col(other_axis))
        for axis, other_axis in _OTHER_AXIS.items()
    }
    df = with_city(checkins, "as_sent").withColumns(
        {"sent": struct(*PLACE_KEYS), **swapped_coords}
    )
    is_swapped = col("as_swapped").isNotNull()
    corrected_coords = {
        c: when(is_swapped, col(c)).otherwise(col("sent")[c]) for c in PLACE_KEYS
    }
    return (
        with_city(df, "as_swapped")
        .withColumns(corrected_coords)
        .select(
            *checkins.columns,
            coalesce("as_sent", "as_swapped").alias("city_ord"),
            is_swapped.alias("is_swapped"),
        )
    )


def _infer_session_users(checkins: DataFrame) -> DataFrame:
    """Return the user for each session that has missing user ids and exactly one known user."""
    user_id = _null_if_missing("user_id")
    sessions = checkins.filter(_null_if_missing("session_id").isNotNull()).groupBy(
        "session_id"
    )
    can_impute = (F.min(user_id) == F.max(user_id)) & (count(user_id) < count("*"))
    return sessions.agg(when(can_impute, F.min(user_id)).alias("fill_user_id")).dropna()


def _infer_place_categories(checkins: DataFrame) -> DataFrame:
    """Return the most frequent category per place with missing categories, breaking ties by name."""
    counts = checkins.groupBy(
        *PLACE_KEYS, _null_if_missing("category").alias("fill_category")
    ).count()
    is_missing = isnull("fill_category")
    candidates = counts.filter(~is_missing).join(
        counts.filter(is_missing), PLACE_KEYS, "left_semi"
    )
    return get_first_per_group(
        candidates, PLACE_KEYS, [desc("count"), "fill_category"]
    ).drop("count")


def _infer_tz_offsets(checkins: DataFrame) -> DataFrame:
    """Return the offset observed closest in time for each city and timestamp that is missing one.

    Candidates come from a forward fill and a backward fill within each city. Ties go to the lowest
    ``row_ord``.
    """
    source = when(all_not_null("tz_offset_min"), struct("row_ord", "tz_offset_min"))
    city_times = checkins.filter(all_not_null("utc_time")).groupBy(*_CITY_TIME_KEYS)
    city_times = city_times.agg(
        F.min(source).alias("source"), F.max(source.isNull()).alias("has_gap")
    )
    city_times = materialize(city_times, "city-moments")
    seconds = (col("utc_time") - midnight(date.min)).cast("decimal(20, 6)")

    def forward_fill(sort_key: Column) -> DataFrame:
        ordered = Sequences.of(
            city_times.withColumn("clock", sort_key), ["city_ord"], ["clock"]
        )
        observation = when(all_not_null("source"), struct("clock", "source"))
        filled = ordered.with_running_max(last=observation).rows.filter(
            "has_gap AND last IS NOT NULL"
        )
        time_diff = (col("clock") - col("last.clock")).alias("apart")
        return filled.select(*_CITY_TIME_KEYS, time_diff, "last.source.*")

    candidates = forward_fill(seconds).union(forward_fill(-seconds))
    nearest = get_first_per_group(candidates, _CITY_TIME_KEYS, ["apart", "row_ord"])
    return nearest.select(
        *_CITY_TIME_KEYS, col("tz_offset_min").alias("fill_tz_offset_min")
    )


def _null_if_missing(column: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return when(col(column).cast("string") != "", col(column))


def _change_log_entry(field: str, old_value: Column, new_value: Column) -> Column:
    """Build a change log entry, or null if ``new_value`` is null."""
    values = old_value.cast("string").alias("old_value"), new_value.cast(
        "string"
    ).alias("new_value")
    return when(new_value.isNotNull(), struct(lit(field).alias("field"), *values))
