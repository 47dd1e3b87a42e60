"""Forecasts each city's daily check-ins from its recent level and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from trailmood.functions.clock import midnight
from trailmood.operators.gazetteer import Gazetteer
from trailmood.scratch import materialize


def forecast_city_checkins(
    checkins: DataFrame,
    gazetteer: Gazetteer,
    cutoff: date,
    horizon_days: int = 14,
    history_days: int = 42,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` check-ins per city and UTC date, starting at ``cutoff``.

    The forecast uses only check-ins before the cutoff. A city's level is the median of its recent
    deseasonalized daily counts, so it is robust to one-day spikes. Seasonality is pooled over cities.
    """
    checkins_in_range = checkins.filter(
        col("utc_time") < midnight(cutoff + timedelta(horizon_days))
    )
    # Offset from the cutoff. Days before the history window share a bucket that only retains the city.
    day = greatest(date_diff("utc_time", lit(cutoff)), lit(-history_days - 1))
    daily_counts = (
        gazetteer.assign(checkins_in_range)
        .groupBy("city_ord", day.alias("day"))
        .count()
    )
    daily_counts = materialize(daily_counts, "daily-checkins")
    totals = dict(
        daily_counts.filter(col("day") < 0).groupBy("day").agg(F.sum("count")).collect()
    )
    history = range(max(min(totals, default=-1), -history_days), 0)
    seasonality = lit(
        _compute_weekly_seasonality({day: totals.get(day, 0) for day in history})
    )

    def get_count(day: Column) -> Column:
        return coalesce(try_element_at("counts", day), lit(0))

    def get_seasonal_factor(day: Column) -> Column:
        return get(seasonality, pmod(day, 7))

    deseasonalized = sort_array(
        transform(lit(list(history)), lambda d: get_count(d) / get_seasonal_factor(d))
    )
    median = (
        get(deseasonalized, (len(history) - 1) // 2)
        + get(deseasonalized, len(history) // 2)
    ) / 2
    days_ahead = col("ahead")
    return (
        daily_counts.groupBy("city_ord")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("counts"))
        .filter(array_min(map_keys("counts")) < 0)
        .withColumn("level", median)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "city_ord",
            date_add(lit(cutoff), days_ahead).alias("utc_date"),
            get_count(days_ahead).alias("actual"),
            (col("level") * get_seasonal_factor(days_ahead)).alias("forecast"),
        )
    )


def _compute_weekly_seasonality(totals: dict[int, int]) -> list[float]:
    """Return mean check-ins per day offset modulo 7, with add-one smoothing to avoid zeros."""
    global_mean = sum(totals.values()) / len(totals)
    counts_by_weekday = [
        [n for day, n in totals.items() if day % 7 == phase] for phase in range(7)
    ]
    return [
        1.0 + (sum(counts) / len(counts) if counts else global_mean)
        for counts in counts_by_weekday
    ]
