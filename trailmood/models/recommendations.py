"""Recommends places that are popular in the areas where a user is active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from trailmood.operators.users import place_visits
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.ranking import top_per_group
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_CELLS_PER_DEGREE = 4
_PRIOR_VISITORS = 5

# Global fallback area, weighted low enough to matter only when local candidates are exhausted.
_GLOBAL_AREA_ID = -1
_GLOBAL_AREA_WEIGHT = 1e-6

_NUMBERS_PER_ROW = 10_000


def recommend_places(checkins: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unvisited places for each user, or all of them if there are fewer.

    A place's score is the user's check-in count in its area times its share of the area's visitors.
    For a user who has visited v places in an area, only its top ``n + v`` can be recommended, so
    only those candidates are scored and the ranking is still exact.
    """
    visits = place_visits(checkins)
    user_areas = (
        _explode_areas(visits)
        .groupBy("user_id", "area")
        .agg(F.sum("n_visits").alias("n_checkins"), count("*").alias("n_seen"))
    )
    candidate_ranks = _explode_range(
        materialize(user_areas, "haunts"), col("n_seen") + n, "area_rank"
    )
    weight = when(col("area") == _GLOBAL_AREA_ID, _GLOBAL_AREA_WEIGHT).otherwise(
        col("n_checkins")
    )
    scores = (
        join_lookup(
            candidate_ranks, _rank_places_by_area(visits), ["area", "area_rank"]
        )
        .groupBy("user_id", "lat", "lon")
        .agg(F.max(weight * col("share")).alias("score"))
        .join(visits, ["user_id", "lat", "lon"], "left_anti")
    )
    best = top_per_group(
        scores, ["user_id"], [desc("score"), "lat", "lon"], n, "place_rank"
    )
    return best.select("user_id", "place_rank", "lat", "lon")


def _explode_areas(places: DataFrame) -> DataFrame:
    grid_row = floor((col("lat") + 90) * _CELLS_PER_DEGREE)
    grid_col = floor((col("lon") + 180) * _CELLS_PER_DEGREE)
    cell_id = grid_row * (360 * _CELLS_PER_DEGREE + 1) + grid_col
    return places.withColumn("area", explode(array(cell_id, lit(_GLOBAL_AREA_ID))))


def _rank_places_by_area(visits: DataFrame) -> DataFrame:
    """Return each place's ``area_rank`` by visitor count and its ``share`` of area visitors."""
    places = _explode_areas(
        visits.groupBy("lat", "lon").agg(count("*").alias("n_users"))
    )
    places = materialize(places.withColumn("rarity", -col("n_users")), "area-places")
    ranked = (
        Sequences.of(places, ["area"], ["rarity", "lat", "lon"])
        .enrich(
            lambda df: with_group_aggregates(df, ["area"], n_in_area=F.sum("n_users"))
        )
        .with_position("area_rank")
        .rows.withColumn("share", col("n_users") / (col("n_in_area") + _PRIOR_VISITORS))
    )
    return materialize(
        ranked.select("area", "area_rank", "lat", "lon", "share"), "area-charts"
    )


def _explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row over the range 1 to ``end``, splitting long ranges across tasks."""
    chunk_starts = explode(sequence(lit(1), end, lit(_NUMBERS_PER_ROW)))
    chunks = df.withColumn("_start", chunk_starts).repartition(*df.columns, "_start")
    chunk_end = least(col("_start") + _NUMBERS_PER_ROW - 1, end)
    return chunks.withColumn(output_col, explode(sequence("_start", chunk_end))).drop(
        "_start"
    )
