"""K-anonymizes check-ins by generalizing location and time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from trailmood.functions.clock import HOUR_SECONDS, epoch_seconds
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import has_valid_coordinates
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.settings import TASK_BLOCK_ROWS

CELLS_PER_DEGREE = 128
GRID_COLUMNS = ("cell_y", "cell_x", "slot")

_ANONYMIZED_SCHEMA = (
    "row_ord bigint, level int, cell_y int, cell_x int, slot bigint, n_users bigint, "
    "category string"
)
_BUCKET_ROWS = 30_000


def anonymize_checkins(
    checkins: DataFrame, min_users: int = 5, max_level: int = 8
) -> DataFrame:
    """Return each ``row_ord`` and ``category`` with its group's ``level``, cell and ``n_users``.

    Level 0 groups rows by category, 1/128 degree of latitude and longitude, and hour. Each level
    doubles all three cell dimensions. Starting at level 0, a group of the remaining rows is
    released if it has at least ``min_users`` distinct users. The group columns are null for rows
    that lack a user, time or valid position, or that remain after ``max_level``.

    No group spans multiple ``max_level`` cells (areas), so each area is shuffled once and processed
    at all levels in a single task. Oversized areas fall back to one Spark aggregation per level.
    """
    is_eligible = coalesce(
        has_valid_coordinates() & all_not_null("user_id", "utc_time"), lit(False)
    )
    eligible = checkins.filter(is_eligible).select(
        "row_ord",
        "user_id",
        floor(col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        floor(col("lon") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        floor(epoch_seconds("utc_time") / HOUR_SECONDS).alias("slot"),
        "category",
    )
    eligible = eligible.withColumn("area", xxhash64(_cell_key(max_level)))
    area_counts = materialize(eligible.groupBy("area").count(), "areas")
    n_buckets = 1 + (area_counts.agg(F.sum("count")).first()[0] or 0) // _BUCKET_ROWS
    hot_areas = area_counts.filter(
        col("count") > TASK_BLOCK_ROWS.of(eligible.sparkSession)
    ).select("area")
    parts = [checkins.filter(~is_eligible).select("row_ord", "category")]
    if not hot_areas.isEmpty():
        hot_area_rows = join_lookup(eligible, hot_areas, ["area"], "left_semi").drop(
            "area"
        )
        parts += _anonymize_by_level(
            materialize(hot_area_rows, "busy-areas"), min_users, max_level
        )
        eligible = join_lookup(eligible, hot_areas, ["area"], "left_anti")

    def anonymize_bucket(block: pa.Table) -> pa.Table:
        return _anonymize_block(block, min_users, max_level)

    buckets = eligible.withColumn("area", pmod("area", n_buckets)).groupBy("area")
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True),
        parts,
        buckets.applyInArrow(anonymize_bucket, _ANONYMIZED_SCHEMA),
    )


def _anonymize_block(block: pa.Table, min_users: int, max_level: int) -> pa.Table:
    """Anonymize a block in memory. The block must contain every row of its areas."""
    string_columns = block["user_id"], block["category"]
    user_codes, category_codes = (
        pc.index_in(column, pc.unique(column)).to_numpy() for column in string_columns
    )
    grid = [block[name].to_numpy() for name in GRID_COLUMNS]
    levels = np.zeros(len(block), np.int32)
    n_users = np.zeros(len(block), np.int64)
    remaining = np.argsort(user_codes)
    for level in range(max_level + 1):
        cells = np.array(
            [category_codes[remaining], *[axis[remaining] >> level for axis in grid]]
        )
        # The sort is stable, so rows within each group stay sorted by user.
        order = np.lexsort(cells)
        indices = remaining[order]
        is_group_start = np.ones(len(remaining), bool)
        is_group_start[1:] = np.diff(cells[:, order]).any(axis=0)
        group_ids = np.cumsum(is_group_start) - 1
        sizes = np.bincount(
            group_ids[is_group_start | (np.diff(user_codes[indices], prepend=-1) != 0)]
        )[group_ids]
        levels[indices], n_users[indices] = level, np.where(
            sizes >= min_users, sizes, 0
        )
        remaining = remaining[n_users[remaining] == 0]
    named_arrays = zip(
        ["level", *GRID_COLUMNS, "n_users"],
        [levels, *[axis >> levels for axis in grid], n_users],
    )
    columns = {
        name: pa.array(values, mask=n_users == 0) for name, values in named_arrays
    }
    return pa.table(
        {"row_ord": block["row_ord"], **columns, "category": block["category"]}
    )


def _anonymize_by_level(
    df: DataFrame, min_users: int, max_level: int
) -> Iterator[DataFrame]:
    """Yield each level's released rows, then the suppressed rows, without collecting any group."""
    remaining = df
    for level in range(max_level + 1):
        remaining = remaining.withColumn("cell", _cell_key(level))
        groups = remaining.groupBy("cell").agg(
            count_distinct("user_id").alias("n_users")
        )
        groups = materialize(groups.filter(col("n_users") >= min_users), "groups")
        if groups.isEmpty():
            continue
        joined = materialize(join_lookup(remaining, groups, ["cell"], "left"), "judged")
        group_columns = [lit(level).alias("level"), "cell.*", "n_users"]
        yield joined.filter("n_users IS NOT NULL").select("row_ord", *group_columns)
        remaining = joined.filter("n_users IS NULL").select(*df.columns)
    yield remaining.select("row_ord", "category")


def _cell_key(level: int) -> Column:
    return struct(
        *[shiftright(name, level).alias(name) for name in GRID_COLUMNS], "category"
    )
