"""Re-identification risk in pseudonymous check-ins, given one or two grid cells a user visited.

The anonymity set of a group of cells is the users who visited all of them; ``crowd`` is its size.
Each user's minimum over cell pairs is exact, but avoids enumerating all pairs for active users:

* A user who is unique in one cell is also unique in a pair, so single-user cells are never paired.
* Cells with the same visitors are equivalent, so only one representative is paired.
* Each user's rarest cells are paired first. The anonymity set of all their cells gives a lower
  bound, so the search expands to more cells only until a pair reaches that bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from trailmood.operators.checkins import located
from trailmood.primitives.joins import (
    join_in_blocks,
    join_lookup,
    with_group_aggregates,
)
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import discard, materialize

_GRID_USER_KEYS = ["cells_per_degree", "user_id"]
_CELL_PAIR_KEYS = ["rarer", "commoner"]
_EXPANSION_FACTOR = 4


def compute_reidentification_risk(
    checkins: DataFrame,
    cells_per_degree: Sequence[int] = (1, 8, 64),
    n_initial_cells: int = 32,
) -> DataFrame:
    """Return ``n_cells`` and the minimum anonymity set sizes per grid resolution and user.

    ``crowd_one`` is the minimum over single cells and ``crowd_two`` over cell pairs. Both include
    the user, and they are equal for a user with one cell. ``n_initial_cells`` sets how many cells
    per user are paired in the first iteration and does not affect the result.
    """
    resolution = col("cells_per_degree")
    cell = struct(
        resolution,
        *[floor(col(axis) * resolution).alias(axis) for axis in ("lat", "lon")],
    )
    visits = (
        located(checkins, "user_id")
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .select(*_GRID_USER_KEYS, cell.alias("cell"))
    )
    visits = materialize(visits.distinct(), "user-cells")
    visits = materialize(
        join_lookup(visits, _build_cell_stats(visits), ["cell"]), "crowded-visits"
    )

    ranked = Sequences.of(
        visits.filter("is_paired"), _GRID_USER_KEYS, ["crowd", "cell"]
    ).with_position("rank")
    ranked = materialize(
        ranked.rows.select(*_GRID_USER_KEYS, "cell", "rank"), "ranked-cells"
    )
    users = visits.groupBy(*_GRID_USER_KEYS).agg(
        count("*").alias("n_cells"),
        F.min("crowd").alias("crowd_one"),
        count_if("is_paired").alias("n_paired"),
    )
    users = materialize(users, "exposed-users")
    min_set_sizes = _min_pair_anonymity(
        users.filter("crowd_one > 1"), ranked, n_initial_cells
    )
    crowd_two = least("crowd_one", "crowd").alias("crowd_two")
    return users.join(min_set_sizes, _GRID_USER_KEYS, "left").select(
        *_GRID_USER_KEYS, "n_cells", "crowd_one", crowd_two
    )


def _build_cell_stats(visits: DataFrame) -> DataFrame:
    """Materialize each ``cell`` with its visitor count ``crowd`` and its ``is_paired`` flag.

    Cells with the same visitors are identified by a signature of two sums of 64-bit hashes.
    """
    hashes = [
        xxhash64(lit(seed), *_GRID_USER_KEYS).cast("decimal(20, 0)")
        for seed in range(2)
    ]
    signature = array(*map(F.sum, hashes)).alias("visitors")
    cells = materialize(
        visits.groupBy("cell").agg(count("*").alias("crowd"), signature), "cells"
    )
    cells = with_group_aggregates(cells, ["visitors"], first=F.min("cell"))
    is_paired = (col("cell") == col("first")) & (col("crowd") > 1)
    return materialize(
        cells.select("cell", "crowd", is_paired.alias("is_paired")), "cell-crowds"
    )


def _min_pair_anonymity(
    users: DataFrame, ranked: DataFrame, n_initial_cells: int
) -> DataFrame:
    """Return the minimum ``crowd`` over cell pairs for users with at least two ``ranked`` cells."""
    in_head = col("rank") <= n_initial_cells
    head_pair_counts = materialize(
        _pairs(ranked.filter(in_head)).groupBy(*_CELL_PAIR_KEYS).count(), "head-crowds"
    )
    tail_cells = ranked.filter(~in_head).select(
        *_GRID_USER_KEYS, col("cell").alias("commoner")
    )
    users_with_tail = materialize(
        tail_cells.select(*_GRID_USER_KEYS).distinct(), "users-with-tails"
    )
    rarer_cells = join_lookup(ranked, users_with_tail, _GRID_USER_KEYS).select(
        *_GRID_USER_KEYS, col("cell").alias("rarer")
    )

    def count_pair_visitors(pairs: DataFrame) -> DataFrame:
        # All users share one cell order, so a pair outside a user's head ends in their tail.
        tail_matches = join_lookup(
            join_in_blocks(pairs, rarer_cells, ["rarer"]),
            tail_cells,
            tail_cells.columns,
        )
        head_matches = head_pair_counts.join(pairs, _CELL_PAIR_KEYS, "left_semi")
        by_pair = head_matches.union(
            tail_matches.select(*_CELL_PAIR_KEYS, lit(1))
        ).groupBy(*_CELL_PAIR_KEYS)
        return materialize(by_pair.agg(F.sum("count").alias("crowd")), "pair-crowds")

    results = []
    n_cells = n_initial_cells
    users = _with_lower_bound(users, ranked, n_initial_cells)
    while not results or not users.isEmpty():
        user_cells = join_lookup(
            ranked.filter(col("rank") <= n_cells), users, _GRID_USER_KEYS, "left_semi"
        )
        candidate_pairs = materialize(_pairs(user_cells), "asked-pairs")
        pair_counts = count_pair_visitors(
            candidate_pairs.select(*_CELL_PAIR_KEYS).distinct()
        )
        by_user = join_lookup(candidate_pairs, pair_counts, _CELL_PAIR_KEYS).groupBy(
            *_GRID_USER_KEYS
        )
        results.append(
            materialize(by_user.agg(F.min("crowd").alias("crowd")), "smallest-crowds")
        )
        discard(candidate_pairs, pair_counts)
        pending_users = users.filter(col("n_paired") > n_cells).join(
            results[-1], _GRID_USER_KEYS
        )
        users = materialize(
            pending_users.filter("crowd > floor").drop("crowd"), "undecided-users"
        )
        n_cells *= _EXPANSION_FACTOR
    return (
        reduce(DataFrame.union, results)
        .groupBy(*_GRID_USER_KEYS)
        .agg(F.min("crowd").alias("crowd"))
    )


def _with_lower_bound(
    users: DataFrame, ranked: DataFrame, n_initial_cells: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each user's anonymity set size.

    The bound is the number of users who visited all of the user's cells, found among the visitors
    of the rarest cell. It is computed only where that is cheaper than pairing, and defaults to 1.
    """
    active_users = users.filter(
        col("n_paired") > greatest(lit(n_initial_cells), 2 * col("crowd_one"))
    )
    user_cells = join_lookup(
        ranked, active_users.select(*_GRID_USER_KEYS, "n_paired"), _GRID_USER_KEYS
    )
    user_cells = materialize(user_cells, "cells-of-active-users")
    cell_visitors = ranked.select("cell", col("user_id").alias("other"))
    candidates = join_in_blocks(
        user_cells.filter("rank = 1"), cell_visitors, ["cell"]
    ).select(*_GRID_USER_KEYS, "other")
    shared_cells = join_in_blocks(user_cells, candidates, _GRID_USER_KEYS).join(
        cell_visitors, ["cell", "other"], "left_semi"
    )
    superset_users = (
        shared_cells.groupBy(*_GRID_USER_KEYS, "n_paired", "other")
        .count()
        .filter("count = n_paired")
    )
    lower_bounds = superset_users.groupBy(*_GRID_USER_KEYS).agg(
        count("*").alias("floor")
    )
    return materialize(
        users.join(lower_bounds, _GRID_USER_KEYS, "left").fillna({"floor": 1}),
        "crowd-floors",
    )


def _pairs(ranked: DataFrame) -> DataFrame:
    """Return each user's cell pairs as ``rarer`` and ``commoner``."""
    sides = [
        ranked.select(*_GRID_USER_KEYS, "cell", "rank").toDF(
            *_GRID_USER_KEYS, key, f"{key}_rank"
        )
        for key in _CELL_PAIR_KEYS
    ]
    return (
        join_in_blocks(*sides, _GRID_USER_KEYS)
        .filter("rarer_rank < commoner_rank")
        .select(*_GRID_USER_KEYS, *_CELL_PAIR_KEYS)
    )
