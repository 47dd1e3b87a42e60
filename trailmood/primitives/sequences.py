"""Window functions over each key's rows in order, for keys of any size.

A plain window sends all rows of a key to one task, and one session or user can hold a third of
the data. Here a hot key is cut into consecutive pieces that are windowed in parallel:

* for previous-row values, the row that ends a piece is also sent to the next piece;
* for running totals, each piece starts from the totals of the pieces before it.

Other keys stay in one piece, and without hot keys the plan is the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from trailmood.primitives.skew import compute_split_points


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by key and put in order. Build with ``of``, chain steps, and take ``rows``."""

    _frame: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_cut: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Order each key's rows by the ``order`` columns, ascending.

        Keys must not be null, and no two rows of a key may tie in order; nulls sort first.
        Looking for hot keys reads those columns ahead, so ``rows`` must be repeatable and should
        be cheap: a scan or a stored table.
        """
        cuts = compute_split_points(rows, keys, order)
        frame = rows if cuts is None else _with_chunk_index(rows, cuts, keys, order)
        return cls(frame, tuple(keys), tuple(order), cuts is not None)

    @classmethod
    def uncut(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """As ``of``, without reading ahead, for rows that are known to have no hot key."""
        return cls(rows, tuple(keys), tuple(order), False)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._frame.drop("_is_hot", "_piece", "_ends_piece")

    def enrich(self, step: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a step that adds columns and keeps every row."""
        return replace(self, _frame=step(self._frame))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add or replace columns."""
        return replace(self, _frame=self._frame.withColumns(columns))

    def with_previous(self, *names: str) -> Sequences:
        """Add ``prev_<name>``: the column's value in the key's previous row, null in its first."""
        previous = {f"prev_{name}": lag(name).over(self._window()) for name in names}
        if not self._is_cut:
            return self.with_columns(**previous)
        copies = when(col("_ends_piece"), lit([0, 1])).otherwise(lit([0]))
        frame = (
            self._frame.withColumn("_copy", explode(copies))
            .withColumn("_piece", col("_piece") + col("_copy"))
            .withColumns(previous)
        )
        return replace(self, _frame=frame.filter(col("_copy") == 0).drop("_copy"))

    def with_position(self, name: str) -> Sequences:
        """Add the row's position in its key, counted from 1."""
        return self.with_running_sum(**{name: lit(1)})

    def with_running_sum(self, **values: Column) -> Sequences:
        """Add the sum of each non-null value over the key's rows up to and including this one."""
        return self._running(
            values, F.sum, lambda local, carried: local + coalesce(carried, lit(0))
        )

    def with_running_max(self, **values: Column) -> Sequences:
        """Add the largest of each value over the key's rows up to and including this one."""
        return self._running(values, F.max, greatest)

    def _window(self) -> WindowSpec:
        # Naming _is_hot here lets a filter on it pass below the window and its shuffle.
        piece = ["_is_hot", "_piece"] if self._is_cut else []
        return Window.partitionBy(*self._keys, *piece).orderBy(*self._order)

    def _running(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        so_far = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local = self._frame.withColumns(
            {n: aggregate(v).over(so_far) for n, v in values.items()}
        )
        if not self._is_cut:
            return replace(self, _frame=local)

        piece = [*self._keys, "_piece"]
        carry = {name: f"_carried_{name}" for name in values}
        pieces_before = (
            Window.partitionBy(*self._keys)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # One row per piece of a hot key, so its size has the same bound as the cut points.
        carried = (
            self._frame.filter("_is_hot")
            .groupBy(*piece)
            .agg(
                *[aggregate(value).alias(carry[name]) for name, value in values.items()]
            )
            .withColumns(
                {c: aggregate(col(c)).over(pieces_before) for c in carry.values()}
            )
        )
        frame = local.join(broadcast(carried), piece, "left").withColumns(
            {name: combine(col(name), col(carry[name])) for name in values}
        )
        return replace(self, _frame=frame.select(*local.columns))


def _with_chunk_index(
    rows: DataFrame, cuts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_piece``, the number of the key's cut points before the row, by binary search.

    Nothing may filter on ``_piece``: pushing such a filter down would inline every step of the
    search into the next, and the expression would grow exponentially.
    """
    most_cuts = max(size for (size,) in cuts.select(F.size("_cuts")).collect())
    at, piece = struct(*order), col("_piece")
    frame = rows.join(broadcast(cuts), list(keys), "left").withColumn("_piece", lit(0))
    for bit in reversed(range(most_cuts.bit_length())):
        further = piece + (1 << bit)
        frame = frame.withColumn(
            "_piece", when(get("_cuts", further - 1) < at, further).otherwise(piece)
        )
    return frame.select(
        *rows.columns,
        col("_cuts").isNotNull().alias("_is_hot"),
        piece,
        (get("_cuts", piece) == at).alias("_ends_piece"),
    )
