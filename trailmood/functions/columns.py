"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    length,
    lit,
    lpad,
    sequence,
    size,
    split,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """True if none of the columns is null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(operator.and_, [col(name).isNotNull() for name in names], lit(True))


def partition_point(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching ``predicate`` by binary search. Matches must form a prefix."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(get(array, candidate - 1)), candidate).otherwise(count)

    top_bit = length(F.bin(size(array))) - 1
    return aggregate(sequence(top_bit, lit(0)), lit(0), search_step)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>`` that is a single plan node regardless of its length."""
    strings = split(lit(",".join(map(str, values))), ",") if values else F.array()
    return strings.cast("array<bigint>")


def to_sortable_string(number: ColumnOrName) -> Column:
    """Zero-pad a count or file offset so that lexicographic order matches numeric order."""
    return lpad(as_column(number).cast("string"), 13, "0")
