"""Parse and serialize tab-separated fields, without quoting, escaping or trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, get, lit, size, split, when

from trailmood.functions.clock import format_timestamp
from trailmood.functions.columns import ColumnOrName, as_column

# Validation pattern for each data type. Spark's casts alone are too permissive.
_FIELD_PATTERNS = {
    "int": r"^[+-]?\d+\z",
    "bigint": r"^[+-]?\d+\z",
    "double": r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z",
    "timestamp_ntz": r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z",
}


def is_record(line: ColumnOrName = "line") -> Column:
    """True if the line starts with a Unicode decimal digit, which excludes headers and comments."""
    return as_column(line).rlike(r"^\p{Nd}")


def split_fields(line: ColumnOrName = "line") -> Column:
    """Split a line on tabs, preserving trailing empty fields."""
    return split(line, "\t", -1)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``; null if it is missing, malformed or out of range."""
    if data_type == "string":
        return text
    value = when(text.rlike(_FIELD_PATTERNS[data_type]), text).try_cast(data_type)
    return _finite_or_null(value) if data_type == "double" else value


def render_field(value: ColumnOrName, data_type: str) -> Column:
    """Serialize a value in the format ``parse_field`` accepts; null for a non-finite number."""
    if data_type == "timestamp_ntz":
        return format_timestamp(value)
    column = as_column(value)
    return (_finite_or_null(column) if data_type == "double" else column).cast("string")


def join_fields(*values: ColumnOrName, separator: str = "\t") -> Column:
    """Concatenate values into a delimited line, writing nulls as empty fields."""
    return concat_ws(
        separator,
        *[coalesce(as_column(value).cast("string"), lit("")) for value in values],
    )


def replace_field(line: ColumnOrName, index: int, text: Column) -> Column:
    """Replace the field at zero-based ``index``. Lines with too few fields are unchanged."""
    parts = split(line, "\t", index + 2)
    replacement = when(size(parts) > index, coalesce(text, lit("")))
    return concat_ws("\t", F.slice(parts, 1, index), replacement, get(parts, index + 1))


def _finite_or_null(number: Column) -> Column:
    # x - x is zero only for finite x. The repeated reference triggers subexpression elimination,
    # so Spark evaluates the input once.
    return when(number - number == 0, number)
