"""Message tokenization: split on spaces only, keep ASCII letters, then lowercase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
)

from trailmood.functions.columns import ColumnOrName, as_column

# Matches everything except ASCII letters and spaces. The equivalent [^a-zA-Z ]+ runs about ten
# times slower on Java 17 when several tasks share an executor.
_DELETED_CHARACTERS = r"[\P{Alpha}&&[^ ]]+"


def tokenize_with_empties(text: ColumnOrName = "text") -> Column:
    """Return one token per space-separated substring; those without letters become empty tokens."""
    return split(lower(regexp_replace(text, _DELETED_CHARACTERS, "")), " ")


def tokens(text: ColumnOrName = "text") -> Column:
    """Return the non-empty tokens in order, including duplicates; an empty array for null text."""
    return array_remove(tokenize_with_empties(coalesce(as_column(text), lit(""))), "")


def is_valid_token(word: ColumnOrName) -> Column:
    """True if the tokenizer could produce this word, i.e. it is all lowercase ASCII letters."""
    return as_column(word).rlike(r"^[a-z]+\z")
