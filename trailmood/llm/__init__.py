"""Operators that prepare a text corpus for training language models.

All operators follow these conventions unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not read have no effect on it, regardless of their names.
- Operators that work across rows require row IDs. They drop rows with a null ID and deduplicate
  the rest by ID; see ``corpus.deduplicate_by_id``.
"""
