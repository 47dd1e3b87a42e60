"""Lexicon-based sentiment scoring for tokens and tweets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    signum,
    trim,
    when,
)

from trailmood.functions.text import is_valid_token, tokenize_with_empties
from trailmood.primitives.joins import join_lookup
from trailmood.scratch import materialize
from trailmood.settings import INLINE_LEXICON_WORDS

_MAX_INLINE_WORD_LENGTH = 256


class Lexicon:
    """Polarity lexicon: positive words score 1, and negative words or words in both lists score -1.

    Entries match exactly. A small lexicon is inlined in the query plan as two hash sets, so scoring
    stays in the JVM and avoids a shuffle. A larger one is joined, with the same results.
    """

    def __init__(self, positive: DataFrame, negative: DataFrame):
        self.listed = positive.select("word", lit(1).alias("polarity")).unionByName(
            negative.select("word", lit(-1).alias("polarity"))
        )

    @property
    def entries(self) -> DataFrame:
        """``word``, ``polarity`` and ``in_both`` for each distinct non-blank entry."""
        return (
            self.listed.filter(trim("word") != "")
            .groupBy("word")
            .agg(
                F.min("polarity").alias("polarity"),
                (F.min("polarity") != F.max("polarity")).alias("in_both"),
            )
        )

    @property
    def is_inline(self) -> bool:
        """True if scoring is a plain projection, which also works on a streaming DataFrame."""
        return self._token_polarity_sql is not None

    def with_token_polarity(self, df: DataFrame) -> DataFrame:
        """Add the ``polarity`` of each row's ``token``; 0 if it is not in the lexicon."""
        if self.is_inline:
            return df.withColumn("polarity", expr(self._token_polarity_sql))
        return join_lookup(df, self._token_table(), ["token"], "left").fillna(
            {"polarity": 0}
        )

    def with_polarity(self, tweets: DataFrame) -> DataFrame:
        """Add ``score``, the sum of token polarities in ``text``, and its sign ``polarity``."""
        scored = self.with_score(tweets, tokenize_with_empties(), "score")
        return scored.withColumn("polarity", signum("score").cast("int"))

    def with_score(
        self, df: DataFrame, tokens: Column, output_column: str
    ) -> DataFrame:
        """Add the sum of the polarities in an array of tokens; 0 for a null array."""
        with_tokens = df.withColumn("_tokens", tokens)
        if self.is_inline:
            score_sql = f"aggregate(_tokens, 0L, (total, token) -> total + {self._token_polarity_sql})"
            scored = with_tokens.withColumn(output_column, expr(score_sql))
        else:
            with_row_id = materialize(
                with_tokens.withColumn("_row", monotonically_increasing_id()), "rows"
            )
            exploded = with_row_id.select("_row", explode("_tokens").alias("token"))
            matches_by_row = join_lookup(
                exploded, self._token_table(), ["token"]
            ).groupBy("_row")
            scored = with_row_id.join(
                matches_by_row.agg(F.sum("polarity").alias(output_column)),
                "_row",
                "left",
            )
        return scored.select(
            *df.columns, coalesce(output_column, lit(0)).alias(output_column)
        )

    def _token_table(self) -> DataFrame:
        valid_entries = self.entries.filter(is_valid_token("word"))
        return materialize(
            valid_entries.select(col("word").alias("token"), "polarity"), "lexicon"
        )

    @cached_property
    def _token_polarity_sql(self) -> str | None:
        """SQL for the polarity of ``token``, or ``None`` if the lexicon is too large to inline."""
        limit = INLINE_LEXICON_WORDS.of(self.listed.sparkSession)
        short_word = when(length("word") <= _MAX_INLINE_WORD_LENGTH, col("word"))
        valid_entries = self.listed.filter(is_valid_token("word")).select(
            short_word, "polarity"
        )
        head = valid_entries.take(limit + 1)
        if len(head) > limit or any(word is None for word, _ in head):
            return None

        def build_predicate(sign: int) -> str:
            # Valid tokens contain only the letters a to z, so no SQL escaping is needed.
            words = sorted({f"'{word}'" for word, polarity in head if polarity == sign})
            return f"token IN ({','.join(words)})" if words else "false"

        return f"CASE WHEN {build_predicate(-1)} THEN -1 WHEN {build_predicate(1)} THEN 1 ELSE 0 END"
