"""Fits a topic model to tweets and aggregates sentiment by topic and city.

Tweets are too short to mix topics, so the model is a mixture of unigrams: one topic per tweet,
fitted by expectation maximization (Nigam et al., 2000). The model is a table with a row per word,
so vocabulary size is unlimited: each iteration cogroups a bounded shard of tweets with the rows for
its words. Shards are cached in place and kept few, since common words are replicated to each one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from trailmood.functions.columns import all_not_null
from trailmood.functions.text import tokens
from trailmood.operators.lexicon import Lexicon
from trailmood.primitives.ranking import top_per_group
from trailmood.scratch import discard, materialize
from trailmood.settings import TASK_BLOCK_ROWS

_MIN_WORD_TWEETS = 3
_N_TOP_WORDS = 8
_SMOOTHING = 0.1

# Sentinel key for aggregating corpus totals alongside the word counts. No real token matches it.
_TOTALS_TOKEN = "#"


def topic_sentiment(
    tweets: DataFrame,
    lexicon: Lexicon,
    n_topics: int = 12,
    *,
    tolerance: float = 1e-3,
    block_tweets: int = 10_000,
) -> DataFrame:
    """Return the topic's ``top_words``, tweet count and sentiment per topic and city name.

    Topics are numbered from 1, largest first. The vocabulary is every word in three or more tweets,
    excluding lexicon words and stop words so that topics capture subject rather than sentiment.
    Tweets with no vocabulary word get topic 0. Fitting stops once the relative log-likelihood gain
    falls below ``tolerance``. Each task scores ``block_tweets`` tweets at a time.

    Starting with extra topics and merging the most similar avoids a common local optimum, in which
    one topic covers two subjects while two others share one.
    """
    corpus = _Corpus(tweets, lexicon, block_tweets)
    with corpus.cached():
        model = _fit_until_converged(
            corpus, _Model.random(corpus.vocabulary, 3 * n_topics), tolerance
        )
        model = _fit_until_converged(
            corpus, model.regrouped(_cluster_topics(model, n_topics)), tolerance
        )
    model = model.regrouped(
        [[topic] for topic in np.argsort(-model.n_tweets, kind="stable")]
    )
    columns = ["city", "polarity"]

    def assign_topics(
        shard: pa.Table, known: pa.Array, blocks: Iterator[_Scores]
    ) -> pa.Table:
        topics = [
            (scores.log_odds.argmax(axis=0) + 1) * scores.has_words for scores in blocks
        ]
        return shard.select(columns).append_column(
            "topic", [np.concatenate(topics, dtype=np.int32)]
        )

    labelled = corpus.score(
        model, assign_topics, "city string, polarity int, topic int", *columns
    )
    return (
        labelled.filter(all_not_null("city"))
        .groupBy("topic", "city")
        .agg(
            get(lit(["", *_get_top_words(model)]), "topic").alias("top_words"),
            F.count("*").alias("n_tweets"),
            F.sum("polarity").alias("sentiment"),
            avg("polarity").alias("mean_polarity"),
        )
    )


@dataclass(frozen=True)
class _Model:
    """Expected counts per topic: ``counts`` for each ``token`` in ``words``, plus topic totals."""

    words: DataFrame
    n_tweets: np.ndarray
    n_uses: np.ndarray
    log_likelihood: float = -math.inf

    @classmethod
    def random(cls, vocabulary: DataFrame, n_topics: int) -> _Model:
        def exponential(topic: Column, seed: int) -> Column:
            return -log((pmod(xxhash64("token", topic, lit(seed)), 2**30) + 1) / 2**30)

        topics = sequence(lit(1), lit(n_topics))
        counts = transform(
            topics, lambda topic: exponential(topic, 0) + exponential(topic, 1)
        )
        words = vocabulary.select("token", counts.alias("counts"))
        return cls(
            words, np.ones(n_topics), np.full(n_topics, 2.0 * vocabulary.count())
        )

    def regrouped(self, groups: list[list[int]]) -> _Model:
        """Return a model that merges each group of topics into one by summing their counts."""
        counts = array(
            *[sum(col("counts")[int(topic)] for topic in group) for group in groups]
        )
        totals = [
            [stat[group].sum() for group in groups]
            for stat in (self.n_tweets, self.n_uses)
        ]
        return _Model(self.words.withColumn("counts", counts), *np.array(totals))


@dataclass(frozen=True)
class _Scores:
    """A block's ``log_odds`` by topic and tweet, with ``tweet`` and ``token`` index pairs."""

    log_odds: np.ndarray
    has_words: np.ndarray
    tweet: np.ndarray
    token: np.ndarray


class _Corpus:
    """Sharded tweets, their vocabulary and the shard-to-token mapping."""

    def __init__(self, tweets: DataFrame, lexicon: Lexicon, block_tweets: int):
        spark = tweets.sparkSession
        n_tweets = tweets.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_tweets // block_tweets
        )
        self._n_shards = max(parallelism, 1 + n_tweets // TASK_BLOCK_ROWS.of(spark))
        self._block_tweets = block_tweets
        scored = lexicon.with_polarity(tweets.select("city", "text"))
        shard = pmod(F.hash(monotonically_increasing_id()), self._n_shards).alias(
            "shard"
        )
        words = array_distinct(tokens()).alias("words")
        tokenized = materialize(
            scored.select("city", "polarity", words, shard), "tweets"
        )
        self._tweets = self._by_shard(tokenized).sortWithinPartitions("shard")
        occurrences = tokenized.select("shard", explode("words").alias("token"))
        self._needs = materialize(
            occurrences.groupBy("shard", "token").count(), "shard-words"
        )
        counts = self._needs.groupBy("token").agg(F.sum("count").alias("count"))
        frequent = counts.filter(col("count") >= _MIN_WORD_TWEETS)
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
        frequent = frequent.filter(~col("token").isin(stop_words))
        neutral = lexicon.with_token_polarity(materialize(frequent, "words")).filter(
            "polarity = 0"
        )
        self.vocabulary = materialize(neutral.select("token"), "vocabulary")
        self._n_words = self.vocabulary.count()

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the shards across iterations. Lost partitions are recomputed from their table."""
        self._tweets.persist()
        try:
            # Populate the cache now: Spark only uses its partitioning once it is materialized.
            self._tweets.count()
            yield
        finally:
            self._tweets.unpersist()

    def score(
        self,
        model: _Model,
        process_shard: Callable[[pa.Table, pa.Array, Iterator[_Scores]], pa.Table],
        schema: str,
        *columns: str,
    ) -> DataFrame:
        """Apply ``process_shard`` to each shard's ``columns``, vocabulary and block scores."""
        log_priors = np.log(
            (model.n_tweets + _SMOOTHING) / (model.n_tweets + _SMOOTHING).sum()
        )
        log_totals = np.log(model.n_uses + _SMOOTHING * max(self._n_words, 1))
        block_tweets = self._block_tweets

        def score_blocks(
            docs: pa.Array, known: pa.Array, counts: np.ndarray
        ) -> Iterator[_Scores]:
            token_ids = pc.index_in(docs.flatten(), known)
            doc_ids = (
                pc.list_parent_indices(docs).filter(token_ids.is_valid()).to_numpy()
            )
            token_ids = token_ids.drop_null().to_numpy()
            word_log_probs = np.ascontiguousarray(
                (np.log(counts + _SMOOTHING) - log_totals).T
            )
            for start in range(0, len(docs), block_tweets):
                size = min(block_tweets, len(docs) - start)
                span = slice(*np.searchsorted(doc_ids, [start, start + size]))
                tweet_idx, token_idx = doc_ids[span] - start, token_ids[span].astype(
                    np.int64
                )
                sums = [
                    np.bincount(tweet_idx, row[token_idx], size)
                    for row in word_log_probs
                ]
                has_words = np.bincount(tweet_idx, minlength=size) > 0
                yield _Scores(
                    log_priors[:, None] + sums, has_words, tweet_idx, token_idx
                )

        def score_shard(shard: pa.Table, words: pa.Table) -> pa.Table:
            docs = shard["words"].combine_chunks()
            known = words["token"].combine_chunks()
            counts = _to_matrix(words["counts"], len(log_totals))
            return process_shard(shard, known, score_blocks(docs, known, counts))

        # Each token has at most one row per shard here, so the join has no hot keys.
        shard_words = self._by_shard(
            self._needs.select("shard", "token").join(model.words, "token")
        )
        shards = self._tweets.select("shard", "words", *columns).groupBy("shard")
        return shards.cogroup(shard_words.groupBy("shard")).applyInArrow(
            score_shard, schema
        )

    def _by_shard(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_shards, "shard")


def _fit_until_converged(corpus: _Corpus, model: _Model, tolerance: float) -> _Model:
    """Run EM until the gain is small and decreasing; after random initialization it first grows."""
    model = _run_em_step(corpus, model)
    prev_gain = 0.0
    while True:
        prev_model = model
        model = _run_em_step(corpus, model)
        discard(prev_model.words)
        gain = model.log_likelihood - prev_model.log_likelihood
        if gain <= min(prev_gain, tolerance * abs(model.log_likelihood)):
            return model
        prev_gain = gain


def _run_em_step(corpus: _Corpus, model: _Model) -> _Model:
    n_topics = len(model.n_tweets)
    partial = corpus.score(
        model, _expected_counts, "token string, kind long, counts array<double>"
    )
    sums = expr(
        f"array({', '.join(f'sum(counts[{topic}])' for topic in range(n_topics))})"
    )
    counts = materialize(
        partial.groupBy("token", "kind").agg(sums.alias("counts")), "topic-words"
    )
    totals = np.zeros((3, n_topics))
    for row in counts.filter(col("token") == _TOTALS_TOKEN).collect():
        totals[row.kind] = row.counts
    return _Model(counts, totals[0], totals[1], totals[2].sum())


def _expected_counts(
    shard: pa.Table, known: pa.Array, blocks: Iterator[_Scores]
) -> pa.Table:
    """Return expected token counts per topic, then tweet, token and log-likelihood totals."""
    counts = n_tweets = log_likelihoods = 0.0
    for scores in blocks:
        log_marginals = np.logaddexp.reduce(scores.log_odds, axis=0)
        posteriors = np.exp(scores.log_odds - log_marginals) * scores.has_words
        token_weights = (posterior[scores.tweet] for posterior in posteriors)
        counts += np.array(
            [np.bincount(scores.token, w, len(known)) for w in token_weights]
        )
        n_tweets += posteriors.sum(axis=1)
        log_likelihoods += posteriors @ log_marginals
    rows = np.vstack([counts.T, n_tweets, counts.sum(axis=1), log_likelihoods])
    columns = {
        "token": [*known.to_pylist(), *[_TOTALS_TOKEN] * 3],
        "kind": [0] * len(known) + [0, 1, 2],
        "counts": pa.ListArray.from_arrays(
            np.arange(0, rows.size + 1, len(counts)), rows.ravel()
        ),
    }
    return pa.table(columns)


def _cluster_topics(model: _Model, n_groups: int) -> list[list[int]]:
    """Cluster topics with Ward's method on the Hellinger distance between word distributions."""
    sizes = model.n_uses + _SMOOTHING

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sqrt_probs = np.sqrt(_to_matrix(batch["counts"], len(sizes)) / sizes)
            sums = (sqrt_probs.T @ sqrt_probs).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "sum": sums})

    partial = _exclude_totals_row(model).mapInArrow(
        compute_overlaps, "cell bigint, sum double"
    )
    overlap = np.zeros((len(sizes), len(sizes)))
    for cell, total in partial.groupBy("cell").sum("sum").collect():
        overlap.flat[cell] = total

    def cohesion(group: list[int]) -> float:
        return (
            sizes[group] @ overlap[group][:, group] @ sizes[group] / sizes[group].sum()
        )

    def merge_cost(pair: tuple[list[int], list[int]]) -> float:
        return cohesion(pair[0]) + cohesion(pair[1]) - cohesion(pair[0] + pair[1])

    groups = [[topic] for topic in range(len(sizes))]
    while len(groups) > n_groups:
        first, second = min(combinations(groups, 2), key=merge_cost)
        groups = [group for group in groups if group not in (first, second)] + [
            first + second
        ]
    return groups


def _get_top_words(model: _Model) -> list[str]:
    """Return each topic's most salient words: those both frequent and overrepresented in it."""
    sizes = model.n_uses + _SMOOTHING
    total_count = aggregate(
        "counts", lit(0.0), lambda acc, count: acc + count + _SMOOTHING
    )
    words = _exclude_totals_row(model).withColumn(
        "overall", total_count / float(sizes.sum())
    )
    topic_words = words.select(
        "token", "overall", posexplode("counts").alias("topic", "count")
    )
    prob = (col("count") + _SMOOTHING) / get(lit(sizes.tolist()), "topic")
    topic_words = topic_words.withColumn("salience", prob * log(prob / col("overall")))
    top_words = top_per_group(
        topic_words, ["topic"], [desc("salience"), "token"], _N_TOP_WORDS, "nth"
    )
    rows = sorted(top_words.select("nth", "topic", "token").collect())
    return [
        " ".join(row.token for row in rows if row.topic == n) for n in range(len(sizes))
    ]


def _exclude_totals_row(model: _Model) -> DataFrame:
    return model.words.filter(col("token") != _TOTALS_TOKEN)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)
