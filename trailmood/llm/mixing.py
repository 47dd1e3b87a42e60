"""Corpus sampling that matches target token shares across several dimensions at once."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from trailmood.llm.batches import map_texts
from trailmood.llm.corpus import deduplicate_by_id, store, text_or_empty
from trailmood.llm.tokenizer import TextEncoder, BroadcastWrapper
from trailmood.llm.topics import TopicModelConfig
from trailmood.primitives.joins import (
    fits_broadcast,
    join_lookup,
    with_group_aggregates,
)
from trailmood.scratch import discard

_TEXT_BYTES_PER_BATCH = 12 << 20

# Cell weights diverge when targets conflict, so clip them to keep them finite.
_WEIGHT_RANGE = (1e-12, 1e12)


@dataclass(frozen=True)
class Margin:
    """A dimension and the target distribution of sampled tokens over its values.

    ``value`` is a document column, or the config of a topic model to fit on the documents.
    ``shares`` maps values (strings or None) to relative weights; omitted values get weight 0.
    Without ``shares``, a value's weight is its token count raised to ``exponent``: 1 preserves the
    corpus proportions and 0 makes them uniform.
    """

    value: Column | TopicModelConfig
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, n_tokens: Column) -> Column:
        """Return the relative weight of a value with the given token count."""
        if self.shares is None:
            return when(n_tokens > 0, F.pow(n_tokens, self.exponent)).otherwise(0.0)
        map_args = [
            lit(x)
            for k, v in self.shares.items()
            if k is not None
            for x in (k, float(v))
        ]
        share = try_element_at(create_map(*map_args).cast("map<string, double>"), value)
        return coalesce(when(value.isNull(), self.shares.get(None)), share, lit(0.0))


@dataclass(frozen=True)
class RakingConfig:
    """Weight cap and stopping criteria for raking (iterative proportional fitting).

    ``max_epochs`` caps each document's sampling rate. The fit converges when every value is within
    ``tolerance`` of its target, as a fraction of the sampled tokens. There is no iteration limit;
    it stops early only if ``patience`` consecutive iterations reduce the error by under 1% in total.
    """

    max_epochs: float = 1.0
    tolerance: float = 1e-6
    patience: int = 100

    def goes_on(self, errors: Sequence[float]) -> bool:
        """Return whether to keep iterating, given past errors as fractions of the sample."""
        recent = errors[-self.patience :]
        earlier = errors[: -self.patience]
        if recent and recent[-1] <= self.tolerance:
            return False
        return not earlier or min(recent) < 0.99 * min(earlier)


def word_count() -> Column:
    """Count the whitespace-separated tokens in ``text``."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def token_count(spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """Count the tokens in ``text`` using the given tokenizer or the ``TextEncoder`` default."""
    encoder = spark.sparkContext.broadcast(
        BroadcastWrapper(TextEncoder(tokenizer_path))
    )

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        def count_batch_tokens(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.diff(encoder.value.encode(batch, end_id=0).offsets) - 1, pa.int64()
            )

        return map_texts(count_batch_tokens, texts, _TEXT_BYTES_PER_BATCH)

    return count_tokens(text_or_empty())


def tempered_margins(exponent: float = 0.7, n_topics: int = 8) -> dict[str, Margin]:
    """Return margins for ``source``, ``lang`` and learned topic that upweight rare values."""
    dimensions = {
        "source": col("source"),
        "lang": col("lang"),
        "topic": TopicModelConfig(n_topics),
    }
    return {
        name: Margin(value, exponent=exponent) for name, value in dimensions.items()
    }


def mix_documents(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    *,
    token_share: float,
    n_tokens: Column | None = None,
    raking: RakingConfig = RakingConfig(),
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, margin values, ``n_tokens``, ``rate`` and ``n_copies``.

    The sample targets ``token_share`` of the corpus's tokens, counted by ``n_tokens`` (default:
    ``token_count``). Documents with the same value in every margin form a cell. Iterative
    proportional fitting rescales the cell weights to each margin in turn until all targets are
    met, preserving associations between dimensions. ``rate`` is the calibrated weight: the expected
    number of copies, which is a probability unless ``max_epochs`` exceeds 1. ``n_copies`` is
    sampled deterministically from a hash of the id and seed.

    A value with too few tokens for its target is sampled in full, and the shortfall is
    redistributed to the others. If the margins conflict, a warning is issued and later margins take
    precedence. Both cases show up in ``<margin>_wanted`` and ``<margin>_reached``, the target and
    expected sample shares of the document's value; see also ``mixture_report``.

    Null is treated as a regular value. Documents without tokens have rate 0. Rows are deduplicated
    by id, and rows with a null id are dropped.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if not margins or token_share <= 0:
        raise ValueError("mixing needs a margin and a positive share of the tokens")
    n_tokens_col = token_count(docs.sparkSession) if n_tokens is None else n_tokens
    doc_cells = _compute_cells_and_token_counts(
        deduplicate_by_id(docs), margins, n_tokens_col
    )
    rates = _calibrate(doc_cells, margins, token_share, raking)

    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    uniform_draw = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53
    return join_lookup(doc_cells, rates, ["cell"]).select(
        "doc_id",
        *[col("cell")[name]["value"].alias(name) for name in margins],
        "n_tokens",
        rate.alias("rate"),
        (floor(rate) + (uniform_draw < rate % 1).cast("int")).alias("n_copies"),
        *[f"{name}_{suffix}" for name in margins for suffix in ("wanted", "reached")],
    )


def mixture_report(mixture: DataFrame, margins: Mapping[str, Margin]) -> DataFrame:
    """Summarize ``mix_documents`` output as token counts and shares per ``margin`` and ``value``.

    ``wanted`` is the target share, ``reached`` is the share expected from the sampling rates, and
    ``drawn`` is the share actually sampled, or null if the sample is empty.
    """
    margin_structs = [
        struct(
            lit(name).alias("margin"),
            col(name).alias("value"),
            *[
                col(f"{name}_{suffix}").alias(suffix)
                for suffix in ("wanted", "reached")
            ],
        )
        for name in margins
    ]
    report = (
        mixture.select("n_tokens", "n_copies", inline(array(*margin_structs)))
        .groupBy("margin", "value", "wanted", "reached")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            expr("sum(n_tokens * n_copies)").alias("drawn"),
        )
    )
    report = with_group_aggregates(
        store(report, "shares"), ["margin"], total=F.sum("drawn")
    )
    return report.withColumn("drawn", try_divide("drawn", "total")).drop("total")


def sample_documents(
    docs: DataFrame, margins: Mapping[str, Margin], **options
) -> DataFrame:
    """Return the documents sampled by ``mix_documents``, with all columns and one row per copy."""
    sampled = mix_documents(docs, margins, **options).filter("n_copies > 0")
    doc_structs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    copies = explode(sequence(lit(1), "n_copies"))
    return doc_structs.join(sampled.select("doc_id", copies), "doc_id").select("row.*")


def _compute_cells_and_token_counts(
    docs: DataFrame, margins: Mapping[str, Margin], n_tokens_col: Column
) -> DataFrame:
    """Materialize ``doc_id``, ``cell`` and ``n_tokens`` with a single pass over the texts."""
    topic_configs = {
        n: m.value for n, m in margins.items() if isinstance(m.value, TopicModelConfig)
    }
    input_cols = [
        (m.value.features() if n in topic_configs else m.value).alias(n)
        for n, m in margins.items()
    ]
    n_tokens_col = greatest(n_tokens_col.cast("bigint"), lit(0)).alias("n_tokens")
    features = store(
        docs.select("doc_id", struct(*input_cols).alias("given"), n_tokens_col),
        "profiles",
    )
    values = {name: col("given")[name] for name in margins}
    values |= {
        name: config.fit(features, values[name])
        for name, config in topic_configs.items()
    }
    # Wrap values in structs to make joins on cells and margins null-safe.
    cell_fields = [
        struct(value.cast("string").alias("value")).alias(n)
        for n, value in values.items()
    ]
    doc_cells = store(
        features.select("doc_id", struct(*cell_fields).alias("cell"), "n_tokens"),
        "sizes",
    )
    discard(features)
    return doc_cells


def _calibrate(
    doc_cells: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    raking: RakingConfig,
) -> DataFrame:
    """Materialize each ``cell``'s ``rate`` and the target and expected shares of its values."""
    keys = {name: f"key_{i}" for i, name in enumerate(margins)}
    cells = doc_cells.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens"))
    cells = store(
        cells.withColumns({key: col("cell")[n] for n, key in keys.items()}), "cells"
    )
    margins_by_key = {keys[name]: margin for name, margin in margins.items()}
    rates = _compute_sampling_rates(
        _coalesce_if_small(cells), margins_by_key, token_share, raking
    )
    cell_rates = store(
        cells.join(rates, "cell", "left").fillna({"rate": 0.0}), "cell-rates"
    )

    cell_shares = agg_input = _coalesce_if_small(cell_rates)
    expected = F.sum(col("rate") * col("n_tokens")).alias("expected")
    for name, margin in margins.items():
        weight = margin.weight(col(keys[name])["value"], F.sum("n_tokens"))
        marginals = agg_input.groupBy(keys[name]).agg(weight.alias("weight"), expected)
        total_weight, total_expected = marginals.agg(
            F.sum("weight"), F.sum("expected")
        ).first()
        total_weight = sum(margin.shares.values()) if margin.shares else total_weight
        shares = marginals.select(
            keys[name],
            F.round(marginals.weight / (total_weight or 1), 9).alias(f"{name}_wanted"),
            F.round(marginals.expected / (total_expected or 1), 9).alias(
                f"{name}_reached"
            ),
        )
        cell_shares = join_lookup(cell_shares, shares, [keys[name]])
    cell_shares = store(cell_shares.drop("n_tokens", *keys.values()), "cell-shares")
    discard(cells, cell_rates)
    return cell_shares


def _coalesce_if_small(cells: DataFrame) -> DataFrame:
    """Coalesce to one partition if small enough to broadcast, so aggregations avoid a shuffle."""
    return cells.coalesce(1) if fits_broadcast(cells) else cells


def _compute_sampling_rates(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    raking: RakingConfig,
) -> DataFrame:
    """Return the ``rate`` of each ``cell`` that has tokens and is not excluded by any margin."""
    requested_tokens = token_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    cells = cells.filter("n_tokens > 0")
    for key, margin in margins.items():
        cells = cells.filter(margin.weight(col(key)["value"], col("n_tokens")) > 0)
    budget = min(
        requested_tokens,
        raking.max_epochs * (cells.agg(F.sum("n_tokens")).first()[0] or 0),
    )
    if not budget:
        return cells.select("cell", lit(0.0).alias("rate"))

    cell_targets = cells.withColumn(
        "weight", lit(min(token_share, raking.max_epochs) / 2)
    )
    for key, margin in margins.items():
        cell_targets = join_lookup(
            cell_targets,
            _compute_token_targets(cells, key, margin, budget, raking.max_epochs),
            [key],
        )
    cell_targets = store(cell_targets, "cell-goals")
    rake = _rake_in_memory if fits_broadcast(cell_targets) else _rake_in_spark
    raked, error = rake(cell_targets, list(margins), raking, budget)
    discard(cell_targets)
    if error > raking.tolerance:
        warnings.warn(
            f"the margins conflict: no sweep lowers a miss of {error:.4%} of the tokens"
        )
    # Round away floating-point differences caused by summation order.
    rate = F.round(least("weight", lit(float(raking.max_epochs))), 10)
    return raked.select("cell", rate.alias("rate"))


def _compute_token_targets(
    cells: DataFrame, key: str, margin: Margin, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget to a margin's values by weight, capping each at its capacity."""
    tokens = F.sum("n_tokens")
    marginals = cells.groupBy(key).agg(
        margin.weight(col(key)["value"], tokens).alias("share"),
        (max_epochs * tokens).alias("most"),
    )
    share = col("share")
    capacity = col("most")
    scale = 0.0
    while True:
        is_capped = scale * share >= capacity
        totals = marginals.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, share))
        )
        capped_tokens, uncapped_share = totals.first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_share
            if uncapped_share
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return marginals.select(
                key, least(scale * share, capacity).alias(f"goal_{key}")
            )
        scale = next_scale


def _rake_in_memory(
    cells: DataFrame, keys: Sequence[str], raking: RakingConfig, budget: float
) -> tuple[DataFrame, float]:
    """Rake a small table on the driver, returning each cell's ``weight`` and the maximum error.

    When a value is below target, its shortfall is assigned to its cells still under ``max_epochs``.
    """
    table = cells.toArrow()
    tokens = table["n_tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    margins = []
    for key in keys:
        encoded = table[key].combine_chunks().field("value").dictionary_encode("encode")
        margins.append((encoded.indices.to_numpy(), table[f"goal_{key}"].to_numpy()))

    errors: list[float] = []
    while raking.goes_on(errors):
        max_error = 0.0
        for value_ids, target in margins:
            expected = tokens * np.minimum(weights, raking.max_epochs)
            total = np.bincount(value_ids, expected)[value_ids]
            uncapped = np.bincount(value_ids, expected * (weights < raking.max_epochs))[
                value_ids
            ]
            adjustable = np.where((total < target) & (uncapped > 0), uncapped, total)
            weights = (weights * (1 + (target - total) / adjustable)).clip(
                *_WEIGHT_RANGE
            )
            max_error = max(max_error, np.abs(target - total).max())
        errors.append(max_error / budget)
    raked = pa.table({"cell": table["cell"], "weight": weights})
    return cells.sparkSession.createDataFrame(raked), errors[-1]


def _rake_in_spark(
    cells: DataFrame, keys: Sequence[str], raking: RakingConfig, budget: float
) -> tuple[DataFrame, float]:
    """Distributed version of ``_rake_in_memory`` for any number of cells, e.g. one per website."""
    weight = col("weight")
    total = col("total")
    uncapped = col("free")
    expected = col("n_tokens") * least(weight, lit(raking.max_epochs))
    aggs = {
        "total": F.sum(expected),
        "free": F.sum(when(weight < raking.max_epochs, expected)),
    }
    min_weight, max_weight = map(lit, _WEIGHT_RANGE)
    errors: list[float] = []
    while raking.goes_on(errors):
        max_error = lit(0.0)
        for key in keys:
            residual = col(f"goal_{key}") - total
            scaled = weight * (
                1
                + residual
                / when((residual > 0) & (uncapped > 0), uncapped).otherwise(total)
            )
            updates = {
                "weight": least(greatest(scaled, min_weight), max_weight),
                "miss": greatest(max_error, F.abs(residual)),
            }
            totals = store(
                cells.groupBy(key).agg(*[aggs[n].alias(n) for n in aggs]), "totals"
            )
            raked = store(
                join_lookup(cells, totals, [key]).withColumns(updates).drop(*aggs),
                "raked",
            )
            discard(cells, totals)
            cells, max_error = raked, col("miss")
        errors.append(cells.agg(F.max("miss")).first()[0] / budget)
    return cells, errors[-1]
