"""Detect credentials in text using known patterns and token randomness tests.

Implemented entirely with Spark SQL expressions. Texts are read once, and only spans are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    floor,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from trailmood.llm.corpus import store, text_or_empty
from trailmood.llm.randomness import (
    quantize_deviation,
    compute_fdr_thresholds,
    let,
    with_randomness_scores,
)


class Pattern(NamedTuple):
    """A regex and the minimum length that one of its capture groups needs for a valid match."""

    regex: str
    group: int = 0
    min_length: int = 0


# Known secret patterns by kind. Their order breaks ties between spans with the same start.
PATTERNS = {
    "assign": Pattern(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    "access": Pattern(r"AKIA[A-Z0-9]{14,}"),
    "hex": Pattern(r"[0-9a-f]{16,}"),
}
RANDOM_KIND = "random"

# Decimals and 64-bit integers can have random digits, but are excluded as numeric literals.
_NUMBER_REGEX = (
    r"(?<=\.)\d+(?:[eE][+-]?\d+)?[a-zA-Z]?\b|[+-]?(?:\d{1,20}[lL]?\b(?![+/-])|\d+\.\d)"
)
_TOKEN_REGEX = rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?!{_NUMBER_REGEX})[\w+/-]+"
# Single-case or capitalized words, alone or joined by separators, are prose, not encoded data.
_NON_WORD_REGEX = r"[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]"


def find_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id`` and detected secret ``spans`` (``kind``, ``start``, ``end``).

    Spans are end-exclusive code point ranges, sorted by start, then kind. Each entry in
    ``PATTERNS`` contributes its full, leftmost non-overlapping matches. In addition, every
    non-numeric token with 16 or more characters of an encoding is tested for randomness. Tokens
    too random to be ordinary text are reported as ``random``, even if a pattern also matched them.

    The Benjamini-Hochberg procedure aims to limit the fraction of false positives among distinct
    flagged tokens to ``false_discovery_rate``. It runs over the whole corpus, stratified by
    encoding and length bucket, so that many high-confidence long keys do not relax the threshold
    for short, ambiguous tokens. P-values are estimated from the corpus's own ordinary tokens, so
    the rate is not guaranteed; see ``compute_fdr_thresholds``. Checksums and encoded data are also
    random and will be flagged.

    Null or empty texts have no spans. Every row is scanned, including duplicates and null ids.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    text = col("text")
    pattern_spans = [
        _find_pattern_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()
    ]
    rows = docs.select(monotonically_increasing_id(), "doc_id", text_or_empty())
    candidates = rows.toDF("row", "doc_id", "text").select(
        "row",
        "doc_id",
        posexplode_outer(concat(*pattern_spans, _tokens(text))).alias("place", "span"),
    )
    length = octet_length("token")
    findings = with_randomness_scores(
        candidates.select("row", "doc_id", "place", "span.*")
    ).select(
        "row",
        "doc_id",
        struct("start", "place", "kind", "end").alias("span"),
        concat("encoding", lit("/"), floor(4 * log2(length))).alias("stratum"),
        length.alias("length"),
        xxhash64("token").alias("digest"),
        quantize_deviation().alias("step"),
    )
    findings = store(findings, "secret-findings")

    scored_tokens = findings.filter("stratum IS NOT NULL").select(
        "stratum", "length", "digest", "step"
    )
    # Safe to collect: there are at most 108 strata per encoding.
    thresholds = compute_fdr_thresholds(
        scored_tokens.distinct(), false_discovery_rate
    ).collect()
    thresholds = create_map(*[lit(value) for row in thresholds for value in row])
    is_random = col("step") <= try_element_at(
        thresholds.cast("map<string, bigint>"), "stratum"
    )
    secret_span = when((col("span.kind") != RANDOM_KIND) | is_random, col("span"))
    spans = transform(
        sort_array(collect_list(secret_span)),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return findings.groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")


def _find_pattern_spans(text: Column, kind: str, pattern: Pattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = regexp_extract(match.token, pattern.regex, pattern.group)
        return F.length(captured) >= pattern.min_length

    matches = F.filter(_find_matches(text, pattern.regex), meets_min_length)
    return transform(
        matches, lambda match: _make_span(kind, match, lit(None).cast("string"))
    )


def _tokens(text: Column) -> Column:
    """Return the candidate spans for randomness testing, each with its ``token``."""
    matches = F.filter(
        _find_matches(text, _TOKEN_REGEX),
        lambda match: match.token.rlike(_NON_WORD_REGEX),
    )
    return transform(matches, lambda match: _make_span(RANDOM_KIND, match, match.token))


def _find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``token``, ``start`` and ``end``, deriving offsets from gap lengths."""

    def add_offsets(tokens: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(tokens))
        ends = _prefix_sums(
            zip_with(gaps, tokens, lambda g, t: F.length(g) + F.length(t))
        )
        matches = zip_with(
            tokens,
            ends,
            lambda token, end: struct(
                token.alias("token"),
                (end - F.length(token)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(tokens) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling scan, as appending would copy the array per element."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(size(values))) - 1), values, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _make_span(kind: str, match: Column, token: Column) -> Column:
    fields = {"kind": lit(kind), "start": match.start, "end": match.end, "token": token}
    return struct(*[value.alias(name) for name, value in fields.items()])
