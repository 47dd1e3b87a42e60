"""Statistical tests in Spark SQL for detecting tokens that look like random encoded strings."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

# Separate the eight letters that make up two thirds of most Latin-script text from the rest.
_LOWERCASE_CLASSES = ["bcdfghjklmpquvwxyz", "aeinorst"]
_UPPERCASE_CLASSES = [letters.upper() for letters in reversed(_LOWERCASE_CLASSES)]

# Each encoding's alphabet, split into character classes and ordered from smallest to largest.
ENCODINGS = {
    "decimal": ["01234", "56789"],
    "hex": [string.digits, "abcdef"],
    "upper_hex": [string.digits, "ABCDEF"],
    "base32": [*_UPPERCASE_CLASSES, "234567"],
    "base36": [string.digits, *_LOWERCASE_CLASSES],
    "upper_base36": [*_UPPERCASE_CLASSES, string.digits],
    "base62": [*_UPPERCASE_CLASSES, string.digits, *_LOWERCASE_CLASSES],
    "base64": [*_UPPERCASE_CLASSES, string.digits + "+/", *_LOWERCASE_CLASSES],
    "base64url": [*_UPPERCASE_CLASSES, string.digits + "-_", *_LOWERCASE_CLASSES],
}
RANDOMNESS_TESTS = ("symbols", "classes", "runs", "serial")

# A token's deviation (the `departure` column) is the L2 norm of its four scores. Random tokens
# rarely exceed this threshold, so tokens above it are used to model the non-random distribution.
RANDOMNESS_THRESHOLD = 4
STEPS_PER_UNIT = 20

# Prior for each stratum: a non-random token's squared deviation grows by PRIOR_GROWTH per symbol,
# a rate that 90% of identifiers exceed. The prior has a pseudocount of ten tokens.
PRIOR_GROWTH, PRIOR_TOKENS = 1.4, 10

# Canonical alphabet for the tests: symbol i of any encoding maps to character i of this string.
_NUMERALS = "".join(map(chr, range(48, 48 + 64)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def with_randomness_scores(df: DataFrame) -> DataFrame:
    """Add randomness test scores for ``token``, which must have at least two symbols.

    ``encoding`` is the matching encoding with the smallest alphabet. ``symbols`` and ``classes``
    (chi-squared uniformity), ``runs`` and ``serial`` are z-scores, near 0 for a random token, and
    ``departure`` is their L2 norm. All are null if the token is null or matches no encoding.
    Counting uses compiled string functions, taking about a microsecond per symbol at any length.
    """
    encoding = col("_encoding")
    n = octet_length("token")
    alphabet_size = octet_length(encoding.alphabet)
    translated_cols = {
        f"_{name}": call_function(
            "translate", "token", encoding.alphabet, encoding[name]
        )
        for name in ("numerals", "classes", "halves")
    }
    symbol_terms = [
        F.pow(_count_occurrences("_numerals", numeral), 2) for numeral in _NUMERALS
    ]
    class_terms = [
        zeroifnull(
            F.pow(_count_occurrences("_classes", numeral), 2)
            / get(encoding.shares, index)
        )
        for index, numeral in enumerate(_NUMERALS[: max(map(len, ENCODINGS.values()))])
    ]
    n_transitions = _count_occurrences("_halves", "01") + _count_occurrences(
        "_halves", "10"
    )
    scores = {
        "symbols": _uniformity_score(
            alphabet_size * sum(symbol_terms), n, alphabet_size
        ),
        "classes": _uniformity_score(sum(class_terms), n, size(encoding.shares)),
        "runs": (2 * n_transitions - (n - 1)) / sqrt(n - 1),
        "serial": _serial_correlation(col("_numerals"), alphabet_size),
    }
    translated_df = df.withColumn(
        "_encoding", _infer_encoding(col("token"))
    ).withColumns(translated_cols)
    scored_df = translated_df.select(
        *df.columns,
        encoding.label.alias("encoding"),
        *[
            when(encoding.isNotNull(), score).alias(test)
            for test, score in scores.items()
        ],
    )
    return scored_df.withColumn(
        "departure", sqrt(sum(F.pow(test, 2) for test in RANDOMNESS_TESTS))
    )


def quantize_deviation() -> Column:
    """Round ``departure`` up to integer steps, with one overflow step above the fitting bands."""
    step = ceil(col("departure") * STEPS_PER_UNIT)
    return least(step, lit((RANDOMNESS_THRESHOLD + 2) * STEPS_PER_UNIT + 1))


def compute_fdr_thresholds(tokens: DataFrame, fdr: float) -> DataFrame:
    """Return the highest ``step`` per ``stratum`` that Benjamini-Hochberg classifies as random.

    ``tokens`` holds the ``stratum``, ``length`` and ``step`` of each distinct token. A step's
    p-value is the fraction of non-random tokens with at most that deviation. Their count is fitted
    as a power law of the deviation on two bands just above ``RANDOMNESS_THRESHOLD``, then
    extrapolated below it. Small strata rely on the prior instead, under which passing the tests is
    weak evidence of randomness for short tokens and strong evidence for long ones.
    """
    counts = tokens.groupBy("stratum", "step").agg(
        count("*").alias("n"), F.sum("length")
    )
    stratum_window = Window.partitionBy("stratum")
    deviation = col("step") / STEPS_PER_UNIT
    n_tokens = F.sum("n").over(stratum_window)
    band_edge = RANDOMNESS_THRESHOLD + 1
    n_inner, n_outer = (
        F.sum(when(ceil(deviation) == band, col("n")).otherwise(0)).over(stratum_window)
        for band in (band_edge, band_edge + 1)
    )
    # When the bands have few tokens, shrink their ratio towards 1.5, the value for a cubic law.
    ratio = (n_outer + 1.5 * PRIOR_TOKENS) / (n_inner + PRIOR_TOKENS)
    exponent = 1 + greatest(log((band_edge + 0.5) / (band_edge - 0.5), ratio), lit(0.0))
    n_fitted = (
        n_inner
        * F.pow(deviation / band_edge, exponent)
        / (1 - F.pow(RANDOMNESS_THRESHOLD / band_edge, exponent))
    )

    mean_length = F.sum("sum(length)").over(stratum_window) / n_tokens
    z = deviation - sqrt(PRIOR_GROWTH * mean_length + len(RANDOMNESS_TESTS) - 1)
    # Logistic approximation of the normal CDF (Bowling et al.).
    prior = 1 / (1 + exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))
    p_value = (n_fitted + PRIOR_TOKENS * prior) / (n_tokens + PRIOR_TOKENS)
    is_significant = (
        p_value <= fdr * F.sum("n").over(stratum_window.orderBy("step")) / n_tokens
    )
    significant_steps = counts.withColumn(
        "passes", is_significant & (deviation <= RANDOMNESS_THRESHOLD)
    ).filter("passes")
    return significant_steps.groupBy("stratum").agg(F.max("step").alias("step"))


def _infer_encoding(token: Column) -> Column:
    def match_encoding(name: str, classes: list[str]) -> Column:
        alphabet = "".join(classes)
        fields = {
            "label": name,
            "alphabet": alphabet,
            "numerals": _NUMERALS,
            "classes": "".join(
                numeral * len(chars) for numeral, chars in zip(_NUMERALS, classes)
            ),
            "halves": "".join(bit * (len(alphabet) // 2) for bit in "01"),
            "shares": [len(chars) / len(alphabet) for chars in classes],
        }
        encoding = struct(*[lit(value).alias(field) for field, value in fields.items()])
        return when(token.rlike(rf"\A[{re.escape(alphabet)}]++\z"), encoding)

    return coalesce(
        *[match_encoding(name, classes) for name, classes in ENCODINGS.items()]
    )


def _count_occurrences(col_name: str, substring: str) -> Column:
    return (
        octet_length(col_name) - octet_length(replace(col_name, lit(substring)))
    ) / len(substring)


def _uniformity_score(weighted_squares: Column, n: Column, n_bins: Column) -> Column:
    """Return Pearson's chi-squared as Fisher's normal score, given sum(count**2 / probability)."""
    return sqrt(2 * greatest(weighted_squares / n - n, lit(0.0))) - sqrt(
        2 * (n_bins - 1) - 1
    )


def _serial_correlation(numerals: Column, alphabet_size: Column) -> Column:
    """Return the lag-1 autocorrelation of the symbols as a z-score."""
    n_pairs = octet_length(numerals) - 1
    mean = ord(_NUMERALS[0]) + (alphabet_size - 1) / 2

    def sum_lagged_products(values: Column) -> Column:
        slices = (F.slice(values, start, n_pairs) for start in (1, 2))
        products = zip_with(*slices, lambda value, next_value: value * next_value)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    centred_values = let(
        mean, lambda m: transform(split(numerals, ""), lambda x: F.ascii(x) - m)
    )
    return (
        let(centred_values, sum_lagged_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / sqrt(n_pairs)
    )
