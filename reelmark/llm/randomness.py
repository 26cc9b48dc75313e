"""Statistical tests that distinguish random tokens from ordinary ones, using built-in expressions.

Each token is read as digits of the narrowest matching encoding. Three tests compare it with
independent, uniform digits: a chi-squared test of symbol frequencies, a runs test on the lower and
upper halves of the alphabet, and serial correlation. For a random token, the combined statistic is
chi-squared distributed. Words and names add a noncentrality (``excess``) that grows with length, so
a long, sufficiently uniform token can be ruled out as ordinary text.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.llm.expressions import let


class Encoding(NamedTuple):
    """An alphabet, its token pattern, and the per-character noncentrality of ordinary tokens."""

    name: str
    pattern: str
    alphabet: str
    excess: float


_BASE62 = digits + ascii_uppercase + ascii_lowercase
# Narrow alphabets require both digits and letters; plain words and numbers are tested as base62.
_MIXED = r"(?=\D*+\d)(?=\d*+\D)"
ENCODINGS = (
    Encoding("hex", f"{_MIXED}[0-9a-f]+", digits + "abcdef", 1.5),
    Encoding("hex", f"{_MIXED}[0-9A-F]+", digits + "ABCDEF", 1.5),
    Encoding("base32", f"{_MIXED}[A-Z2-7]+", ascii_uppercase + "234567", 1.5),
    Encoding("base36", f"{_MIXED}[0-9a-z]+", digits + ascii_lowercase, 1.5),
    Encoding("base36", f"{_MIXED}[0-9A-Z]+", digits + ascii_uppercase, 1.5),
    Encoding("base62", r"[0-9A-Za-z]+", _BASE62, 2.0),
    Encoding("base64", r"[0-9A-Za-z+/]+", f"+/{_BASE62}", 2.0),
    Encoding("base64url", r"[0-9A-Za-z_-]+", f"-_{_BASE62}", 2.0),
)

# Tokens with p_random at or below this value are rejected as non-random, regardless of length.
_REJECTION_P_VALUE = 1e-6
# P-values are rounded up to a power of 2 ** (-1/4), which bounds the size of their histogram.
_LEVELS_PER_HALVING, _LEVELS = 4, 256
# Two strata per doubling of length; a string has fewer than 2 ** 32 characters.
_STRATA = 64


def run_randomness_tests(token: Column) -> Column:
    """Test a token, and return a struct of the results, or null if it fits no encoding.

    The fields are ``encoding``, ``chi_squared``, ``runs_z``, ``serial_z`` and two p-values:
    ``p_random`` for the hypothesis that the token is random, and ``p_ordinary`` for the opposite.
    """
    matches = (
        F.when(token.rlike(f"^{enc.pattern}$"), _encoding_struct(enc))
        for enc in ENCODINGS
    )

    def run_tests(encoding: Column) -> Column:
        statistics = _compute_statistics(token, encoding["alphabet"])
        results = let(
            statistics, lambda stats: _with_p_values(stats, F.length(token), encoding)
        )
        return F.when(encoding.isNotNull(), results)

    return let(F.coalesce(*matches), run_tests)


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add the ``run_randomness_tests`` fields for ``token``, dropping rows matching no encoding."""
    return tokens.select(
        "*", F.inline(F.array_compact(F.array(run_randomness_tests(F.col("token")))))
    )


@dataclass(frozen=True)
class FdrThresholds:
    """The minimum quantized ``p_ordinary`` level that is significant in each length stratum."""

    least_levels: tuple[int, ...]

    def is_random(self, token: Column, results: Column) -> Column:
        """Return whether a token passes the randomness tests and is too uniform to be ordinary."""
        min_level = F.get(F.lit(list(self.least_levels)), _length_stratum(token))
        return (_quantize_p_value(results["p_ordinary"]) >= min_level) & (
            results["p_random"] > _REJECTION_P_VALUE
        )


def fit_fdr_thresholds(
    results: DataFrame, false_discovery_rate: float
) -> FdrThresholds:
    """Run the Benjamini-Hochberg procedure on the output of ``with_randomness_tests``.

    Each length stratum is handled separately, so the many short words neither become false
    positives nor tighten the threshold for long keys. A p-value histogram yields 64 thresholds.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    histogram = results.groupBy(
        _length_stratum(F.col("token")).alias("stratum"),
        _quantize_p_value(F.col("p_ordinary")).alias("level"),
    ).count()
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(F.desc("level")))
    cutoffs = histogram.withColumn(
        "bar", false_discovery_rate * rank / F.sum("count").over(window)
    )
    significant = cutoffs.where(
        0.5 ** (F.col("level") / _LEVELS_PER_HALVING) <= F.col("bar")
    )
    min_levels = dict(significant.groupBy("stratum").min("level").collect())
    return FdrThresholds(
        tuple(min_levels.get(stratum, _LEVELS + 1) for stratum in range(_STRATA))
    )


def _length_stratum(token: Column) -> Column:
    return F.floor(2 * F.log2(F.length(token))).cast("int")


def _quantize_p_value(p_value: Column) -> Column:
    neg_log2_p = -F.log2(
        F.greatest(p_value, F.lit(0.5 ** (_LEVELS / _LEVELS_PER_HALVING)))
    )
    return F.floor(_LEVELS_PER_HALVING * neg_log2_p)


def _compute_statistics(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    n_symbols = F.length(alphabet).cast("double")
    squared_counts = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc + (length - F.length(F.replace(token, symbol))) ** 2,
    )
    # Alphabets are ASCII, so byte length equals character count and avoids a scan per symbol.
    midpoint = (F.octet_length(alphabet) + 1) / 2
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - midpoint
    )

    def multiply_adjacent(values: Column) -> Column:
        count = F.size(values) - 1
        return F.zip_with(
            F.slice(values, 1, count), F.slice(values, 2, count), lambda a, b: a * b
        )

    def summarise(products: Column) -> Column:
        n_pairs = F.greatest(length - 1, F.lit(1.0))
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        covariance = F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + product
        )
        return F.struct(
            (n_symbols * squared_counts / length - length).alias("chi_squared"),
            ((2 * sign_changes - n_pairs) / F.sqrt(n_pairs)).alias("runs_z"),
            (12 * covariance / (n_symbols * n_symbols - 1) / F.sqrt(n_pairs)).alias(
                "serial_z"
            ),
        )

    return let(let(centred, multiply_adjacent), summarise)


def _with_p_values(statistics: Column, length: Column, encoding: Column) -> Column:
    names = "chi_squared", "runs_z", "serial_z"
    chi_squared, runs_z, serial_z = (statistics[name] for name in names)
    n_symbols = F.length(encoding["alphabet"]).cast("double")
    frequency_z = _chi_squared_z(chi_squared, n_symbols - 1, F.lit(0.0))
    max_z = F.greatest(frequency_z, F.abs(runs_z), F.abs(serial_z))
    total = chi_squared + runs_z**2 + serial_z**2
    ordinary_z = _chi_squared_z(total, n_symbols + 1, length * encoding["excess"])
    return F.struct(
        encoding["encoding"].alias("encoding"),
        *(statistics[name].alias(name) for name in names),
        # Bonferroni correction for five tails: one for chi-squared and two for each other test.
        F.least(5 * let(max_z, _normal_tail), F.lit(1.0)).alias("p_random"),
        let(-ordinary_z, _normal_tail).alias("p_ordinary"),
    )


def _encoding_struct(encoding: Encoding) -> Column:
    return F.struct(
        F.lit(encoding.name).alias("encoding"),
        F.lit(encoding.alphabet).alias("alphabet"),
        F.lit(encoding.excess).alias("excess"),
    )


def _chi_squared_z(value: Column, dof: Column, noncentrality: Column) -> Column:
    """Convert a noncentral chi-squared value to a z-score via its near-normal square root."""
    variance = (dof + 2 * noncentrality) / (2 * (dof + noncentrality))
    return (F.sqrt(value) - F.sqrt(dof + noncentrality - variance)) / F.sqrt(variance)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) within 0.3 percent for any z (Börjesson and Sundberg, 1979)."""
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    return F.when(z > 0, tail).otherwise(1 - tail)
