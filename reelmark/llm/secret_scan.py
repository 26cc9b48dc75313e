"""Secret detection and redaction using only built-in expressions.

Three patterns match known secret formats. Any other long token is a secret if ``randomness``
classifies it as random. A calibration pass over the corpus fits the thresholds and shuffles only
distinct long tokens. The scan itself is row-local, so text is never shuffled and duplicates cause
no skew.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.documents import sanitize_text
from reelmark.llm.expressions import extract_substrings, let, running_sums
from reelmark.llm.randomness import (
    FdrThresholds,
    run_randomness_tests,
    fit_fdr_thresholds,
    with_randomness_tests,
)

# Regex for each kind. The secret is the whole match, or just the value for an assignment.
# The last two are tried at every letter, and Java matches enumerated characters faster than ranges.
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0123456789abcdef]{32,}",
    "random": rf"[{ascii_letters}{digits}+/_-]{{20,}}={{0,2}}",
}
RANDOM = "random"
MIN_ASSIGNED_LENGTH = 8
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """Column functions that scan any table or stream using thresholds fitted on one corpus."""

    bars: FdrThresholds

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return ``(kind, start, end, encoding)`` spans, sorted by start, then ``PATTERNS`` order.

        Offsets are in code points and ends are exclusive. Matches are leftmost and overlap only
        across kinds. Only ``random`` spans have an encoding. Null or empty text has no spans, and
        long texts are not truncated. An ``assign`` span covers the assigned value, or starts at
        the keyword if ``whole_matches`` is set.
        """

        def scan(sanitized: Column) -> Column:
            ranked = (
                self._ranked_spans(sanitized, kind, whole_matches) for kind in PATTERNS
            )
            return F.transform(
                F.sort_array(F.concat(*ranked)), lambda entry: entry["span"]
            )

        return let(sanitize_text(text), scan)

    def redact(self, text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each group of overlapping secrets, leaving other text and nulls unchanged."""
        text = F.col(text) if isinstance(text, str) else text
        sanitized = sanitize_text(text)

        def redact_spans(spans: Column) -> Column:
            segments = extract_substrings(
                sanitized, _find_gaps(spans, F.length(sanitized))
            )
            return F.when(
                F.size(spans) > 0, F.array_join(segments, placeholder)
            ).otherwise(text)

        return let(self.spans(text), redact_spans)

    def _ranked_spans(self, text: Column, kind: str, whole_matches: bool) -> Column:
        """Return the spans of one kind, each prefixed with the sort keys ``start`` and ``rank``."""

        def build_span(secret: Column, end: Column, encoding: Column) -> Column:
            start = (end - F.length(secret)).alias("start")
            fields = (
                F.lit(kind).alias("kind"),
                start,
                end.alias("end"),
                encoding.alias("encoding"),
            )
            rank = F.lit(list(PATTERNS).index(kind)).alias("rank")
            return F.struct(start, rank, F.struct(*fields).alias("span"))

        def match_to_span(match: Column, end: Column) -> Column:
            null_encoding = F.lit(None).cast("string")
            if kind == RANDOM:
                encoding = let(_strip_padding(match), self._random_encoding)
                return let(
                    encoding, lambda e: F.when(e.isNotNull(), build_span(match, end, e))
                )
            if kind == "assign":
                value = F.regexp_extract(match, PATTERNS[kind], 2)
                span = build_span(match if whole_matches else value, end, null_encoding)
                return F.when(F.length(value) >= MIN_ASSIGNED_LENGTH, span)
            return build_span(match, end, null_encoding)

        def locate_spans(matches: Column) -> Column:
            spans = F.zip_with(
                matches,
                _match_end_offsets(text, PATTERNS[kind], matches),
                match_to_span,
            )
            return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(
                F.array()
            )

        return let(_extract_matches(text, kind), locate_spans)

    def _random_encoding(self, token: Column) -> Column:
        def get_encoding_if_random(results: Column) -> Column:
            return F.when(self.bars.is_random(token, results), results["encoding"])

        return let(run_randomness_tests(token), get_encoding_if_random)


def calibrate_scanner(
    docs: DataFrame, false_discovery_rate: float = 0.01, text_col: str = "text"
) -> SecretScanner:
    """Fit the thresholds for ``random`` spans on the distinct long tokens of all documents.

    At most about ``false_discovery_rate`` of the distinct tokens that meet a threshold are expected
    to be ordinary text. Tokens are deduplicated, so a key repeated in boilerplate cannot lower the
    thresholds.
    """
    tokens = docs.select(
        F.explode(_extract_matches(sanitize_text(text_col), RANDOM)).alias("match")
    )
    distinct = tokens.select(_strip_padding(F.col("match")).alias("token")).distinct()
    return SecretScanner(
        fit_fdr_thresholds(with_randomness_tests(distinct), false_discovery_rate)
    )


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    text_col: str = "text",
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add each document's ``SecretScanner.spans``, using thresholds calibrated on ``docs``.

    All rows and columns are preserved, including nulls and duplicates, and empty input gives empty
    output. An existing ``output_col`` column is overwritten.
    """
    scanner = calibrate_scanner(docs, false_discovery_rate, text_col)
    return docs.withColumn(output_col, scanner.spans(text_col, whole_matches))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Replace each group of overlapping secrets detected by ``find_secrets`` with ``placeholder``.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    scanner = calibrate_scanner(docs, false_discovery_rate, text_col)
    return docs.withColumn(text_col, scanner.redact(text_col, placeholder))


def _extract_matches(text: Column, kind: str) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0)


def _strip_padding(match: Column) -> Column:
    return F.rtrim(match, F.lit("="))


def _match_end_offsets(text: Column, pattern: str, matches: Column) -> Column:
    """Compute each match's end offset as the cumulative length of matches and preceding gaps.

    Spark has no function that returns the positions of all matches.
    """
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    return running_sums(
        F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m))
    )


def _find_gaps(spans: Column, length: Column) -> Column:
    """Return the intervals before, between and after ``spans``, which must be sorted by start.

    A position is in a gap when it is preceded by equal numbers of span starts and span ends.
    """
    starts = F.array_prepend(F.sort_array(spans["end"]), 0).alias("start")
    ends = F.array_append(spans["start"], length).alias("end")
    return F.filter(F.arrays_zip(starts, ends), lambda gap: gap["start"] <= gap["end"])
