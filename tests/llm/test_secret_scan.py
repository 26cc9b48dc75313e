"""Test secret scanning against Python regexes and reference formulas. All credentials are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmark.llm import queries
from reelmark.llm.randomness import ENCODINGS, fit_fdr_thresholds, with_randomness_tests
from reelmark.llm.secret_scan import calibrate_scanner, find_secrets, redact_secrets
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    many_partitions,
    generate_text,
)
from tests.support import get_physical_plan, rows_of

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_TOKENS = [
    "internationalisations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "test_the_query_matches_its_sql_2024",
    "usr/local/share/applications/defaults",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "31415926535897932384626433832795028841971",
    "-" * 60,
    "ab12" * 20,
    "ThisIsAVeryLongSentenceInCamelCaseThatNobodyWouldMistakeForARandomKey" * 9,
]


def spans_by_form(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(frame, texts: list) -> list[list[tuple]]:
    rows = (
        find_secrets(frame(list(enumerate(texts)), DOCS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def test_pattern_spans_match_python_regex(frame):
    rng = random.Random(1)
    parts = ["token", "API_Key", "paſſword", "Secret", *" =:\"'😀é\n", "AKIA"]
    parts += ["X7" * 3, "abc", "0f" * 8, "token=", "x.y-z/12"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200_000)} passwd: hunter2hunter2",
        "token=12345678 " * 20_000,
    ]
    actual = [
        [span[:3] for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(frame, texts)
    ]
    assert actual == list(map(spans_by_form, texts))
    assert min(Counter(span[0] for spans in actual for span in spans).values()) > 3


def test_detects_random_keys_in_every_encoding_but_not_ordinary_tokens(frame):
    rng = random.Random(2)
    keys = [
        (encoding.name, "".join(rng.choices(encoding.alphabet, k=length)))
        for encoding in ENCODINGS
        for length in [32, 40, 64, 300] * 8
    ]
    words = [
        generate_text(seed, 12).replace(" ", "")[: 20 + seed % 30]
        for seed in range(300)
    ]
    doc_spans = collect_secret_spans(
        frame, [f"see {token}." for token in [*(key for _, key in keys), *words]]
    )
    hits = [
        spans for spans in doc_spans[: len(keys)] if spans and spans[-1][0] == "random"
    ]
    assert len(hits) >= 0.96 * len(keys)
    assert all(
        spans[-1] == ("random", 4, 304, name)
        for (name, key), spans in zip(keys, doc_spans)
        if len(key) == 300
    )
    assert not any(doc_spans[len(keys) :])
    assert {
        span[0]
        for spans in collect_secret_spans(frame, NON_SECRET_TOKENS)
        for span in spans
    } == {"hex"}


def test_randomness_statistics_match_reference_formulas(frame):
    token = "00f3a9c4d2e871b5a0c3ffe19"
    (row,) = with_randomness_tests(
        frame([(token,), ("fits no encoding",)], "token string")
    ).collect()
    centered = [int(digit, 16) - 7.5 for digit in token]
    size = len(token)
    counts = [token.count(digit) for digit in "0123456789abcdef"]
    assert row.chi_squared == pytest.approx(
        sum((n - size / 16) ** 2 / (size / 16) for n in counts)
    )
    sign_changes = sum(a * b < 0 for a, b in pairwise(centered))
    assert row.runs_z == pytest.approx(
        (sign_changes - (size - 1) / 2) / math.sqrt((size - 1) / 4)
    )
    covariance = sum(a * b for a, b in pairwise(centered))
    assert row.serial_z == pytest.approx(covariance / (255 / 12) / math.sqrt(size - 1))


def test_fdr_threshold_depends_on_tokens_of_similar_length(frame):
    borderline = [("x" * 20, 0.5, 0.004), ("x" * 40, 0.5, 0.004)]
    others = [("y" * 21, 0.5, 0.9)] * 50 + [
        ("z" * 21, 0.5, 1e-9),
        ("w" * 80, 1e-9, 0.0),
    ]
    df = frame(borderline + others, "token string, p_random double, p_ordinary double")
    is_random = fit_fdr_thresholds(df, 0.01).is_random(
        F.col("token"), F.struct(*df.columns)
    )
    assert rows_of(df.where(is_random), "token") == [("x" * 40,), ("z" * 21,)]


def test_key_repeated_across_documents_does_not_change_thresholds(frame):
    key = "".join(random.Random(3).choices(ENCODINGS[-1].alphabet, k=40))
    words = [
        generate_text(seed, 20).replace(" ", "").replace(".", "")[:40]
        for seed in range(50)
    ]

    def fit_thresholds(repeats: int):
        texts = [*words, *(f"{i} {key}" for i in range(repeats))]
        return calibrate_scanner(frame(list(enumerate(texts)), DOCS_SCHEMA), 0.9).bars

    assert fit_thresholds(1) == fit_thresholds(2000) != fit_thresholds(0)


def test_redaction_matches_reference_for_short_and_very_long_texts(frame):
    rng = random.Random(4)
    parts = ["token=", "AKIA", "Q7" * 6, "0f" * 16, "abc", *" \n😀é"]
    texts = ["".join(rng.choices(parts, k=size)) for size in [*range(200), 200_000]]
    docs_df = frame(list(enumerate(texts)), DOCS_SCHEMA)
    for text, spans, (_, redacted) in zip(
        texts, collect_secret_spans(frame, texts), rows_of(redact_secrets(docs_df))
    ):
        segments, max_end = [], 0
        for _, start, end, _ in spans:
            if start >= max_end:
                segments.append(text[max_end:start])
            max_end = max(max_end, end)
        assert redacted == "[SECRET]".join([*segments, text[max_end:]])


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_text_is_not_shuffled_with_broadcast_disabled(spark, frame, capsys, operator):
    with many_partitions(spark, 4):
        plan = get_physical_plan(
            operator(frame([(1, "token=12345678")] * 2, DOCS_SCHEMA).coalesce(2)),
            capsys,
        )
    assert not re.search("Exchange|Join", plan)


def test_calibrated_scanner_redacts_stream(spark, frame, tmp_path):
    docs_df = frame([(1, "secret: not-a-real-one"), (2, None)], DOCS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(DOCS_SCHEMA).parquet(f"{tmp_path}/inbox")
    writer = stream_df.withColumn(
        "text", calibrate_scanner(docs_df).redact("text")
    ).writeStream
    writer = writer.option("checkpointLocation", f"{tmp_path}/state").trigger(
        availableNow=True
    )
    writer.start(f"{tmp_path}/clean").awaitTermination()
    assert rows_of(spark.read.parquet(f"{tmp_path}/clean")) == [
        (1, "secret: [SECRET]"),
        (2, None),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(frame):
    digest = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (None, f'é token = "{digest}" and AKIA{"Q7" * 8}', 1),
        (2, f"{digest} 😀 secret:x{digest}y end", None),
        (3, None, 3),
        (4, "clean", 4),
    ]
    docs_df = frame(rows * 2, f"{DOCS_SCHEMA}, `digest.spans` long").withColumnRenamed(
        "doc_id", "digest"
    )
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, 'é token = "#" and #', 1),
        (2, "# 😀 secret:# end", None),
        *rows[2:],
    ]
    assert rows_of(redacted_df)[::2] == rows_of(redacted_df)[1::2] == expected


def test_handles_empty_input_with_existing_output_column(frame):
    result_df = find_secrets(frame([], f"secrets long, {DOCS_SCHEMA}"))
    assert (result_df.columns, result_df.collect()) == (
        ["secrets", "doc_id", "text"],
        [],
    )


def test_query_hashes_spans_without_python_udfs(
    spark, table_folder, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    plans, collect = [], df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df, capsys)) or collect(df),
    )
    folder = table_folder("sf0.01")
    result_df = queries.secret_spans(spark, folder)
    assert plans
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result_df, capsys)])
    )

    texts = dict(
        rows_of(pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text")
    )
    rows = rows_of(result_df)
    assert [row[0] for row in rows] == list(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = spans_by_form(texts[doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(","))
        assert bool(reported_spans) == bool(spans)


def test_query_starts_assignment_span_at_keyword(spark, frame, tmp_path):
    # These credentials are fake.
    text = f'😀 Token = "{"a" * 32}" secret=short passwd:AKIA{"Q" * 12}'
    frame([(1, text), (2, None)], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:43,hex:11:43,assign:58:81,access:65:81"
    assert rows_of(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
