"""Tests for similarity digests: window entropy and similarity scores after known edits."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm.arrays import Ragged
from reelmark.llm.fingerprints import (
    ENTROPY_CLASSES,
    WINDOW_BYTES,
    fingerprint,
    fingerprint_similarity,
    rank_entropies,
    window_entropies,
)
from reelmark.runtime.session import local_frame
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def ranks(spark):
    return rank_entropies(
        local_frame(
            spark,
            [(doc_id, generate_text(doc_id, 500)) for doc_id in range(50)],
            DOCS_SCHEMA,
        )
    )


@pytest.fixture
def compare(frame, ranks):
    def score_pairs(pairs: list[tuple]) -> list[float]:
        score = fingerprint_similarity(
            fingerprint("one", ranks), fingerprint("other", ranks)
        )
        return (
            frame(pairs, "one string, other string")
            .select(score)
            .toArrow()[0]
            .to_pylist()
        )

    return score_pairs


def test_window_entropies_match_shannon_formula():
    texts = [generate_text(1, 40).encode(), b"short", b"a" * 50, bytes(range(90))]
    expected = []
    for text in texts:
        expected += [ENTROPY_CLASSES] * min(len(text), WINDOW_BYTES - 1)
        for start in range(len(text) - WINDOW_BYTES + 1):
            counts = Counter(text[start : start + WINDOW_BYTES])
            probabilities = [count / WINDOW_BYTES for count in counts.values()]
            expected.append(
                -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
            )
    assert window_entropies(Ragged.of_bytes(pa.array(texts))) == pytest.approx(
        expected, abs=1.1
    )


def test_most_frequent_entropy_ranks_last(frame):
    ranks = rank_entropies(
        frame([(1, "a" * 5000), (2, generate_text(1, 100)), (None, None)], DOCS_SCHEMA)
    )
    assert ranks[0] == ENTROPY_CLASSES - 1
    assert sorted(ranks) == list(range(ENTROPY_CLASSES))


def test_similarity_tracks_fraction_of_unchanged_text(compare):
    text = generate_text(1, 600)
    other = generate_text(2, 600)
    overlaps = [1, 0.9, 0.5, 0.25, 0]
    edits = [
        text[: int(overlap * len(text))] + other[int(overlap * len(other)) :]
        for overlap in overlaps
    ]
    scores = compare([(text, edit) for edit in edits])
    assert scores == sorted(scores, reverse=True)
    assert scores == pytest.approx(overlaps, abs=0.13)
    assert compare([(edit, text) for edit in edits]) == pytest.approx(scores)


def test_features_are_shift_invariant_and_cover_long_texts(compare):
    text = generate_text(3, 300)
    long_text = generate_text(4, 150_000)
    shifted_score, edited_suffix_score, unrelated_score = compare(
        [
            (text, f"é {text}"),
            (long_text, long_text[:-300] + text),
            (long_text, generate_text(5, 150_000)),
        ]
    )
    assert shifted_score > 0.9
    assert 0.95 < edited_suffix_score < 1
    assert unrelated_score < 0.01


def test_handles_null_empty_short_and_uniform_texts(compare):
    pairs = [(None, ""), (None, "a"), ("a", "a"), ("a", "b"), ("a" * 999, "b" * 999)]
    assert compare(pairs) == [1, 0, 1, 0, 0]
    assert compare([]) == []


def test_fingerprint_is_independent_of_other_rows_and_columns(frame, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(size, 200)[:size] for size in range(28, 130, 3)),
    ]

    def compute_fingerprints(batch: list) -> list[str]:
        docs_df = frame(
            [(text, 0) for text in batch], "text string, fingerprint long"
        ).coalesce(1)
        return (
            docs_df.withColumn("fingerprint", fingerprint("text", ranks))
            .toArrow()[1]
            .to_pylist()
        )

    assert (
        compute_fingerprints(texts * 2) == compute_fingerprints(texts[::-1])[::-1] * 2
    )
    assert (
        len(set(compute_fingerprints(texts[1 : len(EDGE_CASE_TEXTS)])))
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_empty_input_ranks_by_descending_entropy(frame):
    assert np.array_equal(
        rank_entropies(frame([], DOCS_SCHEMA)), np.arange(ENTROPY_CLASSES)[::-1]
    )
