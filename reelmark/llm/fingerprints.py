"""Similarity digests from statistically improbable features (Roussev, 2010).

Entropy is computed over a sliding window of each text's bytes and ranked by its frequency in the
corpus. Windows that are repeatedly the rarest in their neighbourhood are selected as features and
inserted into a sequence of Bloom filters. The similarity of two digests measures how far their
filters' bit overlap exceeds what is expected by chance.
"""

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
)
from reelmark.llm.documents import sanitize_text
from reelmark.llm.workers import ship_library, sliced_udf, slices

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1001
# A window is a feature if it is the rarest in at least this many of the WINDOW_BYTES
# neighbourhoods that contain it.
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Noise threshold: four standard deviations of the normalised overlap between unrelated filters.
_CHANCE_OVERLAP = 4 / FILTER_BITS**0.5
_FILTER_PAIRS_PER_BATCH = 1 << 14
_SLICE_BYTES = 1 << 17
# Lookup table of n log n by byte count, stored as integers to avoid rounding drift in running sums.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_N_LOG_N = np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int32)


def rank_entropies(docs_df: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank entropy classes by their window count across the corpus, rarest first.

    Ties are broken by descending entropy, which is also the order for empty input. Fingerprints
    are only comparable if computed with the same ranks, so store the ranks alongside them.
    """
    ship_library()
    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_entropies, "entropy long, windows long"
    )
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for entropy, window_count in (
        partial_counts_df.groupBy("entropy").sum("windows").collect()
    ):
        counts[entropy] = window_count
    return np.argsort(np.lexsort((-np.arange(ENTROPY_CLASSES), counts)))


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Fingerprint text as base64-encoded Bloom filters, one 256-byte filter per roughly 4 KB.

    Null or empty text yields an empty fingerprint, and text shorter than a window is a single
    feature. Ties between equally rare windows go to the leftmost. Identical texts produce
    identical fingerprints.
    """
    return sliced_udf(partial(_compute_fingerprints, ranks), "string", _SLICE_BYTES)(
        sanitize_text(text)
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of features shared by two fingerprints, from 0 to 1.

    Identical fingerprints score 1. Null is treated as empty, and an empty fingerprint scores 0
    against any non-empty one.
    """
    ship_library()
    return F.arrow_udf(_compare_batch, "double")(
        sanitize_text(one), sanitize_text(other)
    )


def window_entropies(texts: Ragged) -> np.ndarray:
    """Return the entropy class of the window ending at each byte.

    Positions without a full window get the sentinel value ``ENTROPY_CLASSES``.
    """
    data = texts.values
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    increments = np.diff(_N_LOG_N)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    scaled_entropy = _N_LOG_N[-1] - np.cumsum(deltas, dtype=np.int32)
    classes = scaled_entropy * (ENTROPY_CLASSES - 1) // _N_LOG_N[-1]
    partial_windows = concat_ranges(
        texts.offsets[:-1], np.minimum(texts.lengths, WINDOW_BYTES - 1)
    )
    classes[partial_windows] = ENTROPY_CLASSES
    return classes


def _count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
    for batch in batches:
        for chunk in slices(batch["text"], _SLICE_BYTES):
            counts += np.bincount(
                window_entropies(Ragged.of_bytes(chunk)), minlength=len(counts)
            )
    observed_classes = np.flatnonzero(counts[:-1])
    yield pa.record_batch(
        {"entropy": observed_classes, "windows": counts[observed_classes]}
    )


def _extract_features(texts: Ragged, ranks: np.ndarray) -> Ragged:
    """Return each text's deduplicated feature hashes, in order of first occurrence."""
    classes = np.append(window_entropies(texts), np.full(WINDOW_BYTES, ENTROPY_CLASSES))
    rolling_min = np.append(ranks, ENTROPY_CLASSES)[classes] << 32 | np.arange(
        len(classes)
    )
    for shift in 2 ** np.arange(WINDOW_BYTES.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
    candidates, popularity = run_length_encode(rolling_min)
    positions = (
        candidates[
            (popularity >= MIN_POPULARITY) & (candidates >> 32 < ENTROPY_CLASSES)
        ]
        & 0xFFFFFFFF
    )
    is_short = (texts.lengths > 0) & (texts.lengths < WINDOW_BYTES)
    ends = np.sort(np.concatenate([positions + 1, texts.offsets[1:][is_short]]))
    row_ids = np.searchsorted(texts.offsets, ends) - 1
    hashes = hash_spans(
        texts.values, np.maximum(ends - WINDOW_BYTES, texts.offsets[row_ids]), ends
    )
    unique_idx = np.sort(
        np.unique(hashes + mix64(row_ids.astype(np.uint64)), return_index=True)[1]
    )
    return Ragged(
        hashes[unique_idx],
        lengths_to_offsets(np.bincount(row_ids[unique_idx], minlength=texts.count)),
    )


def _compute_fingerprints(ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    features = _extract_features(Ragged.of_bytes(texts), ranks)
    filter_offsets = lengths_to_offsets(-(-features.lengths // FEATURES_PER_FILTER))
    filter_ids = (
        concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, features.lengths)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for hash_idx in range(BITS_PER_FEATURE):
        bits[filter_ids, features.values // FILTER_BITS**hash_idx % FILTER_BITS] = True
    digests = Ragged(np.packbits(bits), filter_offsets * FILTER_BITS // 8)
    return pa.array(
        [base64.b64encode(digests.row(row)) for row in range(len(texts))], pa.string()
    )


def _compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        map(_compare_fingerprints, left.to_pylist(), right.to_pylist()), pa.float64()
    )


def _compare_fingerprints(one: str, other: str) -> float:
    """Average each filter's best match score in the other fingerprint, weighted by fill ratio."""
    if one == other or not one or not other:
        return float(one == other)
    left, right = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in (one, other)
    )
    fill = np.bitwise_count(np.vstack([left, right])).sum(axis=1) / FILTER_BITS
    best_scores = np.zeros(len(fill))
    right_fill = fill[len(left) :]
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        rows = slice(start, min(start + batch_size, len(left)))
        observed_overlap = (
            np.bitwise_count(left[rows, None] & right).sum(axis=2) / FILTER_BITS
        )
        expected_overlap = fill[rows, None] * right_fill
        scale = np.sqrt(expected_overlap * (1 - fill[rows, None]) * (1 - right_fill))
        scores = (observed_overlap - expected_overlap) / scale
        best_scores[rows] = scores.max(axis=1)
        best_scores[len(left) :] = np.maximum(
            best_scores[len(left) :], scores.max(axis=0)
        )
    best_scores[best_scores < _CHANCE_OVERLAP] = 0
    return min(float(best_scores @ fill / fill.sum()), 1.0)
