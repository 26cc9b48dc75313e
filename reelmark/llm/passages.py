"""Split texts into passages and extract language-agnostic features for each."""

import string

import numpy as np
import pyarrow as pa

from reelmark.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
)
from reelmark.llm.words import LOWER_CASE, find_words

PASSAGE_WORDS = 64

_BYTE_GROUPS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
]
_BYTE_GROUPS += string.punctuation
_BYTE_CLASS = np.array(
    [
        next(
            (i + 2 for i, group in enumerate(_BYTE_GROUPS) if chr(byte) in group),
            byte // 128,
        )
        for byte in range(256)
    ],
    np.int32,
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 2
_WORD_LENGTHS = (1, 2, 3, 4, 6, 8, 11, 15, 25)
_WORD_BUCKETS = 32

# Number of surface-form features, which precede the hashed bag-of-words features.
FORM_FEATURES = _BYTE_CLASSES + len(_WORD_LENGTHS) + 1 + 4
PASSAGE_FEATURES = FORM_FEATURES + _WORD_BUCKETS


def extract_passage_features(texts: pa.Array) -> Ragged:
    """Return one vector of ``PASSAGE_FEATURES`` features per passage, grouped by text.

    Each text is split into evenly sized passages of at most ``PASSAGE_WORDS`` words that cover all
    of its bytes. A text without words yields a single passage.
    """
    data = Ragged.of_bytes(texts)
    starts, ends, word_offsets = find_words(data)
    word_counts = np.diff(word_offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_idx = np.repeat(np.arange(len(texts)), passage_counts)
    passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    first_words = (
        word_offsets[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx]
    )
    first_bytes = np.append(starts, 0)[first_words]
    first_bytes[offsets[:-1]] = data.offsets[:-1]
    passage_lengths = np.diff(first_words, append=len(starts))
    byte_counts = np.diff(first_bytes, append=data.offsets[-1])

    hashes = hash_spans(LOWER_CASE[data.values], starts, ends)
    length_bins = np.searchsorted(_WORD_LENGTHS, ends - starts)
    columns = [
        _sqrt_class_frequencies(_BYTE_CLASS[data.values], _BYTE_CLASSES, byte_counts),
        _sqrt_class_frequencies(length_bins, len(_WORD_LENGTHS) + 1, passage_lengths),
        *(
            _repeated_ngram_ratio(
                Ragged(hashes, lengths_to_offsets(passage_lengths)), n
            )
            for n in (1, 2)
        ),
        _repeated_ngram_ratio(Ragged(hashes, word_offsets), 4)[text_idx],
        passage_lengths / PASSAGE_WORDS,
        _sqrt_class_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int32), _WORD_BUCKETS, passage_lengths
        ),
    ]
    return Ragged(np.column_stack(columns).astype(np.float32), offsets)


def _sqrt_class_frequencies(
    classes: np.ndarray, num_classes: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the square root of each class's relative frequency within each consecutive group."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_classes, group_sizes) + classes
    )
    counts = np.bincount(
        flat_indices, minlength=len(group_sizes) * num_classes
    ).reshape(-1, num_classes)
    return np.sqrt(counts / np.maximum(group_sizes, 1)[:, None])


def _repeated_ngram_ratio(words: Ragged, n: int) -> np.ndarray:
    """Return the fraction of word n-grams in each row that duplicate an earlier one."""
    ngram_counts = np.maximum(words.lengths - n + 1, 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    ngram_hashes = words.values[starts]
    for i in range(1, n):
        ngram_hashes = mix64(ngram_hashes) + words.values[starts + i]
    rows = np.repeat(np.arange(words.count), ngram_counts)
    distinct, _ = run_length_encode(
        np.sort(rows << 36 | (ngram_hashes >> 28).astype(np.int64))
    )
    return (
        ngram_counts - np.bincount(distinct >> 36, minlength=words.count)
    ) / np.maximum(ngram_counts, 1)
