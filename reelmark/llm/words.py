"""Vectorised word boundary detection for batches of UTF-8 texts."""

from typing import NamedTuple

import numpy as np

from reelmark.llm.arrays import Ragged

# Byte lookup tables for detecting ASCII whitespace and lowercasing A-Z.
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordSpans(NamedTuple):
    """Byte spans of words; text ``i`` has the spans at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(texts: Ragged, separators: np.ndarray = IS_SPACE) -> WordSpans:
    """Return the maximal runs of non-separator bytes within each text."""
    in_word = ~separators[texts.values]
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))
