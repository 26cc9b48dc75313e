"""Tokenizer file loading, and a cache that lets a worker encode each distinct word once."""

import base64
import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmark.llm.arrays import Ragged
from reelmark.llm.words import IS_SPACE

# Pre-tokenization pattern: byte-level BPE encodes each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 64 << 20

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Punctuation, excluding characters that follow a letter inside contractions and special tokens.
_WORD_ENDS = set(string.punctuation) - set("'_|>]")
_ENDS_WORD = np.array([chr(byte) in _WORD_ENDS for byte in range(256)])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, which holds a base64 token and its id on each line."""
    return parse_ranks(Path(path).read_bytes())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the content of a rank file. Each of the 256 byte values must be a token."""
    fields = content.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class SplitTexts(NamedTuple):
    """Dictionary-encoded texts: each text is a row of indices into the distinct ``words``."""

    words: pa.Array
    texts: Ragged


def split_words(texts: pa.Array) -> SplitTexts:
    """Split texts losslessly into words, each including its leading whitespace.

    Punctuation after a letter starts a new word, which greatly reduces the distinct word count.
    No match of ``SPLIT_PATTERN`` crosses a split boundary.
    """
    data, offsets = Ragged.of_bytes(texts)
    is_space = IS_SPACE[data]
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Non-ASCII whitespace starts with byte C2 or E1 to E3, and must stay attached to what follows.
    two_back = data.take(splits - 2, mode="clip")
    three_back = data.take(splits - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = (two_back != 0xC2) & (
        (three_back < 0xE1) | (three_back > 0xE3)
    )
    punctuation_indices = np.flatnonzero(_ENDS_WORD[data])
    is_boundary[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binaries().dictionary_encode()
    rows = Ragged(encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets))
    return SplitTexts(encoded.dictionary.cast(pa.string()), rows)


class WordCache:
    """A cache of token ids by word, cleared when it exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[list[str]], Ragged], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def token_ids(self, split: SplitTexts) -> Ragged:
        """Return the token ids of each text."""
        ids = self._word_ids(split.words).take(split.texts.values)
        return Ragged(ids.values, ids.offsets[split.texts.offsets])

    def _word_ids(self, words: pa.Array) -> Ragged:
        if (
            self._words.nbytes + sum(array.nbytes for array in self._ids)
            > self._max_bytes
        ):
            self._clear()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            ids = self._ids.followed_by(self._encode(new_words.to_pylist()))
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return self._ids.take(cache_indices)

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))
