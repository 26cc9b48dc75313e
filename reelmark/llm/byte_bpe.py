"""Byte-level BPE implemented as DuckDB queries that run inside each Spark partition.

Each word is stored as one row per token position. Each iteration of a recursive query joins
adjacent tokens to the merge table and merges each word's leftmost lowest-rank pair, until no
mergeable pairs remain. Decoding joins token ids to the vocabulary and aggregates their bytes in
order. Neither operation requires a shuffle.
"""

import heapq
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from reelmark.llm.arrays import Ragged, lengths_to_offsets
from reelmark.llm.documents import sanitize_text
from reelmark.llm.vocabulary import SPLIT_PATTERN, WordCache, parse_ranks, split_words
from reelmark.llm.workers import sliced_udf, slices

# The recursive query scans all of a word's rows once per merge, which is quadratic in word length.
# Longer words use a heap-based implementation of the same merge rule.
MAX_RECURSIVE_WORD_BYTES = 128

# Use one thread to match the core Spark allocates to the task, and disable spilling to local disk.
_DATABASE_SETTINGS = {"threads": 1, "temp_directory": ""}

CREATE_MERGES_SQL = """
    CREATE TABLE merges AS
    WITH spelled AS (SELECT token, hex(bytes) AS digits FROM vocabulary),
    cuts AS (SELECT token, digits, unnest(range(2, length(digits), 2)) AS cut FROM spelled)
    SELECT head.token, tail.token AS next_token, cuts.token AS merged
    FROM cuts
    JOIN spelled AS head ON head.digits = cuts.digits[:cut]
    JOIN spelled AS tail ON tail.digits = cuts.digits[cut + 1:]
"""

# Each row covers the byte range [start, stop) and stores the next token. A merge drops the pair's
# first row, extends its second and updates next_token on the preceding row. Words that are already
# in the vocabulary are emitted as a single token.
ENCODE_WORDS_SQL = """
    WITH RECURSIVE whole AS (SELECT word, token FROM words JOIN vocabulary USING (bytes)),
    state(word, start, stop, token, next_token, settled) AS (
        SELECT word, start, start + 1, token, next_token, false
        FROM symbols ANTI JOIN whole USING (word)
        UNION ALL
        SELECT state.word,
               if(state.start = pair.stop, pair.start, state.start),
               state.stop,
               if(state.start = pair.stop, pair.merged, state.token),
               if(state.stop = pair.start, pair.merged, state.next_token),
               pair.word IS NULL
        FROM state
        LEFT JOIN (
            SELECT word,
                   min(merged) AS merged,
                   arg_min(start, merged::BIGINT << 32 | start) AS start,
                   arg_min(stop, merged::BIGINT << 32 | start) AS stop
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        ) AS pair ON pair.word = state.word
        WHERE NOT state.settled AND state.start IS DISTINCT FROM pair.start
    )
    SELECT word, token
    FROM (
        SELECT word, start, token FROM state WHERE settled
        UNION ALL
        SELECT word, 0, token FROM whole
    )
    ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
    SELECT line, list(bytes ORDER BY place) AS parts
    FROM tokens JOIN vocabulary USING (token)
    GROUP BY line
"""


def encode(text: Column | str, ranks_path: str) -> Column:
    """Encode text as token ids, matching ``tiktoken`` without special tokens.

    ``ranks_path`` must be a rank file readable by the calling process. Null or empty text yields
    an empty array. Texts and words can be any length, and rows are encoded independently.
    """
    ranks_bytes = Path(ranks_path).read_bytes()
    udf = sliced_udf(
        lambda texts: shared_codec(ranks_bytes).encode(texts), "array<int>", 4 << 20
    )
    return udf(sanitize_text(text))


def decode(ids: Column | str, ranks_path: str) -> Column:
    """Decode token ids to bytes, which can be cast to a string if they form a complete text.

    A null or empty array yields empty bytes. An array containing a null or unknown id yields null.
    """
    ranks_bytes = Path(ranks_path).read_bytes()
    return sliced_udf(
        lambda id_lists: shared_codec(ranks_bytes).decode(id_lists), "binary"
    )(ids)


class BpeCodec:
    """BPE codec that stores a vocabulary and merge table in its own in-memory database."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words)
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        vocab = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        self._database.from_arrow(vocab).create("vocabulary")
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._cache.token_ids(split_words(texts)).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        row_ids = np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths)
        positions = np.arange(len(row_ids), dtype=np.int32)
        tokens = pa.table(
            {"line": row_ids, "place": positions, "token": id_lists.flatten()}
        )
        decoded = self._query(DECODE_TOKENS_SQL, tokens=tokens)
        parts = decoded["parts"].combine_chunks()
        counts = parts.value_lengths().to_numpy()
        data, offsets = Ragged.of_bytes(parts.flatten())
        texts = Ragged(
            data, np.append(offsets[lengths_to_offsets(counts)], len(data))
        ).to_binaries()
        indices = np.full(len(id_lists), len(counts))
        indices[decoded["line"].to_numpy()] = np.arange(len(counts))
        return texts.take(
            pa.array(indices, mask=np.append(counts, 0)[indices] != lengths)
        )

    def _encode_words(self, words: list[str]) -> Ragged:
        matches = list(map(self._split, words))
        pieces = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
        ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))
        for chunk in slices(pieces.dictionary, 8 << 20):
            ids = ids.followed_by(self._contract(chunk))
        ids = ids.take(pieces.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[lengths_to_offsets(list(map(len, matches)))]
        )

    def _contract(self, words: pa.Array) -> Ragged:
        is_long = Ragged.of_bytes(words).lengths > MAX_RECURSIVE_WORD_BYTES
        ids = self._contract_recursively(words.filter(~is_long))
        long_word_ids = [
            merge_pairs_with_heap(word, self._ranks)
            for word in words.filter(is_long).to_pylist()
        ]
        ids = ids.followed_by(
            Ragged.of_lists(pa.array(long_word_ids, pa.list_(pa.int32())))
        )
        return ids.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _contract_recursively(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        tokens = self._byte_tokens[word_bytes.values]
        next_tokens = np.roll(tokens, -1)
        next_tokens[word_bytes.offsets[1:] - 1] = -1
        symbols = {
            "word": word_bytes.owners(),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        indexed_words = {"word": np.arange(len(words), dtype=np.int32), "bytes": words}
        encoded = self._query(
            ENCODE_WORDS_SQL, symbols=pa.table(symbols), words=pa.table(indexed_words)
        )
        counts = np.bincount(encoded["word"].to_numpy(), minlength=len(words))
        return Ragged(encoded["token"].to_numpy(), lengths_to_offsets(counts))

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()


def merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging its leftmost lowest-rank pair, in O(n log n) steps."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    stops = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and stops[start] < size:
            stop = stops[stops[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = stops[start]
        if middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops[:size]) if stop]


@lru_cache(maxsize=2)
def shared_codec(ranks_bytes: bytes) -> BpeCodec:
    """Return this worker's cached codec for a rank file's contents, reusing its word cache."""
    return BpeCodec(parse_ranks(ranks_bytes))
