"""Tests for sequence packing: exact token coverage, full context windows and BM25 grouping."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmark.llm import queries
from reelmark.llm.packing import assemble_sequences, pack_documents
from reelmark.llm.vocabulary import get_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    many_partitions,
    generate_text,
)
from tests.support import rows_of

WORD_TOKENIZER_PATH = get_tokenizer_path(queries.WORD_TOKENIZER_FILE)


def reference_token_ids(
    rows: list[tuple], path: str = WORD_TOKENIZER_PATH
) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(path).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def sequence_lengths(pieces: pa.Table) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in rows_of(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_reconstruct_documents_and_fill_windows(frame, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(size, size) for size in range(150)),
    ]
    rows = list(enumerate(texts))
    path = get_tokenizer_path(name)
    pieces = pack_documents(
        frame(rows, DOCS_SCHEMA), path, 1, 128, shard_bytes=200_000
    ).toArrow()
    reconstructed = defaultdict(list)
    for doc_id, start, ids in rows_of(pieces, "doc_id", "start", "ids"):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert reconstructed == reference_token_ids(rows, path)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 128
    assert sum(length < 128 for length in lengths) <= 3


def test_windows_group_documents_by_topic(frame):
    topics = ["ta ne ri", "mo su ka", "le pi do", "vu xa be"]
    rows = [
        (doc_id, generate_text(doc_id, 25, topics[doc_id % 4])) for doc_id in range(200)
    ]
    pieces_df = pack_documents(frame(rows, DOCS_SCHEMA), WORD_TOKENIZER_PATH, 1, 512)
    pairs = [
        pair for pair in rows_of(pieces_df, "doc_id", "seed_id") if pair[0] != pair[1]
    ]
    assert (
        sum(doc_id % 4 == seed_id % 4 for doc_id, seed_id in pairs)
        > 0.85 * len(pairs)
        > 100
    )


def test_related_documents_are_colocated_when_shards_outnumber_documents_per_topic(
    frame,
):
    def generate_topic_text(doc_id: int) -> str:
        words = [f"{doc_id % 60:03}{i:03}" for i in range(30)]
        return " ".join(random.Random(doc_id).sample(words, 26))

    docs_df = frame(
        [(doc_id, generate_topic_text(doc_id)) for doc_id in range(1200)], DOCS_SCHEMA
    )
    pieces = pack_documents(
        docs_df, WORD_TOKENIZER_PATH, 1, 512, shard_bytes=16_000
    ).toArrow()
    assert (
        len({sequence_id >> 32 for (sequence_id,) in rows_of(pieces, "sequence_id")})
        > 30
    )
    pairs = [
        pair for pair in rows_of(pieces, "doc_id", "seed_id") if pair[0] != pair[1]
    ]
    assert sum(doc_id % 60 == seed_id % 60 for doc_id, seed_id in pairs) > 0.75 * len(
        pairs
    )


@pytest.mark.parametrize("ending", ["", " own{}"])
def test_large_group_of_related_documents_is_packed_together(frame, ending):
    shared_text = generate_text(0, 25, "vu xa be")
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 25)
                if doc_id % 2
                else shared_text + ending.format(doc_id)
            ),
        )
        for doc_id in range(800)
    ]
    pieces_df = pack_documents(frame(rows, DOCS_SCHEMA), WORD_TOKENIZER_PATH, 1, 512)
    neighbours = rows_of(
        pieces_df.where("seed_id % 2 = 0 AND doc_id != seed_id"), "doc_id", "relevance"
    )
    is_related = [doc_id % 2 == 0 and relevance > 0 for doc_id, relevance in neighbours]
    assert sum(is_related) > 0.95 * len(is_related) > 300


def test_packing_is_deterministic_under_ties_and_repartitioning(spark, frame):
    rows = [(doc_id, generate_text(doc_id % 3, 20)) for doc_id in range(90)]
    expected = rows_of(
        pack_documents(frame(rows, DOCS_SCHEMA), WORD_TOKENIZER_PATH, 1, 100, 9000)
    )
    with many_partitions(spark, 7):
        actual_df = pack_documents(
            frame(rows[::-1], DOCS_SCHEMA).repartition(5),
            WORD_TOKENIZER_PATH,
            1,
            100,
            9000,
        )
        assert rows_of(actual_df) == expected


def test_handles_null_ids_duplicate_rows_and_column_collisions(frame):
    rows = [(None, "a", 5, 5), (3, None, None, 6), (3, None, None, 6)]
    pieces_df = pack_documents(
        frame(rows, f"{DOCS_SCHEMA}, shard long, offset long"), WORD_TOKENIZER_PATH, 1
    )
    assert rows_of(pieces_df, "offset", "doc_id", "length") == [
        (0, 3, 1),
        (1, 3, 1),
        (2, None, 2),
    ]


def test_empty_input_returns_no_rows(frame):
    assert rows_of(pack_documents(frame([], DOCS_SCHEMA), WORD_TOKENIZER_PATH, 1)) == []


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [1] * 3 + [0] * 5), (12, [1] * 4)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(frame, documents, last):
    docs_df = frame([(doc_id, "") for doc_id in range(documents)], DOCS_SCHEMA)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, WORD_TOKENIZER_PATH, 1, 8), pad_id=0, window=8
    )
    ids = [np.frombuffer(row[-1], "<u4").tolist() for row in rows_of(sequences_df)]
    assert ids == [[1] * 8, last]


def test_query_checksums_match_reference_token_ids(spark, table_folder):
    data_dir = table_folder("sf0.001")
    ids = reference_token_ids(
        rows_of(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    pieces = queries.packed_pieces(spark, data_dir).toArrow()
    for doc_id, start, length, checksum, doc_tokens, *_ in rows_of(pieces):
        assert doc_tokens == len(ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
    *full_lengths, last_length = sequence_lengths(pieces)
    assert set(full_lengths) == {2048}
    assert sum(full_lengths) + last_length == sum(map(len, ids.values()))
