"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm import byte_bpe, queries
from reelmark.llm.arrays import Ragged
from reelmark.llm.vocabulary import (
    SPLIT_PATTERN,
    WordCache,
    read_ranks,
    split_words,
    get_tokenizer_path,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of

RANKS_PATH = get_tokenizer_path(queries.BYTE_RANKS_FILE)


def build_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return build_reference_encoder(read_ranks(RANKS_PATH))


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.BpeCodec(read_ranks(RANKS_PATH))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(" \n\t  \u0085'stelaéß7!.漢😀", max_size=40), min_size=1))
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_lowest_rank_pair_first_with_random_ranks():
    rng = random.Random(3)
    multibyte = {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(70)}
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(multibyte), len(multibyte)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    sizes = [
        *range(1, 40),
        byte_bpe.MAX_RECURSIVE_WORD_BYTES,
        byte_bpe.MAX_RECURSIVE_WORD_BYTES + 1,
        700,
    ]
    words = ["".join(rng.choices("ab", k=size)) for size in sizes * 5]
    ids = byte_bpe.BpeCodec(ranks).encode(pa.array(words))
    assert ids.to_pylist() == list(map(build_reference_encoder(ranks), words))


def test_handles_edge_case_long_and_duplicate_rows_with_column_collisions(
    frame, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "a" * 50_001,
        " " * 3000,
    ]
    docs_df = frame(
        [(None, text, "taken") for text in texts], f"{DOCS_SCHEMA}, ids string"
    )
    encoded_df = docs_df.withColumn("ids", byte_bpe.encode("text", RANKS_PATH))
    result = encoded_df.withColumn("back", byte_bpe.decode("ids", RANKS_PATH)).toArrow()
    assert result["ids"].to_pylist() == [expected_ids(text or "") for text in texts]
    assert result["back"].to_pylist() == [(text or "").encode() for text in texts]


def test_decode_handles_null_empty_and_unknown_ids(frame, expected_ids):
    valid_ids = expected_ids("hi")
    id_lists = [None, [], valid_ids, [*valid_ids, 10**6], [*valid_ids, None], [-1]]
    ids_df = frame([(row,) for row in id_lists], "ids array<int>")
    decoded = ids_df.select(byte_bpe.decode("ids", RANKS_PATH)).toArrow()
    assert decoded[0].to_pylist() == [b"", b"", b"hi", None, None, None]


def test_empty_input_returns_no_rows(frame):
    assert (
        frame([], DOCS_SCHEMA).select(byte_bpe.encode("text", RANKS_PATH)).collect()
        == []
    )


def test_word_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode_words(words: list[str]) -> Ragged:
        cache_misses.extend(words)
        return Ragged.of_bytes(pa.array(words))

    cache = WordCache(encode_words, max_bytes=200)
    for text in ("a b b", "a c", "x" * 300, "a c"):
        assert cache.token_ids(split_words(pa.array([text]))).values.tolist() == list(
            text.encode()
        )
    assert cache_misses == ["a", " b", " c", "x" * 300, "a", " c"]


def test_query_digests_match_tiktoken_ids(spark, table_folder, expected_ids):
    data_dir = table_folder("sf0.001")
    expected = []
    for doc_id, text in rows_of(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.byte_bpe_round_trip(spark, data_dir)) == expected
