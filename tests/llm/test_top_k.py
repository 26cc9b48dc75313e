"""Test top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from reelmark.llm import queries, queries_sql
from reelmark.llm.top_k import SortedLists, quantize, top_k_search
from tests.llm.support import assert_matches_corpus_sql
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [1, 200, 500_000_000])
def test_matches_brute_force_with_ties_and_large_scores(frame, spread):
    rng = random.Random(spread)
    rows = [
        (
            vec_id,
            [rng.randint(-spread, spread) for _ in range(rng.choice([0, 5, 6, 6, 6]))],
        )
        for vec_id in range(-20, 280)
    ]
    rows += [(vec_id, rows[1][1]) for vec_id in range(300, 450)]
    query_rows = rows[::9]
    result_df = top_k_search(
        frame(rows, VECTORS_SCHEMA),
        frame(query_rows, VECTORS_SCHEMA),
        5,
        tile_components=1000,
    )
    assert rows_of(result_df) == brute_force_top_k(rows, query_rows, 5)


def test_scan_stops_early_when_remaining_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(0, 10, (4000, 8))
    vectors[[5, 77, 300]] += 100
    query_vectors = np.ones((1, 8), np.int64)
    top_k_mask, depths = SortedLists(vectors).leaders(
        query_vectors, np.ones((1, 4000), bool), 3
    )
    assert np.flatnonzero(top_k_mask).tolist() == [5, 77, 300]
    assert depths.tolist() == [500]


def test_ignores_invalid_vectors(frame):
    valid_rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)]
    floats_df = frame(rows, "vec_id long, embedding array<double>")
    vectors_df = floats_df.withColumn("embedding", quantize("embedding", 256))
    assert rows_of(top_k_search(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 32512),
        (2, 1, 1, 32512),
    ]


def test_handles_duplicates_column_collisions_and_self_matches(frame):
    rows = [(1, [2], 9, "a"), (1, [2], 9, "a"), (2, [3], None, None)]
    vectors_df = frame(rows, f"{VECTORS_SCHEMA}, score long, shard string")
    expected = [(1, 1, 2, 6), (2, 1, 1, 6), (2, 2, 1, 6)]
    assert rows_of(top_k_search(vectors_df, vectors_df, 3)) == expected
    with_self_matches_df = top_k_search(vectors_df, vectors_df, 1, skip_own=False)
    assert rows_of(with_self_matches_df) == [(1, 1, 2, 6), (2, 1, 2, 9)]


def test_empty_tables(frame):
    empty_df = frame([], VECTORS_SCHEMA)
    one_row_df = frame([(1, [1])], VECTORS_SCHEMA)
    assert (
        rows_of(top_k_search(empty_df, one_row_df, 5))
        == rows_of(top_k_search(one_row_df, empty_df, 5))
        == []
    )


def test_query_matches_reference_sql(spark, table_folder):
    folder = table_folder("sf0.1")
    result_df = queries.nearest_embeddings(spark, folder)
    assert_matches_corpus_sql(
        result_df, folder, "embeddings", queries_sql.NEAREST_EMBEDDINGS
    )
