"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm import queries, queries_sql
from reelmark.llm.jaccard import cluster_near_duplicates
from reelmark.llm.prefix_tree import OrderedSet, PrefixTree, merge_clusters
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    many_partitions,
    generate_text,
)
from tests.support import rows_of


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    rows: list[tuple], threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def generate_near_duplicates(seed: int, num_docs: int) -> list[tuple]:
    """Generate documents by editing earlier ones, so many similarities are near the threshold."""
    rng = random.Random(seed)
    shared_suffix = generate_text(seed, 30).split()
    texts = [
        generate_text(seed + size, size).split() + shared_suffix
        for size in (5, 40, 70, 120)
    ]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = [f"w{rng.randrange(40)}"]
        texts.append(words)
    return list(zip(rng.sample(range(-(2**61), 2**61), num_docs), map(" ".join, texts)))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 255), st.integers(0, 2)), min_size=1, max_size=25
    ),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_search_matches_brute_force(specs, threshold):
    sets = [
        OrderedSet(bits, bits.bit_count() + num_unique, i)
        for i, (bits, num_unique) in enumerate(specs)
    ]
    tree = PrefixTree(sets, threshold)
    for probe in sets:
        overlaps = [(probe.bits & other.bits).bit_count() for other in sets]
        expected = [
            s
            for s, n in zip(sets, overlaps)
            if n >= threshold * (probe.size + s.size - n)
        ]
        assert sorted(tree.matches(probe)) == sorted(expected)


def test_prefix_tree_prunes_subtrees_below_threshold():
    sets = [
        OrderedSet(0xFFFFFFFF << 8 | tail, 32 + tail.bit_count(), tail)
        for tail in range(256)
    ]
    visited = []
    matches = PrefixTree(sets, Fraction(4, 5)).matches(
        OrderedSet(0xFFFFFFFF << 40 | 0xFF, 40, -1),
        lambda *leaf_range: visited.append(leaf_range),
    )
    assert list(matches) == []
    assert visited == [(0, 256)]


def test_merge_clusters_emits_one_edge_per_near_duplicate():
    sets = [
        OrderedSet((1 << 2000) - 1 - (1 << unset_bit), 2000, unset_bit)
        for unset_bit in range(2000)
    ]
    assert merge_clusters(sets, sets, Fraction(4, 5)) == dict.fromkeys(
        range(1, 2000), 0
    )


@pytest.mark.parametrize(
    ("seed", "percent", "width", "tile_shingles"),
    [(1, 80, 5, 1 << 18), (2, 80, 5, 2048), (3, 90, 3, 1024)],
)
def test_clusters_match_brute_force_regardless_of_partitioning(
    spark, frame, seed, percent, width, tile_shingles
):
    rows = generate_near_duplicates(seed, 240)
    docs_df = frame(rows, DOCS_SCHEMA).repartition(3)
    with many_partitions(spark, 5):
        clusters_df = cluster_near_duplicates(
            docs_df,
            percent / 100,
            width,
            slab_bytes=30_000,
            tile_shingles=tile_shingles,
        )
        expected = brute_force_clusters(rows, percent, width)
        assert rows_of(clusters_df) == expected
    assert 10 < len({label for _, _, label in expected}) < 200


def test_counts_each_link_once(frame):
    rows = [*generate_near_duplicates(4, 200), (1, ""), (2, "")]
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sum(
                5 * len(left & right) >= 4 * len(left | right) > 0
                for right in shingles.values()
            ),
        )
        for doc_id, left in sorted(shingles.items())
    ]
    clusters_df = cluster_near_duplicates(
        frame(rows, DOCS_SCHEMA), count_links=True, tile_shingles=8192
    )
    assert rows_of(clusters_df, "doc_id", "n_links") == [
        (doc_id, max(n - 1, 0)) for doc_id, n in expected
    ]


def test_similarity_threshold_is_inclusive(frame):
    words = [f"w{i}" for i in range(15)]
    rows = [
        (1, " ".join(words[:14])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
    ]
    clusters_df = cluster_near_duplicates(frame(rows, DOCS_SCHEMA))
    assert rows_of(clusters_df) == [(1, 10, 1), (2, 8, 1), (3, 8, 3)]


def test_handles_edge_case_and_long_texts(frame):
    long_text = generate_text(4, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB\n",
        "É b",
        "é b",
        long_text,
        f"{long_text} end",
        "z" * 10**6,
    ]
    rows = list(enumerate(texts))
    assert rows_of(
        cluster_near_duplicates(frame(rows, DOCS_SCHEMA))
    ) == brute_force_clusters(rows)


def test_handles_null_ids_duplicate_rows_and_column_collisions(frame):
    rows = [
        (None, "a b", 1, "x"),
        (7, "a b", 2, None),
        (7, "a b", 2, None),
        (9, "A B", None, "y"),
    ]
    docs_df = frame(rows, "key long, body string, doc_id long, digest string")
    clusters_df = cluster_near_duplicates(docs_df, id_col="key", text_col="body")
    assert rows_of(clusters_df) == [(7, 1, 7), (7, 1, 7), (9, 1, 7)]


def test_empty_input_returns_no_rows(frame):
    assert rows_of(cluster_near_duplicates(frame([], DOCS_SCHEMA))) == []


def test_query_matches_reference_sql(spark, table_folder):
    data_dir = table_folder("sf0.001")
    result_df = queries.near_duplicates(spark, data_dir)
    assert_matches_corpus_sql(
        result_df, data_dir, "documents", queries_sql.NEAR_DUPLICATES
    )
