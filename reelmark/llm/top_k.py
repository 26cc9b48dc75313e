"""Exact top-k inner-product search without random access (Fagin, Lotem and Naor, PODS 2001).

Vectors are partitioned into shards and queries into blocks, and each task processes a shard-block
pair. It sorts the shard by every dimension and scans these lists in order, keeping a lower and an
upper bound on each score. A query stops once no other candidate can enter its top k, whose exact
scores are then computed. Spark merges the top-k results of all shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.llm.arrays import Ragged
from reelmark.llm.workers import ship_library

TILE_COMPONENTS = 1 << 19
_QUERIES_PER_BATCH = 64
# The inner product of two vectors below this squared norm fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``, or to null if x is not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own: bool = True,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's k largest inner products.

    Both tables hold ids and integer vectors; other columns are ignored. Ties go to the smaller id.
    ``skip_own`` excludes rows with the same id as the query. Shorter vectors are zero-padded. A row
    is dropped if its id, its vector or a component is null, or if its scores could overflow 64
    bits. Duplicate vector rows are separate candidates, while queries are deduplicated by id,
    keeping the lexicographically smallest vector. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library()
    vectors = _filter_valid_vectors(vectors, id_col, vector_col).toDF(
        "vec_id", "vector"
    )
    queries = _filter_valid_vectors(queries, id_col, vector_col).toDF(
        "query_id", "query"
    )
    queries = queries.groupBy("query_id").agg(F.min("query").alias("query"))
    shard_id, all_shard_ids = _assign_shards(vectors, "vector", tile_components)
    block_id, all_block_ids = _assign_shards(queries, "query", tile_components)
    shards = vectors.select("*", shard_id.alias("shard"), all_block_ids.alias("block"))
    blocks = queries.select("*", all_shard_ids.alias("shard"), block_id.alias("block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, skip_own)

    tiles = shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
    candidates = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


class SortedLists:
    """A shard indexed as descending (row, value) lists for each dimension and its negation."""

    def __init__(self, vectors: np.ndarray) -> None:
        signed = np.hstack([vectors, -vectors])
        self._rows = np.argsort(-signed, axis=0)
        self._values = np.take_along_axis(signed, self._rows, axis=0)

    def leaders(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of each query's top k allowed rows, and each query's scan depth.

        To break ties, bounds are multiplied by the row count and the row index is subtracted.
        """
        n_rows, n_lists = self._values.shape
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        score_bound = weights.sum(axis=1).max() * float(
            np.abs(self._values).max(initial=0)
        )
        exact_dtype = float if (score_bound + 1) * n_rows < 2**53 else object
        weights = weights.astype(exact_dtype) * n_rows
        values = self._values.astype(exact_dtype)

        # An unread entry is bounded below by its list's minimum and above by the last value read.
        min_values = np.tile(values[-1], (n_rows, 1))
        is_candidate = allowed.copy()
        depths = np.zeros(len(queries), int)
        for start, stop in _iter_scan_ranges(n_rows):
            active = np.flatnonzero(is_candidate.sum(axis=1) > k)
            if not len(active):
                break
            min_values[self._rows[start:stop], np.arange(n_lists)] = values[start:stop]
            rows = np.flatnonzero(is_candidate[active].any(axis=0))
            mask = is_candidate[active][:, rows]
            lower = np.where(
                mask, weights[active] @ min_values[rows].T - rows, -math.inf
            )
            upper = (
                weights[active] @ np.maximum(min_values[rows], values[stop - 1]).T
                - rows
            )
            kth_lower = np.partition(lower, -k, axis=1)[:, [-k]]
            is_candidate[np.ix_(active, rows)] = mask & (upper >= kth_lower)
            depths[active] = stop
        return is_candidate, depths


def _iter_scan_ranges(size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges covering an eighth of the lists, then three quarters of the rest each round."""
    start, stop = 0, math.ceil(size / 8)
    while start < size:
        yield start, stop
        start, stop = stop, size - (size - stop) // 4


def _search_tile(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    if len(vec_ids) and len(query_ids):
        vectors, queries = _to_matrices(shard["vector"], block["query"])
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            allowed = (query_ids[batch, None] != vec_ids) | (not skip_own)
            query_rows, vec_rows = np.nonzero(
                sorted_lists.leaders(queries[batch], allowed, k)[0]
            )
            scores = (queries[batch][query_rows] * vectors[vec_rows]).sum(axis=1)
            results.append(
                np.stack([query_ids[batch][query_rows], vec_ids[vec_rows], scores])
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    arrays = [Ragged.of_lists(column.combine_chunks()) for column in columns]
    width = max(array.lengths.max() for array in arrays)
    for array in arrays:
        matrix = np.zeros((array.count, width), np.int64)
        matrix[np.arange(width) < array.lengths[:, None]] = array.values
        yield matrix


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.toDF("id", "vector").where(
        F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM)
    )


def _assign_shards(
    df: DataFrame, vector_col: str, tile_components: int
) -> tuple[Column, Column]:
    """Return a column of each row's shard id, and a column that explodes to all shard ids."""
    n_components = df.agg(F.sum(F.greatest(F.size(vector_col), F.lit(32)))).first()[0]
    n_shards = math.ceil((n_components or 1) / tile_components)
    all_shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1)))
    return F.pmod(F.xxhash64(*df.columns), n_shards), all_shard_ids
