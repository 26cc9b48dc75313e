"""Repeated joins of a large edge table with changing per-key values, for iterative models."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.operators.keys import skew_join

ROWS_PER_SALT = 4096
ROWS_PER_PARTITION = 4_000_000


class PartitionedEdges:
    """Edges that are partitioned once and cached, so that each join shuffles only the values.

    A key gets one salt per ``ROWS_PER_SALT`` edges, which spreads a hot key across tasks and keeps
    an ordinary key in one partition. Lost partitions are recomputed from ``edges``, and the cache
    is released when the ``with`` block ends.
    """

    def __init__(
        self, edges: DataFrame, key: str, extra_cols: Sequence[str], edge_count: int
    ) -> None:
        self._key = key
        degrees = edges.groupBy(key).agg(F.count("*").alias("degree"))
        hot_keys = degrees.where(F.col("degree") > ROWS_PER_SALT)
        salt = F.coalesce(
            F.pmod(F.xxhash64(*edges.columns), _salt_count("degree")), F.lit(0)
        )
        salted = skew_join(edges, hot_keys, key).select(
            key, salt.alias("salt"), *extra_cols
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        partition_count = max(parallelism, math.ceil(edge_count / ROWS_PER_PARTITION))
        self._edges = salted.repartition(partition_count, key, "salt").persist()

    def __enter__(self) -> "PartitionedEdges":
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def join(self, df: DataFrame, degree_col: str) -> DataFrame:
        """Join each edge to its key's row in ``df``. ``degree_col`` holds the key's edge count."""
        salted = df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), _salt_count(degree_col) - 1))
        )
        return self._edges.join(
            salted.drop(degree_col).hint("shuffle_hash"), [self._key, "salt"]
        )


def _salt_count(degree_col: str) -> Column:
    return F.ceil(F.col(degree_col) / ROWS_PER_SALT)
