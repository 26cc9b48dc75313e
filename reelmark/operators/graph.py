"""Connected components by alternating star operations (Kiveris et al., SoCC 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.keys import skew_join
from reelmark.runtime.scratch import Scratch


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build ``(high, low)`` edges between the nodes that match on ``keys``.

    Each node is linked only to the minimum node of its group, so n matching rows give n - 1 edges.
    """
    bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("greatest")
    )
    joined = skew_join(
        df, bounds.where(F.col("low") < F.col("greatest")), list(keys), "inner"
    )
    return joined.select(F.col(node_col).alias("high"), "low").where(
        F.col("high") > F.col("low")
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rewrite ``(high, low)`` edges until each maps a node to the minimum node of its component.

    The number of edges never grows, and a chain of n nodes takes about log n iterations.
    """
    edges = scratch.stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, key="low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges, key="high"), "high", "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where("is_high = 1 AND edges > 1").isEmpty()
