"""Cluster near-duplicate documents with an exact Jaccard similarity join on their shingle sets.

The join uses prefix filtering: two similar sets must share one of their rarest shingles. Each
prefix shingle is assigned a home, the cluster in which it occurs most often, and each set is routed
once to every home of its prefix. Sets with the same home are joined using a prefix tree.

A home that is too large for one task is first split into overlapping tiles, which merges a group of
near-duplicates in linear time. Homes are then reassigned among the resulting clusters, and every
set outside a home's own cluster is compared with all of that home's tiles. No link is missed, and
pairs within a cluster are never generated.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.llm.arrays import Ragged
from reelmark.llm.documents import select_id_and_text, compute_shard_count
from reelmark.llm.prefix_tree import OrderedSet, PrefixTree, merge_clusters
from reelmark.llm.shingles import build_ordered_sets
from reelmark.operators.graph import connected_components
from reelmark.operators.keys import skew_join
from reelmark.runtime.scratch import Scratch

SLAB_BYTES = 8 << 20
TILE_SHINGLES = 1 << 18
# Minimum weight of a set when sizing tiles, which bounds the number of sets per tile.
_MIN_WEIGHT = 256
_ROLES = ("stored", "probes")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    slab_bytes: int = SLAB_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each document.

    Two documents are linked if the Jaccard similarity of their ``shingle_size``-word shingle sets is
    at least ``threshold``. ``component_id`` is the minimum id in the connected component. Shingles
    are compared by 64-bit hash. ``slab_bytes`` and ``tile_shingles`` affect task size, not results.

    ``count_links`` adds ``n_links``, the number of other documents linked to each one. Clustering
    needs only enough links to connect each cluster; counting visits every link but shuffles none.

    Null texts and texts without words have no shingles or links. Texts may be of any length. Rows
    with a null id are dropped. Duplicate rows are preserved, and different texts with the same id
    can merge their clusters. Empty input returns no rows. Other columns are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or shingle_size < 1:
        raise ValueError("the threshold must lie in (0, 1] and the width be positive")
    texts = select_id_and_text(docs, id_col, text_col).where(F.isnotnull("doc_id"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with Scratch(docs.sparkSession) as scratch:
        doc_digests = scratch.stage(
            texts.withColumn("bytes", F.octet_length("text")).drop("text")
        )
        num_shards = compute_shard_count(doc_digests, F.col("bytes"), slab_bytes)
        sets = scratch.stage(build_ordered_sets(texts, shingle_size, ratio, num_shards))
        self_join = _PrefixTreeJoin(
            sets.where("prefix_size > 0"), ratio, tile_shingles, scratch
        )
        clusters = _with_cluster_label(
            sets.select("digest", "doc_id", "size"), self_join.classes()
        )

        has_words = F.col("size") > 0
        component = F.when(has_words, F.col("label")).otherwise(F.col("doc_id"))
        columns = [
            "doc_id",
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
        ]
        if count_links:
            copy_counts = scratch.stage(
                doc_digests.groupBy("digest").agg(F.count("*").alias("copies"))
            )
            clusters = clusters.join(copy_counts, "digest").join(
                self_join.link_counts(copy_counts), "doc_id", "left"
            )
            num_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
            columns.append(F.when(has_words, num_links).otherwise(0).alias("n_links"))
        assignments = doc_digests.join(clusters.drop("doc_id"), "digest").select(
            columns
        )
        return Scratch(docs.sparkSession).stage(assignments)


@dataclass(frozen=True)
class _PrefixTreeJoin:
    """Similarity self-join of ordered sets, each keyed by the minimum document id for its text."""

    sets: DataFrame
    ratio: Fraction
    tile_shingles: int
    scratch: Scratch

    def classes(self) -> DataFrame:
        """Return edges ``(high, low)`` from each linked set to the minimum id in its cluster."""
        merge_fn = partial(_merge_tile_clusters, self.ratio)

        def find_edges(routes: DataFrame, tiles: Column) -> DataFrame:
            return _apply_per_tile(
                routes.join(self.sets, "doc_id"), tiles, merge_fn, "high long, low long"
            )

        routes = self._routes(self.sets.withColumn("label", F.col("doc_id")))
        components = connected_components(
            find_edges(routes, _overlapping_tiles()), self.scratch
        )
        multi_tile_routes = routes.where("tiles > 1")
        if multi_tile_routes.isEmpty():
            return components
        routes = self._routes(
            _with_cluster_label(
                self.sets.join(multi_tile_routes, "doc_id", "semi"), components
            )
        )
        if routes.isEmpty():
            return components
        return connected_components(
            components.union(find_edges(routes, _grid_tiles())), self.scratch
        )

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        """Return ``(doc_id, links)``: each set's linked document count, excluding exact duplicates."""
        owned_shingles = F.collect_list("shingle").alias("owned")
        routes = self._routes(
            self.sets.withColumn("label", F.col("doc_id")), owned_shingles
        )
        routed_sets = routes.join(self.sets.join(copy_counts, "digest"), "doc_id")
        count_fn = partial(_count_tile_links, self.ratio)
        counts = _apply_per_tile(
            routed_sets, _grid_tiles(), count_fn, "doc_id long, links long"
        )
        return counts.groupBy("doc_id").agg(F.sum("links").alias("links"))

    def _routes(self, labelled_sets: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Route each set to the homes of its prefix shingles that occur in multiple clusters.

        ``tiles`` is the number of tiles needed for all sets in a home, and ``guest_tiles`` is the
        number needed for the sets outside the home's own cluster.
        """
        prefix = F.explode(F.slice("shingles", 1, F.col("prefix_size"))).alias(
            "shingle"
        )
        postings = labelled_sets.select("doc_id", "label", "size", prefix)
        shingle_counts = postings.groupBy("shingle", "label").count()
        top_cluster = F.min(F.struct(-F.col("count"), "label"))["label"].alias("home")
        homes = shingle_counts.groupBy("shingle").agg(
            top_cluster, F.count("*").alias("classes")
        )
        routed_postings = skew_join(
            postings, homes.where("classes > 1"), "shingle", "inner"
        )

        weight = F.greatest(F.max("size"), F.lit(_MIN_WEIGHT))
        load = F.least(weight / self.tile_shingles, F.lit(0.5)).alias("load")
        routes = self.scratch.stage(
            routed_postings.groupBy("doc_id", "label", "home").agg(load, *extra_aggs)
        )
        tile_counts = routes.groupBy("home").agg(
            F.ceil(F.sum("load")).alias("tiles"),
            F.ceil(F.sum(F.when(_is_outside_home_cluster(), F.col("load")))).alias(
                "guest_tiles"
            ),
        )
        return routes.join(self.scratch.stage(tile_counts), "home")


def _with_cluster_label(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, F.coalesce("low", "doc_id").alias("label"))


def _is_outside_home_cluster() -> Column:
    return F.col("label") != F.col("home")


def _tile_struct(
    row: Column, column: Column, is_stored: bool, is_probe: bool
) -> Column:
    return F.struct(
        row.cast("long").alias("row"),
        column.cast("long").alias("column"),
        F.lit(is_stored).alias("stored"),
        F.lit(is_probe).alias("probes"),
    )


def _hash_bucket(num_buckets_col: str, salt: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "home", salt), F.col(num_buckets_col))


def _generate_tiles(count: Column, tile: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), count - 1), tile)


def _overlapping_tiles() -> Column:
    """Hash a large home into tiles with two salts, so clusters found in different tiles connect."""
    num_salts = F.least("tiles", F.lit(2))
    return _generate_tiles(
        num_salts,
        lambda salt: _tile_struct(_hash_bucket("tiles", salt), salt, True, True),
    )


def _grid_tiles() -> Column:
    """Partition a home into a grid that pairs each out-of-cluster set with every set exactly once."""
    row = _hash_bucket("tiles", F.lit(0))
    column = _hash_bucket("guest_tiles", F.lit(1))
    stored_tiles = _generate_tiles(
        F.col("guest_tiles"), lambda i: _tile_struct(row, i, True, False)
    )
    probe_tiles = _generate_tiles(
        F.col("tiles"), lambda i: _tile_struct(i, column, False, True)
    )
    return F.when(
        _is_outside_home_cluster(), F.concat(stored_tiles, probe_tiles)
    ).otherwise(stored_tiles)


def _apply_per_tile(
    routed_sets: DataFrame,
    tiles: Column,
    tile_fn: Callable[[pa.Table], Mapping[int, int]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to the sets in each tile and return its key-value pairs as rows."""
    names = StructType.fromDDL(schema).names

    def process_tile(tile: pa.Table) -> pa.Table:
        result = tile_fn(tile)
        columns = result.keys(), result.values()
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    tiled_sets = routed_sets.select("*", F.inline(tiles)).drop(
        "digest", "load", "tiles", "guest_tiles"
    )
    return tiled_sets.groupBy("home", "row", "column").applyInArrow(
        process_tile, schema
    )


def _merge_tile_clusters(threshold: Fraction, tile: pa.Table) -> dict[int, int]:
    sets = _read_sets(tile, "shingles")
    stored_sets, probes = (
        list(compress(sets, tile[role].to_pylist())) for role in _ROLES
    )
    return merge_clusters(stored_sets, probes, threshold)


def _count_tile_links(threshold: Fraction, tile: pa.Table) -> Counter:
    """Count each link only at the home of its first shared shingle, to avoid double counting."""
    sets = _read_sets(tile, "shingles")
    owned_sets = _read_sets(tile, "owned")
    stored_mask, probe_mask = (tile[role].to_pylist() for role in _ROLES)
    copy_counts = dict(zip(tile["label"].to_pylist(), tile["copies"].to_pylist()))
    tree = PrefixTree(compress(sets, stored_mask), threshold)
    home = tile["home"][0].as_py()
    link_counts = Counter()
    for probe, owned_shingles in compress(zip(sets, owned_sets), probe_mask):
        for match in tree.matches(probe):
            first_shared = (probe.bits & match.bits).bit_length() - 1
            if match.label != probe.label and owned_shingles.bits >> first_shared & 1:
                link_counts[probe.label] += copy_counts[match.label]
                # The home's own set is never a probe, so count its links from the other endpoint.
                link_counts[home] += copy_counts[probe.label] * (match.label == home)
    return link_counts


def _read_sets(tile: pa.Table, column: str) -> list[OrderedSet]:
    """Rank the tile's shingles in the global order and encode each row of ``column`` as a bitset."""
    vocabulary, first_indices = np.unique(
        pc.list_flatten(tile["shingles"]), return_index=True
    )
    frequencies = pc.list_flatten(tile["frequencies"]).to_numpy()[first_indices]
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    shingles, offsets = Ragged.of_lists(tile[column].combine_chunks())
    shingle_ranks = Ragged(ranks[np.searchsorted(vocabulary, shingles)], offsets)
    sets = []
    for row, (size, label) in enumerate(
        zip(tile["size"].to_pylist(), tile["label"].to_pylist())
    ):
        mask = np.zeros(len(vocabulary), bool)
        mask[shingle_ranks.row(row)] = True
        sets.append(
            OrderedSet(int.from_bytes(np.packbits(mask).tobytes()), size, label)
        )
    return sets
