"""Detect duplicate movies that the catalogue lists under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_zero
from reelmark.operators.graph import connected_components, build_edges_by_key
from reelmark.operators.keys import skew_join
from reelmark.runtime.scratch import Scratch


def find_duplicate_groups(
    movies: DataFrame, facts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Group movies that match transitively on IMDb URL, or on title and release date.

    Titles are compared in lower case. Each movie gets its group's minimum id, size and rating count.
    """
    with_url = movies.where(F.col("imdb_url") != "")
    with_title = movies.where(
        (F.col("movie_title") != "") & F.col("release_date").isNotNull()
    )
    with_title = with_title.withColumn("title", F.lower("movie_title"))
    edges = build_edges_by_key(with_url, "item_id", ["imdb_url"]).union(
        build_edges_by_key(with_title, "item_id", ["title", "release_date"])
    )
    components = connected_components(edges, scratch).withColumnRenamed(
        "high", "item_id"
    )
    members = movies.join(components, "item_id", "left").select(
        "item_id", F.coalesce("low", "item_id").alias("group_id")
    )
    rating_counts = members.join(facts.groupBy("item_id").count(), "item_id", "left")
    groups = rating_counts.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.sum(null_to_zero("count")).alias("group_ratings"),
    )
    return skew_join(members, groups, "group_id", "inner").select(
        "item_id", *groups.columns
    )
