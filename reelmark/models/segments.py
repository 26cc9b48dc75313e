"""Audience segments: k-means on the share of each genre in a user's ratings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.operators.keys import skew_join
from reelmark.operators.ranking import top_k, with_position
from reelmark.runtime.scratch import Scratch
from reelmark.schemas import columns

_SEED = 7


def assign_segments(
    facts: DataFrame,
    movies: DataFrame,
    scratch: Scratch,
    segments: int = 5,
    min_rows: int = 10,
) -> DataFrame:
    """Return each active user's ``row_count``, genre ``profile`` and ``segment``."""
    genres = movies.select("item_id", F.col("primary_genre").alias("genre")).where(
        "genre != ''"
    )
    vocab = scratch.stage(
        with_position(genres.select("genre").distinct(), [], ["genre"], scratch)
    )
    profiles = scratch.stage(_build_genre_profiles(facts, genres, vocab, min_rows))
    if profiles.isEmpty():
        return profiles.drop("axes").withColumn("segment", F.lit(0))

    features = scratch.stage(
        profiles.withColumn("features", _build_feature_vector(vocab.count())).drop(
            "axes"
        )
    )
    model = KMeans(k=segments, seed=_SEED, predictionCol="segment", tol=0.002).fit(
        features
    )
    return _fill_empty_segments(
        scratch.stage(model.transform(features).drop("features")), segments
    )


def describe_segments(members: DataFrame) -> DataFrame:
    """Return each segment's size and mean share of each genre."""
    sizes = members.groupBy("segment").agg(F.count("*").alias("segment_size"))
    totals = (
        members.select("segment", F.inline("profile"))
        .groupBy("segment", "genre")
        .sum("share")
    )
    mean_share = (F.col("sum(share)") / F.col("segment_size")).alias("mean_share")
    return totals.join(sizes, "segment").select(
        "segment", "segment_size", "genre", mean_share
    )


def compute_segment_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each user's Euclidean distance from the centroid of their segment."""
    share, mean = F.col("share"), F.col("mean_share")
    shares = members.select("user_id", "row_count", "segment", F.inline("profile"))
    # Profiles are sparse: start from the centroid's squared norm and correct for the rated genres.
    norms = centroids.groupBy("segment").agg(F.sum(mean * mean).alias("norm"))
    corrections = (
        shares.join(centroids, ["segment", "genre"])
        .groupBy("user_id", "row_count", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
    )
    distance = F.sqrt(F.greatest(F.col("norm") + F.col("correction"), F.lit(0.0)))
    return skew_join(corrections, norms, "segment", "inner").select(
        "user_id", "row_count", "segment", distance.alias("distance")
    )


def _build_genre_profiles(
    facts: DataFrame, genres: DataFrame, vocab: DataFrame, min_rows: int
) -> DataFrame:
    counts = facts.join(genres, "item_id").groupBy("user_id", "genre").count()
    users = counts.join(vocab, "genre").groupBy("user_id")
    users = users.agg(
        F.sum("count").alias("row_count"),
        F.sort_array(F.collect_list(F.struct("genre", "count", "position"))).alias(
            "counts"
        ),
    )
    profile = F.transform(
        "counts",
        lambda entry: F.struct(
            entry["genre"].alias("genre"),
            (entry["count"] / F.col("row_count")).alias("share"),
        ),
    )
    active_users = users.where(F.col("row_count") >= min_rows)
    feature_indices = F.col("counts.position").alias("axes")
    return active_users.select(
        "user_id", "row_count", profile.alias("profile"), feature_indices
    )


def _build_feature_vector(genre_count: int) -> Column:
    """Build a sparse vector over all genres. Parsing JSON is the only way to avoid a Python UDF."""
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(genre_count).alias("size"),
        F.col("axes").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    vector_json = F.to_json(F.struct(sparse.alias("vector")))
    return F.from_json(vector_json, columns(vector=VectorUDT()))["vector"]


def _fill_empty_segments(members: DataFrame, segments: int) -> DataFrame:
    """Fill each empty segment by reassigning a distinct profile from a segment that has several."""
    profile_hash = F.xxhash64("profile")
    distinct_profiles = members.select("segment", profile_hash.alias("kind")).distinct()
    samples = top_k(distinct_profiles, ["segment"], ["kind"], segments).collect()
    empty_ids = sorted(set(range(segments)) - {row.segment for row in samples})
    spare_hashes = sorted(row.kind for row in samples if row.rank_no > 1)
    overrides = [
        F.when(profile_hash == h, segment)
        for h, segment in zip(spare_hashes, empty_ids)
    ]
    return members.withColumn("segment", F.coalesce(*overrides, "segment"))
