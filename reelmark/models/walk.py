"""Genre-seeded personalised PageRank (random walk with restart) on the user-movie like graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.datasets.ratings import get_distinct_likes
from reelmark.functions.logic import null_to_false
from reelmark.operators.edges import PartitionedEdges
from reelmark.runtime.scratch import Scratch


def compute_personalized_pagerank(
    facts: DataFrame,
    movies: DataFrame,
    genre: str,
    scratch: Scratch,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate a total score of 1 through the like graph, seeded from a genre's liked movies.

    Each iteration returns the fraction ``restart_prob`` of the score to the seed movies. The result
    is empty if the genre has no liked movies.
    """
    genre_movies = movies.where(F.col("primary_genre") == genre)
    edges = get_distinct_likes(facts).join(
        genre_movies.select("item_id", "primary_genre"), "item_id", "left"
    )
    is_seed = null_to_false(F.col("primary_genre") == genre).alias("is_start")
    edges = scratch.stage(edges.select("user_id", "item_id", is_seed))
    movie_aggs = [F.count("*").alias("like_count"), F.max("is_start").alias("is_start")]
    liked_movies = edges.groupBy("item_id").agg(*movie_aggs)
    edge_count, seed_count = liked_movies.agg(
        F.sum("like_count"), F.count_if("is_start")
    ).first()
    if not seed_count:
        return liked_movies.withColumn("score", F.lit(0.0)).limit(0)

    initial_score = F.when(F.col("is_start"), 1 / seed_count).otherwise(0.0)
    next_score = (1 - restart_prob) * F.col("score") + restart_prob * initial_score
    contrib = (F.col("score") / F.col("like_count")).alias("share")
    user_aggs = [F.count("*").alias("like_count"), F.avg("share").alias("share")]
    scores = liked_movies.withColumn("score", initial_score)
    with (
        PartitionedEdges(edges, "item_id", ["user_id"], edge_count) as by_movie,
        PartitionedEdges(
            edges, "user_id", ["item_id", "is_start"], edge_count
        ) as by_user,
    ):
        for _ in range(iterations):
            to_users = by_movie.join(
                scores.select("item_id", "like_count", contrib), "like_count"
            )
            to_movies = by_user.join(
                to_users.groupBy("user_id").agg(*user_aggs), "like_count"
            )
            incoming = to_movies.groupBy("item_id").agg(
                *movie_aggs, F.sum("share").alias("score")
            )
            scores = scratch.stage(incoming.withColumn("score", next_score))
    return scores
