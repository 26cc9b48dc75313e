"""Machine learning queries over the stored warehouse. Evaluation metrics are logged."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.datasets.ratings import filter_in_range_ratings
from reelmark.functions.logic import null_to_false
from reelmark.functions.text import empty_to_null
from reelmark.functions.times import timestamp
from reelmark.models import genres, ratings, segments
from reelmark.models.duplicates import find_duplicate_groups
from reelmark.models.recommendations import Recommender, count_hits
from reelmark.models.similarity import find_nearest_movies
from reelmark.models.walk import compute_personalized_pagerank
from reelmark.operators.ranking import top_k
from reelmark.queries.inputs import create_temp_lake, read_input, read_inputs
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently

# Ratings and releases on or after these cutoffs are held out for model evaluation.
HELD_OUT_RATINGS = datetime(1998, 3, 1)
HELD_OUT_RELEASES = datetime(1996, 1, 1)

log = logging.getLogger(__name__)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by item-item cosine similarity.

    Similarity is computed over the sets of users who liked each movie (rated it 4 or higher). A
    pair needs at least two such users in common.
    """
    return find_nearest_movies(
        read_input(spark, folder, "stored_ratings"), Scratch(spark)
    )


def duplicate_movie_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids that refer to the same movie and count the ratings in each group.

    Groups are the connected components of ids that share an IMDb URL, or a title and release date.
    """
    movies_df, ratings_df = read_inputs(
        spark, folder, "stored_movies", "stored_ratings"
    )
    return find_duplicate_groups(movies_df, ratings_df, Scratch(spark))


def bias_adjusted_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each movie, adjusting for user rating bias.

    Movie and user biases are fitted alternately for ten iterations. Each is regularized with the
    equivalent of ten average ratings, which shrinks movies with few ratings towards the mean.
    """
    ratings_df = read_input(spark, folder, "stored_ratings")
    return ratings.compute_adjusted_scores(
        filter_in_range_ratings(ratings_df), Scratch(spark)
    )


def genre_fan_walk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every liked movie with personalized PageRank seeded on dramas.

    Runs ten iterations of a random walk with restart on the user-movie graph of likes. Scores sum
    to 1.
    """
    ratings_df, movies_df = read_inputs(
        spark, folder, "stored_ratings", "stored_movies"
    )
    return compute_personalized_pagerank(ratings_df, movies_df, "Drama", Scratch(spark))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the held-out ratings with a model trained on earlier ratings.

    ``is_cold`` flags cold-start rows, where the user or movie has no training ratings and its bias
    is therefore unknown.
    """
    train_df, test_df = _split_by_time(
        filter_in_range_ratings(read_input(spark, folder, "stored_ratings"))
    )
    scratch = Scratch(spark)
    predictions_df = scratch.stage(ratings.predict(train_df, test_df, scratch))
    rmse = ratings.compute_prediction_error(predictions_df, train_df)
    log.info("prediction RMSE %s; with movie means %s", rmse.model, rmse.baseline)
    return predictions_df.select(
        "user_id", "item_id", "rated_at", "rating", "predicted", "is_cold"
    )


def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten catalogue movies per user, excluding any they rated in the training period."""
    ratings_df, movies_df = read_inputs(
        spark, folder, "stored_ratings", "stored_movies"
    )
    train_df, test_df = _split_by_time(ratings_df)
    scratch = Scratch(spark)
    recommender = Recommender(train_df, movies_df, scratch)
    recommendations_df, baseline_hits = run_concurrently(
        spark,
        lambda: scratch.stage(recommender.personal()),
        lambda: count_hits(recommender.popular(), test_df),
    )
    log.info(
        "%d hits; by popularity alone %d",
        count_hits(recommendations_df, test_df),
        baseline_hits,
    )
    return recommendations_df


def user_taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active users into five segments by the genres they rate.

    Active users have at least ten ratings of movies with a known genre. ``distance`` is the user's
    distance from the segment centroid. Segment sizes and centroids are published as a mart, and
    each segment's top genres are logged.
    """
    ratings_df, movies_df = read_inputs(
        spark, folder, "stored_ratings", "stored_movies"
    )
    scratch = Scratch(spark)
    assignments_df = segments.assign_segments(ratings_df, movies_df, scratch)
    centroids_df = (
        create_temp_lake(spark)
        .mart("segments")
        .replace(segments.describe_segments(assignments_df))
    )
    top_genres_df = top_k(centroids_df, ["segment"], [F.desc("mean_share"), "genre"], 3)
    for row in sorted(top_genres_df.drop("rank_no").collect()):
        log.info("segment %d of %d users: %s has a mean share of %.3f", *row)
    return segments.compute_segment_distances(assignments_df, centroids_df)


def infer_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Predict genres for unlabelled movies, and for held-out movies to evaluate accuracy."""
    movies_df, ratings_df = read_inputs(
        spark, folder, "stored_movies", "stored_ratings"
    )
    movies_df = movies_df.withColumn(
        "known_genre", empty_to_null(F.col("primary_genre"))
    )
    is_held_out = null_to_false(F.col("release_date") >= timestamp(HELD_OUT_RELEASES))
    is_target = F.col("known_genre").isNull() | is_held_out
    targets_df = movies_df.where(is_target).select("item_id", "known_genre")
    scratch = Scratch(spark)
    predictions_df = scratch.stage(
        genres.infer_genres(
            movies_df.where(~is_target), targets_df, ratings_df, scratch
        )
    )
    log.info(
        "genre accuracy on held-out movies: %s", genres.compute_accuracy(predictions_df)
    )
    return predictions_df


def _split_by_time(ratings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("rated_at") < timestamp(HELD_OUT_RATINGS)
    return ratings_df.where(is_train), ratings_df.where(~is_train)
