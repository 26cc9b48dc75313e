"""Rating reports by movie and genre.

Ratings are pre-aggregated by movie and user before any aggregation or join on movie alone, which
avoids data skew on popular movies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets.movies import with_genre
from reelmark.datasets.ratings import MIN_LIKED_RATING, filter_finite_ratings
from reelmark.functions.logic import null_to_zero
from reelmark.functions.text import fill_unknown
from reelmark.functions.times import month_key, month_number, month_start, week_start
from reelmark.operators.keys import skew_join
from reelmark.operators.ranking import top_k, with_position
from reelmark.runtime.scratch import Scratch


def get_first_and_latest_ratings(facts: DataFrame) -> DataFrame:
    """Return one row per user and movie with the first and latest rating."""
    by_user_movie = filter_finite_ratings(facts).groupBy("user_id", "item_id")
    return by_user_movie.agg(
        F.max_by("rating", "rated_at").alias("rating"),
        F.max("rated_at").alias("rated_at"),
        F.min_by("rating", "rated_at").alias("first_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.count("*").alias("times_rated"),
    )


def rating_summary(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating statistics for every movie in ``movies``, including unrated ones."""
    ratings = filter_finite_ratings(facts)
    audience_stats = ratings.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.max("rated_at").alias("last_rated_at"),
    )
    metrics = _rating_distribution(ratings).join(audience_stats, "item_id")
    return movies.join(metrics, "item_id", "left").select(
        "item_id",
        "movie_title",
        null_to_zero("rating_count"),
        null_to_zero("user_count"),
        "mean_rating",
        "median_rating",
        "liked_share",
        "last_rated_at",
    )


def best_per_genre(
    facts: DataFrame, movies: DataFrame, top: int = 10, min_users: int = 5
) -> DataFrame:
    """Rank each genre's movies by the mean of their users' latest ratings."""
    by_movie = get_first_and_latest_ratings(facts).groupBy("item_id")
    stats = by_movie.agg(
        F.count("*").alias("user_count"), F.avg("rating").alias("mean_rating")
    )
    eligible_df = stats.where(F.col("user_count") >= min_users).join(movies, "item_id")
    eligible_df = eligible_df.withColumn("genre", fill_unknown(F.col("primary_genre")))
    # Round so that floating-point summation order cannot break ties between equal means.
    order_by = [F.round("mean_rating", 9).desc(), F.desc("user_count"), "item_id"]
    return top_k(eligible_df, ["genre"], order_by, top).select(
        "genre", "rank_no", "item_id", "movie_title", "user_count", "mean_rating"
    )


def genre_trend(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's rating count, share and mean rating per calendar month."""
    month = month_start(F.col("rated_at")).alias("month")
    monthly = with_genre(filter_finite_ratings(facts), movies).groupBy("genre", month)
    monthly = monthly.agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("rating").alias("rating_sum"),
    )
    count = F.col("rating_count")
    total = F.col("rating_sum")
    genre_window = Window.partitionBy("genre").orderBy(month_number(F.col("month")))
    prev_month = genre_window.rangeBetween(-1, -1)
    last_3_months = genre_window.rangeBetween(-2, 0)
    return monthly.select(
        "genre",
        month_key(F.col("month")).alias("month_key"),
        "rating_count",
        "user_count",
        (total / count).alias("mean_rating"),
        (count / F.sum(count).over(Window.partitionBy("month"))).alias("month_share"),
        F.coalesce(F.sum(count).over(prev_month), F.lit(0)).alias("previous_count"),
        (F.sum(total).over(last_3_months) / F.sum(count).over(last_3_months)).alias(
            "rolling_mean"
        ),
    )


def trending(facts: DataFrame, movies: DataFrame, top: int = 10) -> DataFrame:
    """Return each week's top movies by week-over-week growth in distinct users."""
    weekly = facts.groupBy(
        week_start(F.col("rated_at")).alias("week_start"), "item_id"
    ).agg(F.count_distinct("user_id").alias("user_count"))
    movie_window = Window.partitionBy("item_id").orderBy(F.unix_date("week_start"))
    prev_week_count = F.sum("user_count").over(movie_window.rangeBetween(-7, -7))
    growth = (
        weekly.withColumn("previous_count", F.coalesce(prev_week_count, F.lit(0)))
        .withColumn("gain", F.col("user_count") - F.col("previous_count"))
        .where(F.col("gain") > 0)
    )
    ranked = top_k(
        growth, ["week_start"], [F.desc("gain"), F.desc("user_count"), "item_id"], top
    )
    return ranked.join(movies, "item_id", "left").select(
        "week_start",
        "rank_no",
        "item_id",
        "movie_title",
        "user_count",
        "previous_count",
        "gain",
    )


def _rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute count, mean, exact median and liked share from each movie's rating histogram.

    Ratings may be continuous, so even a single movie's histogram is range-partitioned for sorting.
    """
    scratch = Scratch(ratings.sparkSession)
    rating = F.col("rating")
    count = F.col("count")
    position = F.col("position")
    histogram = ratings.groupBy("item_id", "rating").count()
    histogram = with_position(
        histogram, ["item_id"], ["rating"], scratch, weight="count"
    )
    liked_count = F.when(rating >= MIN_LIKED_RATING, count).otherwise(0)
    totals = histogram.groupBy("item_id").agg(
        F.sum(count).alias("rating_count"),
        (F.sum(rating * count) / F.sum(count)).alias("mean_rating"),
        (F.sum(liked_count) / F.sum(count)).alias("liked_share"),
    )
    joined_df = skew_join(
        histogram, totals.select("item_id", "rating_count"), "item_id"
    )
    is_median_bin = F.col("rating_count").between(2 * position, 2 * (position + count))
    # Stage the join: Spark won't split a skewed partition if the next aggregate could reuse it.
    median_bins = scratch.stage(
        joined_df.where(is_median_bin).select("item_id", "rating")
    )
    median = (F.min(rating) / 2 + F.max(rating) / 2).alias("median_rating")
    return totals.join(median_bins.groupBy("item_id").agg(median), "item_id")
