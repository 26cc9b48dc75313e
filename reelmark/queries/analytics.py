"""Analytical queries over the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmark.plans.reach import upsert_sketches
from reelmark.queries.inputs import create_temp_lake, read_input, read_inputs
from reelmark.reports import audience, movies

_MONTHS_SINCE_GO_LIVE = [
    *(date(1997, month, 1) for month in range(10, 13)),
    *(date(1998, month, 1) for month in range(1, 7)),
]


def ratings_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a month-partitioned mart of ratings joined to movies and point-in-time user versions.

    Each rating joins to the latest user version starting at or before it, falling back to the
    earliest version. ``in_period`` is false if the rating is outside that version's validity period.
    """
    enriched_df = audience.ratings_in_context(*_read_star_schema(spark, folder))
    table = create_temp_lake(spark).monthly_mart(
        "ratings_in_context", enriched_df.schema, "rated_at"
    )
    table.append(enriched_df)
    return table.read().select(enriched_df.columns)


def audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube ratings by genre, gender, age band and occupation, with exact distinct user counts.

    Attributes are as of the rating time. A rolled-up dimension shows ``ALL`` and sets its bit in
    ``rollup_level`` (8, 4, 2 and 1 respectively).
    """
    return audience.build_demographic_cube(*_read_star_schema(spark, folder))


def user_headcount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by occupation as of the first day of each month since go-live.

    Versions are selected by validity period rather than the current flag. If periods overlap, the
    later version is used.
    """
    return audience.count_users_by_occupation(
        read_input(spark, folder, "stored_users"), _MONTHS_SINCE_GO_LIVE
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly user retention by cohort.

    A user's cohort is the month of their first rating. Months with no active users are included.
    """
    return audience.retention(read_input(spark, folder, "stored_ratings"))


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than 30 minutes.

    Sessions are numbered per user and include start and end times, row count, distinct movie count
    and mean rating.
    """
    return audience.summarise_sessions(read_input(spark, folder, "stored_ratings"))


def approx_weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert weekly distinct-user sketches and use them to estimate reach over longer periods."""
    ratings_df = read_input(spark, folder, "stored_ratings")
    return audience.estimate_reach(upsert_sketches(create_temp_lake(spark), ratings_df))


def latest_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and latest rating for each user and movie."""
    return movies.get_first_and_latest_ratings(
        read_input(spark, folder, "stored_ratings")
    )


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the ratings of every movie in the catalogue.

    All finite ratings are included, even re-ratings. The median is exact, and ``liked_share`` is
    the fraction of ratings that are 4 or higher.
    """
    return movies.rating_summary(*_read_ratings_and_movies(spark, folder))


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten movies in each genre by mean rating.

    Only each user's latest rating of a movie is used, and a movie needs at least five users. Ties
    are broken by higher user count, then lower id.
    """
    return movies.best_per_genre(*_read_ratings_and_movies(spark, folder))


def genre_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly rating count, share and mean rating for each genre.

    ``previous_count`` is the count for the previous calendar month, and ``rolling_mean`` averages
    the ratings in a three-month window.
    """
    return movies.genre_trend(*_read_ratings_and_movies(spark, folder))


def weekly_trending_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each week's top ten movies by growth in distinct users.

    Growth is measured against the previous calendar week. Movies missing from the catalogue are
    included with a null title.
    """
    return movies.trending(*_read_ratings_and_movies(spark, folder))


def _read_star_schema(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_inputs(spark, folder, "stored_ratings", "stored_users", "stored_movies")


def _read_ratings_and_movies(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_inputs(spark, folder, "stored_ratings", "stored_movies")
