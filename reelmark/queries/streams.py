"""Streaming queries that replay a full table in batches, restarting the job after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.operators.merge import EXPORTED_AT
from reelmark.queries.inputs import (
    create_temp_lake,
    read_ratings_with_month,
    read_input,
    read_inputs,
)
from reelmark.streaming import dimensions, lateness, ratings, totals
from reelmark.streaming.replay import replay
from reelmark.streaming.runner import MAX_FILES_PER_BATCH


def stream_ratings_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all source ratings into an empty silver table and return it.

    Duplicates are removed regardless of arrival delay, and no row is dropped for being late.
    """
    lake = create_temp_lake(spark)
    source_df = read_input(spark, data_dir, "raw_ratings")
    job = partial(ratings.stream_to_silver, lake)
    replay(source_df, F.col("received_at"), job, max_files=MAX_FILES_PER_BATCH)
    return read_ratings_with_month(lake.silver_ratings)


def stream_ratings_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and corrections into the stored fact table and return it.

    The most recently received rating is kept for each key, regardless of batch order.
    """
    source_df, stored_df = read_inputs(spark, data_dir, "raw_ratings", "stored_ratings")
    lake = create_temp_lake(spark, ratings=stored_df)
    job = partial(ratings.stream_to_gold, lake)
    replay(source_df, F.col("received_at"), job, max_files=MAX_FILES_PER_BATCH)
    return read_ratings_with_month(lake.gold_ratings)


def stream_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into a row count and watermark per week and return the final totals."""
    lake = create_temp_lake(spark)
    source_df = read_input(spark, data_dir, "raw_ratings")
    replay(source_df, F.col("received_at"), partial(totals.stream_weekly_totals, lake))
    return totals.weekly_totals(lake).read()


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streamed ratings against the watermark and report weekly watermarks and late counts.

    Each load covers one week of arrivals. Rows whose event time is after their arrival time are
    classified as ``future`` and must not advance the watermark.
    """
    lake = create_temp_lake(spark)
    source_df = read_input(spark, data_dir, "raw_ratings")
    replay(source_df, F.col("received_at"), partial(lateness.stream_split, lake))
    return lateness.build_lateness_report(lake)


def stream_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into daily rating counts and means per genre and return the final totals."""
    source_df, movies_df = read_inputs(spark, data_dir, "raw_ratings", "stored_movies")
    lake = create_temp_lake(spark)
    replay(
        source_df,
        F.col("received_at"),
        partial(totals.stream_genre_totals, lake, movies_df),
    )
    return totals.read_genre_activity(lake)


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of user occupations and zip codes from the stream of exports."""
    lake = create_temp_lake(spark)
    exports_df = read_input(spark, data_dir, "user_exports")
    replay(exports_df, F.col(EXPORTED_AT), partial(dimensions.stream_users, lake))
    return dimensions.user_history(lake).read()


def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movie exports, newest first, into the stored dimension and return it.

    Each movie keeps the values from its latest export, because the upsert never overwrites newer
    data with an older export.
    """
    exports_df, stored_df = read_inputs(
        spark, data_dir, "movie_exports", "stored_movies"
    )
    lake = create_temp_lake(spark, movies=stored_df)
    replay(
        exports_df,
        F.col(EXPORTED_AT),
        partial(dimensions.stream_movies, lake),
        newest_first=True,
    )
    return lake.gold_movies.read().select(schemas.MOVIES.names)
