"""Running aggregates of the ratings stream, published after every micro-batch."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark import schemas
from reelmark.datasets.movies import with_genre
from reelmark.datasets.ratings import (
    distinct_ratings,
    filter_finite_ratings,
    get_valid_ratings,
)
from reelmark.functions.times import week_start
from reelmark.plans.increments import find_new_rows
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import session_settings
from reelmark.schemas import BIGINT, DATE, DOUBLE, TEXT, TIME, columns
from reelmark.sources.lake import Lake
from reelmark.sources.tables import SnapshotTable
from reelmark.streaming.runner import CheckpointedStream

_WEEKLY_STATS_SCHEMA = columns(
    week_start=DATE, week_end=DATE, row_count=BIGINT, max_rated_at=TIME
)
_GENRE_TOTALS_SCHEMA = columns(
    rated_date=DATE, genre=TEXT, rating_count=BIGINT, rating_sum=DOUBLE
)

# Valid timestamps span fewer than 3,600 weeks and tasks aggregate before the shuffle, so the weekly
# state is tiny at any volume. More partitions would only add state files to commit.
_WEEKLY_STATE_PARTITIONS = 4


def stream_weekly_totals(lake: Lake, stream: CheckpointedStream) -> StreamingQuery:
    """Maintain weekly row counts and max event times. With no watermark, late rows always count."""
    by_week = get_valid_ratings(stream.rows).groupBy(
        week_start(F.col("rated_at")).alias("week_start")
    )
    totals_df = by_week.agg(
        F.count("*").alias("row_count"), F.max("rated_at").alias("max_rated_at")
    )
    totals_df = totals_df.withColumn("week_end", F.date_add("week_start", 7))
    shuffle_conf = {"spark.sql.shuffle.partitions": str(_WEEKLY_STATE_PARTITIONS)}
    with session_settings(stream.rows.sparkSession, shuffle_conf):
        return replace(stream, rows=totals_df).start(
            weekly_totals(lake).replace, output_mode="complete"
        )


def weekly_totals(lake: Lake) -> SnapshotTable:
    """Return the table that :func:`stream_weekly_totals` publishes."""
    return lake.mart("weekly_totals", _WEEKLY_STATS_SCHEMA)


def stream_genre_totals(
    lake: Lake, movies: DataFrame, stream: CheckpointedStream
) -> StreamingQuery:
    """Aggregate finite ratings by day and genre, counting each distinct rating once."""
    totals_table = _get_genre_totals_table(lake)
    processed_table = lake.monthly_mart(
        "genre_totals_counted", schemas.RATINGS, "rated_at"
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with Scratch(lake.spark) as scratch:
            ratings_df = scratch.stage(
                filter_finite_ratings(distinct_ratings(batch_df))
            )
            new_df = scratch.stage(find_new_rows(processed_table, ratings_df))
            # Write the totals first, labelled with the load ID. A replay that finds this label
            # only needs to record the rows as processed.
            if totals_table.label() != load_id:
                totals_table.replace(
                    _add_ratings_to_totals(
                        totals_table.read(), with_genre(new_df, movies)
                    ),
                    load_id,
                )
            processed_table.append(new_df)

    return stream.start(process_batch)


def read_genre_activity(lake: Lake) -> DataFrame:
    """Return the published count and mean of ratings per day and genre."""
    mean_rating = F.col("rating_sum") / F.col("rating_count")
    return (
        _get_genre_totals_table(lake)
        .read()
        .withColumn("mean_rating", mean_rating)
        .drop("rating_sum")
    )


def _get_genre_totals_table(lake: Lake) -> SnapshotTable:
    return lake.mart("genre_totals", _GENRE_TOTALS_SCHEMA)


def _add_ratings_to_totals(totals_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    increments_df = ratings_df.select(
        F.col("rated_at").cast("date").alias("rated_date"),
        "genre",
        F.lit(1).alias("rating_count"),
        F.col("rating").alias("rating_sum"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("rating_count", "rating_sum"))
    return (
        totals_df.unionByName(increments_df)
        .groupBy("rated_date", "genre")
        .agg(*sum_exprs)
    )
