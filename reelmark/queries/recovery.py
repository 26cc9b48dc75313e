"""Backfill, restart and repair queries for a warehouse that is out of sync with its source."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets.ratings import corrected_ratings
from reelmark.datasets.users import USER_ATTRIBUTES
from reelmark.functions.logic import null_to_false, null_to_zero
from reelmark.functions.times import parse_timestamp, timestamp
from reelmark.operators.cleaning import union_all
from reelmark.plans import backlog, repairs, silver, summary
from reelmark.queries.inputs import (
    BACKLOG_END,
    DUE_WEEK,
    RUN_TIME,
    create_temp_lake,
    read_ratings_with_month,
    read_input,
    read_inputs,
)
from reelmark.reports.ledger import compare_rating_loads
from reelmark.runtime.scratch import Scratch
from reelmark.schedule import GO_LIVE, WEEK, RunWindow
from reelmark.sources.lake import Lake
from reelmark.sources.ledger import LoadLedger


def ratings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and gold from scratch and return row counts for the initial and weekly loads.

    Returns one row per non-empty load, identified by its window end. Gold receives fewer rows than
    silver when a key has conflicting ratings.
    """
    lake = create_temp_lake(spark)
    source_df = read_input(spark, data_dir, "raw_ratings")
    backlog.backfill_ratings(lake, source_df, GO_LIVE, BACKLOG_END, RUN_TIME)
    return compare_rating_loads(lake.ledger.read())


def ratings_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every week since the gold watermark and return the fact table.

    Rows written past the watermark by an interrupted load are overwritten, not duplicated.
    """
    raw_df, stored_df, ledger_df = read_inputs(
        spark, data_dir, "raw_ratings", "stored_ratings", "load_ledger"
    )
    lake = create_temp_lake(spark, ratings=stored_df, ledger=ledger_df)
    backlog.catch_up_ratings(lake, raw_df, BACKLOG_END, RUN_TIME)
    return read_ratings_with_month(lake.gold_ratings)


def ratings_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery during the first three silver loads and check the ledger against the table.

    The second load writes its data, fails on the ledger append and is retried. The third is rerun
    after it succeeds to check idempotency.
    """
    lake = create_temp_lake(spark)
    source_df = read_input(spark, data_dir, "raw_ratings")
    first_week = RunWindow.week(GO_LIVE)
    second_week = RunWindow.week(GO_LIVE + WEEK)
    silver.load_ratings(lake, source_df, RunWindow.initial(), GO_LIVE)
    with suppress(_LedgerOutageError):
        silver.load_ratings(
            _LakeWithFailingLedger(spark, lake.root),
            source_df,
            first_week,
            first_week.end,
        )
    for window in (first_week, second_week, second_week):
        silver.load_ratings(lake, source_df, window, window.end)

    period_end = RunWindow(None, second_week.end).period_end(F.col("rated_at"))
    counts_df = (
        lake.silver_ratings.read().groupBy(period_end.alias("period_end")).count()
    )
    counts_df = counts_df.withColumn(
        "silver_rows", F.sum("count").over(Window.orderBy("period_end"))
    )
    run_no = F.datediff("period_end", timestamp(GO_LIVE)) / WEEK.days + 1
    loads_df = lake.ledger.read().join(counts_df, "period_end", "left")
    return loads_df.select(
        run_no.cast("int").alias("run_no"),
        parse_timestamp(F.col("max_value")).alias("max_value"),
        "records_loaded",
        "silver_rows",
    )


def users_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backlog of user exports to the stored dimension and return all versions.

    Versions take effect at their export time, so both a change and its later reversal are recorded.
    """
    exports_df, stored_df = read_inputs(spark, data_dir, "user_exports", "stored_users")
    lake = create_temp_lake(spark, users=stored_df)
    backlog.catch_up_users(lake, exports_df, RUN_TIME)
    return lake.gold_users.read()


def movies_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backlog of movie exports and return each movie with its last update time.

    Each export uses its own date as the release cutoff. ``last_updated`` is null for movies that
    no export inserted or updated.
    """
    exports_df, stored_df = read_inputs(
        spark, data_dir, "movie_exports", "stored_movies"
    )
    lake = create_temp_lake(spark, movies=stored_df)
    backlog.catch_up_movies(lake, exports_df, RUN_TIME)
    return lake.gold_movies.read().select(*schemas.MOVIES.names, "last_updated")


def user_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD2 user dimension from the exports alone, tracking all four attributes.

    Validity periods are contiguous, and only a user's latest version is current. Blank values and
    unparseable ages are treated as null.
    """
    lake = create_temp_lake(spark)
    backlog.rebuild_users(
        lake, read_input(spark, data_dir, "user_exports"), USER_ATTRIBUTES
    )
    return lake.gold_users.read()


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate February 1998 from the source and return the full fact table.

    Unlike an upsert, this also removes ratings that were deleted from the source. The most recently
    received rating is kept for each key.
    """
    raw_df, stored_df = read_inputs(spark, data_dir, "raw_ratings", "stored_ratings")
    lake = create_temp_lake(spark, ratings=stored_df)
    repairs.restate_month(lake, raw_df, "1998-02")
    return read_ratings_with_month(lake.gold_ratings)


def rating_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late ratings and corrections at or before the gold watermark and return the changes.

    Scheduled loads only read past the watermark, so they miss these rows. The most recently
    received rating is kept for each key. No rows are deleted and the watermark is unchanged.
    """
    raw_df, stored_df, ledger_df = read_inputs(
        spark, data_dir, "raw_ratings", "stored_ratings", "load_ledger"
    )
    return repairs.apply_corrections(
        create_temp_lake(spark, ratings=stored_df, ledger=ledger_df), raw_df
    )


def late_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings received since the last load into on-time and late rows and return both.

    A row is late if it was rated at or before the silver watermark, meaning a scheduled load would
    skip it. Duplicates are retained.
    """
    raw_df, ledger_df = read_inputs(spark, data_dir, "raw_ratings", "load_ledger")
    lake = create_temp_lake(spark, ledger=ledger_df)
    on_time_df, late_df = repairs.split_late_ratings(
        lake, raw_df, DUE_WEEK.start, RUN_TIME
    )
    is_late = F.col("seconds_behind").isNotNull().alias("is_late")
    return union_all([on_time_df, late_df]).select(
        *on_time_df.columns, is_late, "seconds_behind"
    )


def movie_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scheduled week, refresh the per-movie summary and return it with the prior counts.

    Counts and means include only finite ratings. ``touched`` flags the movies in the week's batch.
    """
    raw_df, stored_df = read_inputs(spark, data_dir, "raw_ratings", "stored_ratings")
    lake = create_temp_lake(spark, ratings=stored_df)
    scratch = Scratch(spark)
    summary.build_summary(lake)
    before_df = summary.read_summary(lake).select(
        "item_id", F.col("rating_count").alias("before")
    )
    before_df = scratch.stage(before_df)
    batch_df = scratch.stage(corrected_ratings(raw_df, DUE_WEEK.span()))
    summary.upsert_and_refresh(lake, batch_df)

    affected_movies_df = batch_df.select(
        "item_id", F.lit(True).alias("touched")
    ).distinct()
    after_df = summary.read_summary(lake).join(before_df, "item_id", "left")
    return after_df.join(affected_movies_df, "item_id", "left").select(
        "item_id",
        null_to_zero("before").alias("count_before"),
        "rating_count",
        "mean_rating",
        null_to_false(F.col("touched")).alias("touched"),
    )


class _LedgerOutageError(OSError):
    """Simulated ledger write failure used to interrupt a load in the restart scenario."""


class _FailingLedger(LoadLedger):
    def append(self, *args) -> None:
        raise _LedgerOutageError(self.path)


class _LakeWithFailingLedger(Lake):
    @property
    def ledger(self) -> LoadLedger:
        return _FailingLedger(self.spark, super().ledger.path)
