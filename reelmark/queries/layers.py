"""Queries that run the scheduled loads: individual steps, whole layers and the weekly pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import DATASETS
from reelmark.datasets.ratings import distinct_ratings
from reelmark.operators.incremental import count_by_month
from reelmark.plans import bronze, gold, silver
from reelmark.plans.adoption import import_warehouse
from reelmark.plans.outcome import build_load_report, raise_on_failure, make_run_id
from reelmark.plans.weekly import run_weekly
from reelmark.queries.inputs import (
    BACKLOG_END,
    DUE_WEEK,
    RUN_TIME,
    create_temp_lake,
    read_ratings_with_month,
    read_input,
    read_inputs,
    create_lake_with_silver,
    read_stored_warehouse,
)
from reelmark.reports.lake import count_quarantined_rows, count_table_rows
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import GO_LIVE, RunWindow
from reelmark.sources.lake import GOLD, SILVER


def movies_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the movie export, load it into the silver snapshot and return the snapshot.

    Rows need an id, a title and a release date no later than go-live. Exact duplicates are dropped
    after cleaning; conflicting rows for the same id are kept for the gold load to validate.
    """
    lake = create_temp_lake(spark)
    raw_df = read_input(spark, folder, "raw_movies")
    silver.load_movies(lake, raw_df, DUE_WEEK.release_cutoff(), RUN_TIME)
    return lake.silver_movies.read()


def users_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the user export, load it into the silver snapshot and return the snapshot.

    Rows need an id, and exact duplicates are dropped after cleaning. Ages are not validated at this
    stage, and zip codes keep their leading zeros.
    """
    lake = create_temp_lake(spark)
    silver.load_users(lake, read_input(spark, folder, "raw_users"), RUN_TIME)
    return lake.silver_users.read()


def ratings_to_silver_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Append ``DUE_WEEK`` to a silver table seeded with the stored ratings; return the full table.

    Only ratings after the silver watermark are loaded, and existing rows are skipped.
    """
    raw_df, stored_df, ledger_df = read_inputs(
        spark, folder, "raw_ratings", "stored_ratings", "load_ledger"
    )
    lake = create_temp_lake(spark, silver_ratings=stored_df, ledger=ledger_df)
    silver.load_ratings(lake, raw_df, DUE_WEEK, RUN_TIME)
    return read_ratings_with_month(lake.silver_ratings)


def movies_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cleaned export into the movie dimension (SCD Type 1) and return the dimension.

    The export is loaded through silver. Ids with conflicting rows are quarantined, and movies
    missing from the export are retained.
    """
    raw_df, stored_df = read_inputs(spark, folder, "raw_movies", "stored_movies")
    lake = create_temp_lake(spark, movies=stored_df)
    silver.load_movies(lake, raw_df, DUE_WEEK.release_cutoff(), RUN_TIME)
    gold.load_movies(lake, RUN_TIME)
    return lake.gold_movies.read().select(schemas.MOVIES.names)


def users_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned export into the user dimension (SCD Type 2) and return all versions.

    A changed occupation or zip code closes the current version and opens a new one at the run time.
    Users with conflicting rows or an invalid age or gender are quarantined.
    """
    raw_df, stored_df = read_inputs(spark, folder, "raw_users", "stored_users")
    lake = create_temp_lake(spark, users=stored_df)
    silver.load_users(lake, raw_df, RUN_TIME)
    gold.load_users(lake, RUN_TIME)
    return lake.gold_users.read()


def ratings_to_gold_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert ``DUE_WEEK`` from a full-history silver table; return the fact table.

    Only ratings after the gold watermark are loaded. Conflicting ratings for the same user, movie
    and timestamp are quarantined because silver has no way to identify the correct one.
    """
    raw_df, stored_df, ledger_df = read_inputs(
        spark, folder, "raw_ratings", "stored_ratings", "load_ledger"
    )
    lake = create_temp_lake(
        spark,
        silver_ratings=distinct_ratings(raw_df),
        ratings=stored_df,
        ledger=ledger_df,
    )
    gold.load_ratings(lake, DUE_WEEK, RUN_TIME)
    return read_ratings_with_month(lake.gold_ratings)


def ratings_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all ratings up to go-live through silver into an empty lake; return the fact table."""
    lake = create_temp_lake(spark)
    window = RunWindow.initial()
    silver.load_ratings(lake, read_input(spark, folder, "raw_ratings"), window, GO_LIVE)
    gold.load_ratings(lake, window, GO_LIVE)
    return read_ratings_with_month(lake.gold_ratings)


def first_week_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load and the first weekly load; count that week's new rows by month.

    The week spans two months, and its start timestamp belongs to the initial load, so this
    exercises the run window, watermark and partitioning together.
    """
    lake = create_temp_lake(spark)
    raw_df = read_input(spark, folder, "raw_ratings")
    week = RunWindow.week(GO_LIVE)
    silver.load_ratings(lake, raw_df, RunWindow.initial(), GO_LIVE)
    incremental_span = week.span(after=lake.ledger.mark(SILVER, "ratings"))
    silver.load_ratings(lake, raw_df, week, week.end)
    return count_by_month(lake.silver_ratings.read_span(incremental_span), "rated_at")


def silver_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run bronze to silver a week after the last delivery; report each dataset's load status.

    A dataset is ``stale`` if its latest file is over seven days old, ``empty`` if it has no new
    rows, and otherwise ``loaded``, with the row count and watermark recorded in the ledger.
    """
    run_time = datetime(1998, 6, 7)
    stored_df, ledger_df = read_inputs(spark, folder, "stored_ratings", "load_ledger")
    lake = create_temp_lake(spark)
    run_concurrently(
        spark,
        lambda: import_warehouse(lake, silver_ratings=stored_df, ledger=ledger_df),
        lambda: raise_on_failure(
            bronze.ingest_sources(lake, _read_raw_sources(spark, folder))
        ),
    )
    load_results = raise_on_failure(silver.run_silver(lake, DUE_WEEK, run_time))
    report_df = build_load_report(spark, {run_time: load_results})
    return report_df.select("dataset_name", "status", "records_loaded", "max_value")


def gold_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run silver to gold on the stored warehouse; report how each table changed.

    A closed user version counts as an update, and the new version as an insert.
    """
    lake = create_lake_with_silver(
        spark, folder, **read_stored_warehouse(spark, folder)
    )
    counts_before_df = Scratch(spark).stage(
        count_table_rows(lake, [GOLD], "rows_before")
    )
    load_results = raise_on_failure(gold.run_gold(lake, DUE_WEEK, RUN_TIME))
    row_counts_df = counts_before_df.join(
        count_table_rows(lake, [GOLD], "rows_after"), "dataset_name"
    )
    count_columns = [
        "rows_before",
        "rows_inserted",
        "rows_updated",
        "rows_quarantined",
        "rows_after",
    ]
    report_df = build_load_report(spark, {RUN_TIME: load_results}).join(
        row_counts_df, "dataset_name"
    )
    return report_df.select("dataset_name", *count_columns)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load into an empty warehouse; count quarantined rows by dataset and reason."""
    lake = create_lake_with_silver(spark, folder)
    raise_on_failure(gold.run_gold(lake, RunWindow(None, BACKLOG_END), RUN_TIME))
    return count_quarantined_rows(lake)


def weekly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``DUE_WEEK`` from raw to gold; return the new ledger rows with table row counts.

    The silver load skips stale datasets, and gold is loaded only if no dataset is stale.
    """
    warehouse = read_stored_warehouse(spark, folder)
    lake = create_temp_lake(spark, **warehouse, silver_ratings=warehouse["ratings"])
    raise_on_failure(
        run_weekly(lake, _read_raw_sources(spark, folder), DUE_WEEK, RUN_TIME)
    )
    run_ledger_df = lake.ledger.read().where(F.col("load_id") == make_run_id(RUN_TIME))
    row_counts_df = count_table_rows(lake, [SILVER, GOLD])
    return run_ledger_df.select(schemas.LOAD_LOG.names).join(
        row_counts_df, ["layer", "dataset_name"]
    )


def _read_raw_sources(spark: SparkSession, folder: str) -> dict[str, bronze.Source]:
    """Read each raw table as a source with the latest ``modified_at`` of its downloadable files."""
    files_df = read_input(spark, folder, "source_files").where(
        F.col("header_text").isNotNull() & F.col("dataset_name").isin(*DATASETS)
    )
    last_modified = dict(
        files_df.groupBy("dataset_name").agg(F.max("modified_at")).collect()
    )
    return {
        name: bronze.Source(
            read_input(spark, folder, f"raw_{name}"),
            dataset.raw_schema.names,
            last_modified.get(name),
        )
        for name, dataset in DATASETS.items()
    }
