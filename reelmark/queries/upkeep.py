"""Warehouse maintenance queries: load rollback, lake compaction and table repairs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import DATASETS, MOVIES, RATINGS
from reelmark.functions.logic import first_matching_label, null_to_zero
from reelmark.functions.times import DATE_FORMATS, timestamp, week_start
from reelmark.operators.cleaning import union_all
from reelmark.operators.merge import EXPORTED_AT
from reelmark.plans import gold, repairs, silver
from reelmark.plans.deliveries import load_files_to_silver
from reelmark.plans.maintenance import maintain
from reelmark.plans.outcome import raise_on_failure
from reelmark.plans.policy import RunPolicy
from reelmark.plans.rollback import roll_back_gold
from reelmark.queries.inputs import (
    DUE_WEEK,
    RUN_TIME,
    create_temp_lake,
    read_ratings_with_month,
    read_input,
    read_inputs,
    create_lake_with_silver,
    read_stored_warehouse,
)
from reelmark.reports.lake import (
    EXTRA_VALUES_SCHEMA,
    collect_daily_checksums,
    unpivot_extra_columns,
    diff_gold_tables,
)
from reelmark.reports.sources import report_recovered_dates
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently, local_frame
from reelmark.sources.deliveries import validate_files
from reelmark.sources.lake import Lake
from reelmark.sources.tables import MONTH

FURTHER_DATE_FORMATS = ("M/d/yyyy", "d/M/yyyy", "yyyy")


def gold_load_rollback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the due week into gold, roll back and reload, comparing gold with its initial state.

    After each stage, read every table's row count, added, missing and changed key counts, and
    watermark from storage.
    """
    warehouse = read_stored_warehouse(spark, input_dir)
    lake = create_lake_with_silver(spark, input_dir, **warehouse)
    scratch = Scratch(spark)

    def load_gold() -> None:
        raise_on_failure(gold.run_gold(lake, DUE_WEEK, RUN_TIME))

    roll_back = partial(roll_back_gold, lake, RUN_TIME)
    stage_metrics = []
    baseline_checksums = collect_daily_checksums(warehouse[RATINGS.name])
    for stage, step in {
        "loaded": load_gold,
        "rolled_back": roll_back,
        "reloaded": load_gold,
    }.items():
        step()
        diff_df = diff_gold_tables(lake, warehouse, baseline_checksums)
        stage_metrics.append(
            scratch.stage(diff_df.select(F.lit(stage).alias("stage"), "*"))
        )
    return union_all(stage_metrics)


def lake_maintenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run maintenance on a fragmented lake and report row and file counts before and after.

    The lake starts with one fact file per week, one ledger file per day and one snapshot version
    per export. Maintenance expires all but the latest versions and compacts each month and layer.
    """
    scratch = Scratch(spark)
    lake = Lake(spark, scratch.new_path())
    ratings, ledger = read_inputs(spark, input_dir, "stored_ratings", "load_ledger")

    def write_snapshots(dataset_name: str, input_table: str) -> None:
        exports = read_input(spark, input_dir, input_table)
        for (exported_at,) in sorted(exports.select(EXPORTED_AT).distinct().collect()):
            lake.bronze(dataset_name).replace(
                exports.where(F.col(EXPORTED_AT) == timestamp(exported_at))
            )

    run_concurrently(
        spark,
        lambda: lake.gold_ratings.append(
            ratings, files_by=week_start(F.col("rated_at"))
        ),
        lambda: lake.ledger.adopt(
            ledger, files_by=F.col("processing_time").cast("date")
        ),
        lambda: write_snapshots("movies", "movie_exports"),
        lambda: write_snapshots("users", "user_exports"),
    )
    before_df = scratch.stage(_count_rows_and_files(lake, "before"))
    maintain(lake, keep=1, expire=scratch.discard)
    status = first_matching_label({"expired": F.isnull("rows_after")}, "kept").alias(
        "status"
    )
    joined_df = before_df.join(
        _count_rows_and_files(lake, "after"), ["table_name", "part_name"], "left"
    )
    count_cols = (
        "rows_before",
        null_to_zero("rows_after"),
        "files_before",
        null_to_zero("files_after"),
    )
    return joined_df.select("table_name", "part_name", status, *count_cols)


def movie_date_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reload movies with additional date formats and report the outcome of each non-standard date.

    Month-first is tried before day-first, and a year-only value is parsed as 1 January.
    """
    raw_df, stored_df = read_inputs(spark, input_dir, "raw_movies", "stored_movies")
    lake = create_temp_lake(spark, movies=stored_df)
    policy = RunPolicy(date_formats=DATE_FORMATS + FURTHER_DATE_FORMATS)
    silver.load_dataset(lake, MOVIES.name, raw_df, DUE_WEEK, RUN_TIME, policy)
    gold.load_movies(lake, RUN_TIME)
    quarantined_df = lake.quarantine("gold_movies").read(schemas.MOVIES)
    cutoff = DUE_WEEK.release_cutoff()
    reloaded_df = lake.gold_movies.read()
    return report_recovered_dates(
        raw_df, FURTHER_DATE_FORMATS, cutoff, quarantined_df, stored_df, reloaded_df
    )


def silver_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load each landed file into silver and list its table's extra column values after each load.

    A snapshot table takes the schema of its latest file. The ratings table retains every column it
    has ever had, with nulls in rows that were loaded without that column.
    """
    files, lines = read_inputs(spark, input_dir, "source_files", "source_lines")
    lake = create_temp_lake(spark)
    validated_files = Scratch(spark).stage(validate_files(files, lines))

    def load_dataset(name: str) -> list[DataFrame]:
        loads = load_files_to_silver(
            lake, validated_files.where(F.col("dataset_name") == name), lines
        )
        return [unpivot_extra_columns(lake, name, file.file_id) for file, _ in loads]

    results = run_concurrently(
        spark, *(partial(load_dataset, name) for name in DATASETS)
    )
    return union_all(sum(results, [local_frame(spark, [], EXTRA_VALUES_SCHEMA)]))


def user_history_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair gaps and overlaps in the user dimension and return it with repaired rows flagged."""
    lake = create_temp_lake(spark, users=read_input(spark, input_dir, "stored_users"))
    return repairs.repair_user_history(lake)


def withdrawn_ratings_purge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delete ratings that are no longer in the source and return the fact table.

    Months with no source rows are left unchanged, and no ratings are inserted or updated.
    """
    raw_df, stored_df = read_inputs(spark, input_dir, "raw_ratings", "stored_ratings")
    lake = create_temp_lake(spark, ratings=stored_df)
    repairs.purge_withdrawn(lake, raw_df)
    return read_ratings_with_month(lake.gold_ratings)


def _count_rows_and_files(lake: Lake, suffix: str) -> DataFrame:
    """Count the stored rows and files per fact month, ledger layer and snapshot version."""

    def select_file_info(name: str, df: DataFrame, part_name: Column) -> DataFrame:
        return df.select(F.lit(name), part_name, F.input_file_name()).toDF(
            *column_names
        )

    column_names = ("table_name", "part_name", "file")
    dfs = [
        select_file_info("ratings", lake.gold_ratings.read(), F.col(MONTH)),
        select_file_info("ledger", lake.ledger.read(), F.col("layer")),
    ]
    for name in ("movies", "users"):
        table = lake.bronze(name)
        for version in table.history():
            dfs.append(
                select_file_info(
                    name, table.read(version), F.lit(str(table.number_of(version)))
                )
            )
    counts = F.count("*").alias(f"rows_{suffix}"), F.count_distinct("file").alias(
        f"files_{suffix}"
    )
    return union_all(dfs).groupBy("table_name", "part_name").agg(*counts)
