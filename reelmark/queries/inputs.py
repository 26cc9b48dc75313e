"""Input table readers, temporary lake setup and reference dates shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmark import schemas
from reelmark.datasets import DATASETS
from reelmark.datasets.ratings import distinct_ratings
from reelmark.plans import silver
from reelmark.plans.adoption import import_warehouse
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import RunWindow
from reelmark.sources.files import read_table
from reelmark.sources.lake import Lake
from reelmark.sources.tables import MONTH, MonthlyTable

INPUT_SCHEMAS = {
    "raw_movies": schemas.RAW_MOVIES,
    "raw_users": schemas.RAW_USERS,
    "raw_ratings": schemas.RECEIVED_RATINGS,
    "movie_exports": schemas.MOVIE_EXPORTS,
    "user_exports": schemas.USER_EXPORTS,
    "source_files": schemas.SOURCE_FILES,
    "source_lines": schemas.SOURCE_LINES,
    "stored_movies": schemas.MOVIES,
    "stored_users": schemas.USER_VERSIONS,
    "stored_ratings": schemas.RATINGS,
    "load_ledger": schemas.LOAD_LOG,
}

# The week after the last complete load, the end of the last delivered week, and the simulated
# current time.
DUE_WEEK = RunWindow.week(datetime(1998, 3, 29))
BACKLOG_END = datetime(1998, 5, 31)
RUN_TIME = datetime(1998, 6, 1)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return read_table(spark, f"{folder}/{name}.parquet", INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, folder, name) for name in names]


def create_temp_lake(spark: SparkSession, **warehouse: DataFrame) -> Lake:
    """Create a temporary lake scoped to the Spark application and import the given tables."""
    lake = Lake(spark, Scratch(spark).new_path())
    import_warehouse(lake, **warehouse)
    return lake


def create_lake_with_silver(
    spark: SparkSession, folder: str, **warehouse: DataFrame
) -> Lake:
    """Create a temporary lake with all raw tables loaded into its silver layer."""
    movies_df, users_df, ratings_df = read_inputs(
        spark, folder, "raw_movies", "raw_users", "raw_ratings"
    )
    lake = create_temp_lake(spark)
    run_concurrently(
        spark,
        lambda: import_warehouse(
            lake, **warehouse, silver_ratings=distinct_ratings(ratings_df)
        ),
        lambda: silver.load_movies(
            lake, movies_df, DUE_WEEK.release_cutoff(), RUN_TIME
        ),
        lambda: silver.load_users(lake, users_df, RUN_TIME),
    )
    return lake


def read_stored_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three gold tables and the ledger, keyed by ``import_warehouse`` argument name."""
    tables = {name: read_input(spark, folder, f"stored_{name}") for name in DATASETS}
    return {**tables, "ledger": read_input(spark, folder, "load_ledger")}


def read_ratings_with_month(table: MonthlyTable) -> DataFrame:
    """Read a ratings table with its month partition column, excluding lineage columns."""
    return table.read().select(*schemas.RATINGS.names, MONTH)
