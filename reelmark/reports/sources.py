"""Data quality reports on source data before it is loaded."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS, MOVIES
from reelmark.datasets.movies import MOVIE_ATTRIBUTES
from reelmark.functions.logic import first_matching_label, null_to_false, null_to_zero
from reelmark.functions.text import is_missing_text, strip
from reelmark.functions.times import parse_date, timestamp
from reelmark.operators.cleaning import union_all
from reelmark.operators.keys import skew_join
from reelmark.operators.quality import find_key_violations, profile_nulls
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import local_frame, with_task_sizing
from reelmark.sources.deliveries import with_headers

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Tracking this many values keeps the top-k frequency error below 0.05 percent of the row count.
_TRACKED_VALUES = 10_000


def check_column_contracts(files: DataFrame) -> DataFrame:
    """Label the expected and actual columns of each valid header as ok, missing or extra."""
    column_name = F.col("column_name")
    status_conditions = {
        "missing": ~F.array_contains("header", column_name),
        "extra": ~F.array_contains("expected", column_name),
    }
    return (
        with_headers(files)
        .withColumn("column_name", F.explode(F.array_union("header", "expected")))
        .select(
            "file_id",
            "column_name",
            first_matching_label(status_conditions, "ok").alias("status"),
            (F.array_size(F.array_except("expected", "header")) == 0).alias(
                "file_passes"
            ),
        )
    )


def check_freshness(files: DataFrame, max_age: timedelta) -> DataFrame:
    """Report which datasets were fresh at each delivery time, and whether all of them were."""
    candidates = files.withColumn("dataset", F.explode(F.lit(list(DATASETS))))
    is_match = (F.col("dataset") == F.col("dataset_name")) & F.col(
        "header_text"
    ).isNotNull()
    runs = candidates.groupBy(F.col("delivered_at").alias("run_at"), "dataset").agg(
        F.max(F.when(is_match, F.col("modified_at"))).alias("modified_at")
    )
    last_modified = F.max("modified_at").over(
        Window.partitionBy("dataset").orderBy("run_at")
    )
    is_fresh = null_to_false(F.col("last_modified") >= F.col("run_at") - F.lit(max_age))
    return (
        runs.withColumn("last_modified", last_modified)
        .select("run_at", F.col("dataset").alias("dataset_name"), "last_modified")
        .withColumn("is_fresh", is_fresh)
        .withColumn(
            "gold_may_run", F.every("is_fresh").over(Window.partitionBy("run_at"))
        )
    )


def count_missing_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values per dataset and column."""
    return union_all(
        profile_nulls(df).select(F.lit(name).alias("dataset_name"), "*")
        for name, df in datasets.items()
    )


def find_raw_key_violations(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the null and duplicate keys in the three raw datasets."""
    rating_key = ["user_id", "item_id", "rated_epoch"]
    by_dataset = {
        "movies": find_key_violations(movies, ["item_id"]),
        "users": find_key_violations(users, ["user_id"]),
        "ratings": find_key_violations(ratings.drop("received_at"), rating_key),
    }
    unioned = union_all(
        df.withColumn("dataset_name", F.lit(name)) for name, df in by_dataset.items()
    )
    violations = unioned.select(
        "dataset_name", *rating_key, "row_count", "variant_count", "reason"
    )
    row_count = union_all(df.select() for df in (movies, users, ratings)).count()
    with with_task_sizing(ratings.sparkSession, row_count):
        return Scratch(ratings.sparkSession).stage(violations)


def explain_dropped_movies(movies: DataFrame, cutoff: datetime) -> DataFrame:
    """Return raw movies excluded from silver, the reason, and whether a valid row has their id."""
    release_date = parse_date(strip(F.col("release_date")))
    drop_conditions = {
        "no_id": F.col("item_id").isNull(),
        "no_title": is_missing_text(F.col("movie_title")),
        "no_date": is_missing_text(F.col("release_date")),
        "bad_date": release_date.isNull(),
        "after_cutoff": release_date > timestamp(cutoff),
    }
    checked_df = movies.select("item_id", "movie_title", "release_date")
    checked_df = checked_df.withColumn("reason", first_matching_label(drop_conditions))
    is_valid = F.col("reason").isNull()
    valid_ids = checked_df.where(is_valid).select(
        "item_id", F.lit(True).alias("id_survives")
    )
    dropped_df = skew_join(checked_df.where(~is_valid), valid_ids.distinct(), "item_id")
    return dropped_df.withColumn("id_survives", null_to_false(F.col("id_survives")))


def profile_keys(
    df: DataFrame, columns: Sequence[str], hot_share: float = 0.015
) -> DataFrame:
    """Estimate each integer column's cardinality and hot key (at least ``hot_share`` of values).

    Uses a single scan and shuffles only fixed-size sketches.
    """
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    stats = values.groupBy("column_name").agg(
        F.count("*").alias("value_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_PRECISION)).alias(
            "distinct_count"
        ),
        F.expr(f"get(approx_top_k(value, 1, {_TRACKED_VALUES}), 0)").alias("top"),
    )
    hot_key = F.when(
        F.col("top.count") >= hot_share * F.col("value_count"), F.col("top")
    )
    columns_df = local_frame(df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(stats, "column_name", "left").select(
        "column_name",
        null_to_zero("value_count"),
        null_to_zero("distinct_count"),
        hot_key["item"].alias("hot_value"),
        hot_key["count"].alias("hot_count"),
    )


def report_recovered_dates(
    source: DataFrame,
    extra_formats: Sequence[str],
    cutoff: datetime,
    quarantined: DataFrame,
    before: DataFrame,
    after: DataFrame,
) -> DataFrame:
    """Report how a load parsed each date in a non-standard format, and the outcome.

    ``before`` and ``after`` are the pre- and post-load dimension; ``quarantined`` has the rejects.
    """
    text = F.col("date_text")
    release_date = F.col("release_date")
    complete_df = MOVIES.parse(source).dropna(
        subset=["item_id", "movie_title", "release_date"]
    )
    raw_dates = complete_df.select("item_id", strip(release_date).alias("date_text"))
    matches = {name: parse_date(text, [name]).isNotNull() for name in extra_formats}
    dates = raw_dates.where(parse_date(text).isNull()).distinct()
    dates = dates.withColumns(
        {
            "date_format": first_matching_label(matches),
            "release_date": parse_date(text, extra_formats),
        }
    )
    snapshots = {
        "refused": quarantined.dropDuplicates(["item_id"]),
        "before": before,
        "after": after,
    }
    joined_df = dates
    for name, df in snapshots.items():
        attributes = df.select("item_id", F.struct(*MOVIE_ATTRIBUTES).alias(name))
        joined_df = joined_df.join(attributes, "item_id", "left")
    outcome_conditions = {
        "unreadable": release_date.isNull(),
        "after_cutoff": release_date > timestamp(cutoff),
        "quarantined": F.isnotnull("refused"),
        "inserted": F.isnull("before"),
        "updated": F.col("before") != F.col("after"),
    }
    outcome = first_matching_label(outcome_conditions, "unchanged").alias("outcome")
    gold_date = F.col("after.release_date").alias("gold_release_date")
    return joined_df.select(*dates.columns, outcome, gold_date)
