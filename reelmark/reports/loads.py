"""Weekly rating load reports: row outcomes, volumes, late arrivals and reconciliation.

Unpartitioned windows in this module run over aggregates with one row per calendar week.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets import RATINGS
from reelmark.datasets.ratings import (
    RATING_COLUMNS,
    corrected_ratings,
    rating_faults,
    get_valid_ratings,
)
from reelmark.functions.logic import first_matching_label, null_to_false
from reelmark.functions.times import (
    month_key,
    month_start,
    seconds_between,
    week_end,
    week_start,
)
from reelmark.operators.incremental import count_by_month
from reelmark.operators.keys import get_latest_per_key
from reelmark.runtime.session import local_frame
from reelmark.schedule import MICROSECOND, WEEK, RunWindow, Span

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_rows_by_outcome(
    source: DataFrame, window: RunWindow, watermark: datetime | None
) -> DataFrame:
    """Count source rows by outcome: the first load step that drops them, or ``loaded``."""
    epoch, span = F.col("rated_epoch"), window.span()
    within_upper_bound = Span(None, span.last).holds_epoch(epoch)
    filters = {
        **rating_faults(),
        "before_window": within_upper_bound & ~span.holds_epoch(epoch),
        "after_window": ~within_upper_bound,
        "behind_mark": ~window.span(after=watermark).holds_epoch(epoch),
    }
    # Null out the columns of filtered rows so they are aggregated before the shuffle.
    passes_filters = F.col("filter").isNull()
    group_cols = [
        F.when(passes_filters, F.col(name)).alias(name)
        for name in RATINGS.raw_schema.names
    ]
    labelled_df = RATINGS.parse(source).withColumn(
        "filter", first_matching_label(filters)
    )
    row_counts = labelled_df.groupBy("filter", *group_cols).count()
    key_counts = row_counts.groupBy("filter", "user_id", "item_id", "rated_epoch").agg(
        F.sum("count").alias("rows"), F.count("*").alias("ratings")
    )
    outcome_counts = {
        **{name: F.when(F.col("filter") == name, F.col("rows")) for name in filters},
        "repeat": F.when(passes_filters, F.col("rows") - F.col("ratings")),
        "key_conflict": F.when(
            passes_filters & (F.col("ratings") > 1), F.col("ratings")
        ),
        "loaded": F.when(passes_filters & (F.col("ratings") == 1), F.col("ratings")),
    }
    totals = key_counts.agg(
        *(F.sum(count).alias(name) for name, count in outcome_counts.items())
    ).fillna(0)
    return totals.unpivot([], list(outcome_counts), "outcome", "row_count")


def compute_weekly_load_stats(
    source: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute load statistics for each week between two Sundays, including empty weeks.

    ``prior_mean`` is the mean batch size of the previous four weeks.
    """
    row_counts = (
        get_valid_ratings(source, Span(start, end - MICROSECOND))
        .groupBy(*RATING_COLUMNS)
        .count()
    )
    spans_two_months = month_start(F.min("rated_at")) != month_start(F.max("rated_at"))
    weekly_stats = row_counts.groupBy(
        week_start(F.col("rated_at")).alias("week_start")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("batch_size"),
        F.when(spans_two_months, 2).otherwise(1).alias("months_touched"),
        F.max("rated_at").alias("max_rated_at"),
    )
    week_starts = [((start + n * WEEK).date(),) for n in range((end - start) // WEEK)]
    weeks = local_frame(source.sparkSession, week_starts, "week_start date")
    prior_mean = F.avg("batch_size").over(
        Window.orderBy("week_start").rowsBetween(-4, -1)
    )
    return (
        weeks.join(weekly_stats, "week_start", "left")
        .fillna(0)
        .withColumn("prior_mean", prior_mean)
    )


def count_late_arrivals(source: DataFrame) -> DataFrame:
    """For each week, count the keys and corrections that arrived after that week's load."""
    ratings = (
        get_valid_ratings(source)
        .groupBy(*RATING_COLUMNS)
        .agg(F.min("received_at").alias("at"))
    )
    key_arrivals = ratings.groupBy(*RATINGS.keys).agg(
        F.min("at").alias("first_rating_at"), F.max("at").alias("last_new_rating_at")
    )
    cutoff = week_end(F.col("rated_at"))
    is_late = F.col("first_rating_at") > cutoff
    weekly_counts = key_arrivals.groupBy(
        week_start(F.col("rated_at")).alias("week_start")
    ).agg(
        F.count("*").alias("key_count"),
        F.count_if(is_late).alias("late_keys"),
        F.count_if(~is_late & (F.col("last_new_rating_at") > cutoff)).alias(
            "missed_corrections"
        ),
    )
    return weekly_counts.withColumn(
        "late_share", F.col("late_keys") / F.col("key_count")
    )


def compute_lookback_coverage(source: DataFrame) -> DataFrame:
    """Compute the lookback, in weeks, needed to capture each key's final rating.

    A key is captured by the first weekly load after its final rating first arrives. The result has
    one row per required lookback, with the cumulative share of keys covered.
    """
    ratings = get_valid_ratings(source).groupBy(*RATING_COLUMNS)
    ratings = ratings.agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    latest_ratings = get_latest_per_key(ratings, RATINGS.keys, ["last", "rating"])
    load_time = week_end(F.col("first") - F.lit(MICROSECOND))
    weeks_late = F.datediff(load_time, week_end(F.col("rated_at"))) / WEEK.days
    lookback = F.greatest(weeks_late.cast("int"), F.lit(0)).alias("lookback_weeks")
    counts = latest_ratings.groupBy(lookback).agg(F.count("*").alias("key_count"))
    covered_keys = F.sum("key_count").over(Window.orderBy("lookback_weeks"))
    total_keys = F.sum("key_count").over(Window.partitionBy())
    return counts.withColumn("covered_share", covered_keys / total_keys)


def estimate_arrival_delays(source: DataFrame) -> DataFrame:
    """Estimate percentiles of rating arrival delay, in seconds, per arrival month."""
    percentiles = (50, 95, 99)
    delay = seconds_between(F.col("rated_at"), F.col("received_at"))
    by_month = get_valid_ratings(source).groupBy(
        month_start(F.col("received_at")).alias("month")
    )
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("at"),
        F.max(delay).alias("max_delay"),
    ).select(
        month_key(F.col("month")).alias("month_key"),
        "row_count",
        *(
            F.col("at")[index].alias(f"p{p}_delay")
            for index, p in enumerate(percentiles)
        ),
        "max_delay",
    )


def reconcile(source: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matching and mismatched keys between the source and the fact table, per week."""
    expected_df = corrected_ratings(source).select(
        *RATINGS.keys, F.col("rating").alias("sent")
    )
    stored_df = facts.select(*RATING_COLUMNS, F.lit(True).alias("is_stored"))
    status_conditions = {
        "missing": F.col("is_stored").isNull(),
        "extra": F.col("sent").isNull(),
        "equal": null_to_false(F.col("sent") == F.col("rating")),
    }
    key_statuses = expected_df.join(stored_df, RATINGS.keys, "full").select(
        week_start(F.col("rated_at")).alias("week_start"),
        first_matching_label(status_conditions, "differing").alias("verdict"),
    )
    return key_statuses.groupBy("week_start").agg(
        *(
            F.count_if(F.col("verdict") == status).alias(f"{status}_count")
            for status in ("equal", "differing", "missing", "extra")
        ),
        F.every(F.col("verdict") == "equal").alias("in_sync"),
    )


def describe_month_partitions(ratings: DataFrame) -> DataFrame:
    """Return each non-empty month partition's name, bounds, row count and min/max rating time."""
    start_date = month_start(F.col("first_at"))
    partition_name = F.concat(F.lit("ratings_"), F.translate("month_key", "-", "_"))
    return count_by_month(ratings, "rated_at").select(
        "month_key",
        partition_name.alias("partition_name"),
        start_date.alias("start_date"),
        F.add_months(start_date, 1).alias("end_date"),
        "row_count",
        F.col("first_at").alias("first_rated_at"),
        F.col("last_at").alias("last_rated_at"),
    )
