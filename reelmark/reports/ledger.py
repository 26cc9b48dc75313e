"""Load ledger reports and reconciliation against the warehouse.

Unpartitioned windows in this module run over aggregates with one row per load or day.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS, RATINGS, USERS
from reelmark.functions.logic import null_to_false, null_to_zero
from reelmark.functions.numbers import parse_bigint
from reelmark.functions.times import parse_timestamp
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import get_ledger_entries
from reelmark.runtime.session import local_frame
from reelmark.sources.lake import GOLD, SILVER


def get_current_watermarks(ledger: DataFrame) -> DataFrame:
    """Return the highest valid watermark per layer and dataset (id for users, else timestamp)."""
    uses_id_watermark = F.col("dataset_name") == USERS.name
    watermark_time = F.when(~uses_id_watermark, parse_timestamp(F.col("max_value")))
    watermark_id = F.when(uses_id_watermark, parse_bigint(F.col("max_value")))
    watermarks = ledger.groupBy("layer", "dataset_name").agg(
        F.max(watermark_time).alias("mark_time"),
        F.max(watermark_id).alias("mark_id"),
        F.count("*").alias("entry_count"),
        F.count_if(watermark_time.isNull() & watermark_id.isNull()).alias(
            "invalid_count"
        ),
    )
    tables = product((SILVER, GOLD), DATASETS)
    tables_df = local_frame(
        ledger.sparkSession, tables, "layer string, dataset_name string"
    )
    return tables_df.join(watermarks, tables_df.columns, "left").fillna(
        0, ["entry_count", "invalid_count"]
    )


def compare_rating_loads(ledger: DataFrame) -> DataFrame:
    """Compare silver and gold rating loads per period, with a running total for gold."""

    def build_layer_aggs(layer: str) -> list[Column]:
        is_layer = F.col("layer") == layer
        return [
            F.sum(F.when(is_layer, F.col("records_loaded")).otherwise(0)).alias(
                f"{layer}_loaded"
            ),
            F.max(F.when(is_layer, parse_timestamp(F.col("max_value")))).alias(
                f"{layer}_mark"
            ),
        ]

    entries = ledger.where(F.col("dataset_name") == RATINGS.name)
    periods = entries.groupBy(F.col("period_end").alias("window_end"))
    gold_total = F.sum("gold_loaded").over(Window.orderBy("window_end"))
    return periods.agg(*build_layer_aggs(SILVER), *build_layer_aggs(GOLD)).withColumn(
        "gold_total", gold_total
    )


def audit_loads(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each logged gold load with the fact count between its watermark and the previous one.

    A final row with a null watermark counts the facts after the latest watermark.
    """
    watermarks = (
        get_ledger_entries(ledger, GOLD, RATINGS.name)
        .groupBy(parse_timestamp(F.col("max_value")).alias("mark_time"))
        .agg(F.max("records_loaded").alias("rows_logged"))
        .where(F.col("mark_time").isNotNull())
    )
    sentinel_df = local_frame(ledger.sparkSession, [(None,)], "up_to timestamp_ntz")
    timeline = union_all(
        [
            watermarks.withColumn("up_to", F.col("mark_time")),
            _count_facts_by_interval(facts, watermarks),
            sentinel_df,
        ]
    )
    # One row per watermark and day; each watermark sorts after the intervals it closes.
    time_window = Window.orderBy(
        F.asc_nulls_last("up_to"), F.asc_nulls_first("mark_time")
    )
    load_no = (
        F.count("mark_time").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + 1
    )
    loads = timeline.withColumn("load_no", load_no.cast("int")).groupBy("load_no")
    return loads.agg(
        F.max("mark_time").alias("mark_time"),
        F.max("rows_logged").alias("rows_logged"),
        F.sum(null_to_zero("count")).alias("rows_found"),
    ).withColumn("difference", F.col("rows_found") - F.col("rows_logged"))


def _count_facts_by_interval(facts: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count facts by the next watermark or midnight (``up_to``), so the day can be the join key."""
    watermark_day = F.col("mark_time").cast("date")
    rated_day = F.col("rated_at").cast("date")
    day_window = Window.partitionBy(watermark_day).orderBy("mark_time")
    intervals = watermarks.select(
        "mark_time", F.lag("mark_time").over(day_window).alias("mark_before")
    )
    in_interval = (
        (rated_day == watermark_day)
        & (F.col("rated_at") <= F.col("mark_time"))
        & ~null_to_false(F.col("rated_at") <= F.col("mark_before"))
    )
    interval_end = F.coalesce(
        "mark_time", F.date_add(rated_day, 1).cast("timestamp_ntz")
    )
    joined_df = facts.join(intervals.hint("rebalance"), in_interval, "left")
    return joined_df.groupBy(interval_end.alias("up_to")).count()
