"""High-water marks and batch statistics for incremental loads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_false
from reelmark.functions.times import month_key, month_start, parse_timestamp, timestamp


@dataclass(frozen=True)
class BatchStats:
    """Statistics recorded in the ledger for one period of a load."""

    period_end: datetime | None
    max_value: datetime | int | None
    records: int


def compute_batch_stats(
    batch: DataFrame, column: str, period_end: Column, *group_cols: str
) -> list[BatchStats]:
    """Return the max value and row count per period and ``group_cols``; empty for an empty batch."""
    stats = batch.groupBy(period_end.alias("period_end"), *group_cols).agg(
        F.max(column).alias("max_value"), F.count("*").alias("records")
    )
    return [
        BatchStats(row.period_end, row.max_value, row.records)
        for row in stats.collect()
    ]


def format_high_water_mark(value: datetime | int | None) -> str | None:
    """Format a high-water mark for the ledger, as ``yyyy-MM-dd HH:mm:ss`` or plain digits."""
    if isinstance(value, datetime):
        return value.isoformat(sep=" ", timespec="seconds")
    return None if value is None else str(value)


def get_ledger_entries(ledger: DataFrame, layer: str, dataset_name: str) -> DataFrame:
    """Return the ledger rows that exactly match the given layer and dataset."""
    return ledger.where(
        (F.col("layer") == layer) & (F.col("dataset_name") == dataset_name)
    )


def get_high_water_mark(
    ledger: DataFrame, layer: str, dataset_name: str
) -> datetime | None:
    """Return the maximum valid timestamp logged, which may not be the last one logged.

    It is collected rather than joined, so that filters use a literal and can prune the scan.
    """
    entries = get_ledger_entries(ledger, layer, dataset_name)
    return entries.agg(F.max(parse_timestamp(F.col("max_value")))).first()[0]


def is_late(event_time: Column, high_water_mark: Column) -> Column:
    """Return whether ``event_time`` is at or before the high-water mark; false if either is null."""
    return null_to_false(event_time <= high_water_mark)


def split_late_records(
    batch: DataFrame, time_col: str, high_water_mark: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Split a batch at the high-water mark into on-time and late-arriving records."""
    late = is_late(F.col(time_col), timestamp(high_water_mark))
    return batch.where(~late), batch.where(late)


def count_by_month(df: DataFrame, time_col: str) -> DataFrame:
    """Return each calendar month's ``row_count``, ``first_at`` and ``last_at``."""
    months = df.groupBy(month_start(F.col(time_col)).alias("month_key")).agg(
        F.count("*").alias("row_count"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
    )
    return months.withColumn("month_key", month_key(F.col("month_key")))
