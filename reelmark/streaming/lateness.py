"""Apply the high-water mark to a stream, storing late rows separately instead of dropping them.

A load covers one week of ``received_at``. Its high-water mark is the latest ``rated_at`` among the
fresh rows of earlier loads. Weeks must arrive in order, but a micro-batch may contain several weeks
or a partial week.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.datasets import RATINGS
from reelmark.datasets.ratings import get_valid_ratings
from reelmark.functions.logic import first_matching_label
from reelmark.functions.times import month_key, parse_timestamp, week_end
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import (
    compute_batch_stats,
    get_ledger_entries,
    is_late,
)
from reelmark.plans.outcome import log_load
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import now
from reelmark.schemas import TEXT, TIME, columns
from reelmark.sources.lake import Lake
from reelmark.sources.tables import MONTH
from reelmark.streaming.runner import CheckpointedStream

LAYER = "arrivals"
TIMELY = "timely_ratings"
UNTIMELY = "untimely_ratings"
FRESH, LATE, FUTURE = "fresh", "late", "future"


def stream_split(lake: Lake, stream: CheckpointedStream) -> StreamingQuery:
    """Write fresh ratings by month and route late and future-dated ones to a separate table."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with Scratch(lake.spark) as scratch:
            classified_df = _with_arrival_status(
                lake, get_valid_ratings(batch_df), scratch
            )
            is_fresh = F.col("timing") == FRESH
            fresh_df = classified_df.where(is_fresh).withColumn(
                MONTH, month_key(F.col("rated_at"))
            )
            stored_fresh_df, _ = run_concurrently(
                lake.spark,
                lambda: lake.arrivals(TIMELY).add(
                    fresh_df, load_id, partition_by=[MONTH]
                ),
                lambda: lake.arrivals(UNTIMELY).add(
                    classified_df.where(~is_fresh), load_id
                ),
            )
        batch_stats = compute_batch_stats(
            stored_fresh_df, RATINGS.mark_column, F.col("period_end")
        )
        log_load(lake, LAYER, RATINGS.name, batch_stats, now(), load_id)

    return stream.start(
        process_batch, is_done=partial(lake.ledger.has_load, LAYER, RATINGS.name)
    )


def build_lateness_report(lake: Lake) -> DataFrame:
    """Return each load's high-water marks and its fresh, late and future-dated row counts."""
    schema = columns(period_end=TIME, timing=TEXT)
    arrivals_df = union_all(
        lake.arrivals(name).read(schema) for name in (TIMELY, UNTIMELY)
    )
    counts_df = arrivals_df.groupBy("period_end").agg(
        *(
            F.count_if(F.col("timing") == status).alias(f"{status}_count")
            for status in (FRESH, LATE, FUTURE)
        )
    )
    return _with_previous_watermark(
        counts_df.join(_read_weekly_max_event_times(lake), "period_end", "left")
    ).select(
        F.date_sub(F.col("period_end").cast("date"), 7).alias("week_start"),
        "mark_before",
        "fresh_count",
        "late_count",
        "future_count",
        F.greatest("mark_before", "peak").alias("mark_after"),
    )


def _with_arrival_status(
    lake: Lake, ratings_df: DataFrame, scratch: Scratch
) -> DataFrame:
    # Late rows are below the high-water mark and cannot advance it, so the marks for all weeks in
    # the batch can be computed from the non-future rows without iterating over the weeks.
    df = ratings_df.withColumn("period_end", week_end(F.col("received_at")))
    is_future = F.col("rated_at") > F.col("received_at")
    event_times_df = df.select(
        "period_end", F.when(~is_future, F.col("rated_at")).alias("peak")
    )
    by_week = union_all([event_times_df, _read_weekly_max_event_times(lake)]).groupBy(
        "period_end"
    )
    watermarks_df = scratch.stage(
        _with_previous_watermark(by_week.agg(F.max("peak").alias("peak"))).drop("peak")
    )
    status_conditions = {
        FUTURE: is_future,
        LATE: is_late(F.col("rated_at"), F.col("mark_before")),
    }
    return df.join(watermarks_df, "period_end").withColumn(
        "timing", first_matching_label(status_conditions, FRESH)
    )


def _read_weekly_max_event_times(lake: Lake) -> DataFrame:
    by_week = get_ledger_entries(lake.ledger.read(), LAYER, RATINGS.name).groupBy(
        "period_end"
    )
    return by_week.agg(F.max(parse_timestamp(F.col("max_value"))).alias("peak"))


def _with_previous_watermark(weekly_df: DataFrame) -> DataFrame:
    """Add ``mark_before``, the maximum ``peak`` of preceding weeks. Expects one row per week."""
    preceding_weeks = Window.orderBy("period_end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return weekly_df.withColumn("mark_before", F.max("peak").over(preceding_weeks))
