"""Jobs that repair gold tables and recover late-arriving data. None changes a high-water mark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import RATINGS
from reelmark.datasets.ratings import (
    RATING_COLUMNS,
    corrected_ratings,
    has_arrival_order,
    get_valid_ratings,
)
from reelmark.functions.times import seconds_between, timestamp
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import count_by_month, split_late_records
from reelmark.operators.merge import CHANGE
from reelmark.operators.timeline import with_next_start
from reelmark.plans.facts import upsert_ratings
from reelmark.plans.outcome import make_run_id
from reelmark.reports.dimensions import audit_scd2_history
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import Span, now
from reelmark.sources.lake import GOLD, SILVER, Lake
from reelmark.sources.tables import MONTH


class RepairRefusedError(ValueError):
    """Raised when a repair fails a safety check. No data has been changed."""


def restate_month(
    lake: Lake, source_df: DataFrame, month: str, max_loss_ratio: float = 1.0
) -> None:
    """Overwrite one ``yyyy-MM`` partition of the fact table with the current source data.

    If the fraction of stored keys missing from the source exceeds ``max_loss_ratio``, the source
    is treated as a partial extract and rejected.
    """
    span = Span.of_month(month)
    existing_df = lake.gold_ratings.read_months([month])
    if max_loss_ratio < 1:
        missing_count = existing_df.join(
            get_valid_ratings(source_df, span), RATINGS.keys, "left_anti"
        ).count()
        if missing_count > max_loss_ratio * existing_df.count():
            raise RepairRefusedError(
                f"the source lacks {missing_count} stored ratings of {month}"
            )
    with Scratch(lake.spark) as scratch:
        latest_df, conflicts_df = _stage_latest_ratings(lake, source_df, span, scratch)
        retained_df = existing_df.join(conflicts_df, RATINGS.keys, "left_semi")
        lake.gold_ratings.replace_months(union_all([latest_df, retained_df]), [month])
    lake.gold_confirmations.empty_month(month)


def purge_withdrawn(
    lake: Lake, source_df: DataFrame, max_loss_ratio: float = 1.0
) -> dict[str, int]:
    """Delete facts whose keys are missing from the full source history; return counts by month.

    Months with no valid source rows are considered outside the source's range and left unchanged.
    Only months with deletions are rewritten. If the fraction of rows to delete in any month exceeds
    ``max_loss_ratio``, the source is treated as a partial extract and rejected.
    """
    fact_table = lake.gold_ratings
    source_keys_df = get_valid_ratings(source_df).select(RATINGS.keys)
    source_months = [
        row.month_key for row in count_by_month(source_keys_df, "rated_at").collect()
    ]
    with Scratch(lake.spark) as scratch:
        existing_df = fact_table.read_months(source_months).select(*RATINGS.keys, MONTH)
        deletes_df = scratch.stage(
            existing_df.join(source_keys_df.distinct(), RATINGS.keys, "left_anti")
        )
        delete_counts = dict(deletes_df.groupBy(MONTH).count().collect())
        row_counts = (
            dict(existing_df.groupBy(MONTH).count().collect())
            if max_loss_ratio < 1
            else {}
        )
        if months_over_limit := [
            month
            for month in row_counts
            if delete_counts.get(month, 0) > max_loss_ratio * row_counts[month]
        ]:
            raise RepairRefusedError(
                f"the source lacks too many stored ratings of {months_over_limit}"
            )
        if delete_counts:
            retained_df = fact_table.read_months(delete_counts).join(
                deletes_df, RATINGS.keys, "left_anti"
            )
            fact_table.replace_months(retained_df, delete_counts)
    return delete_counts


def repair_user_history(lake: Lake) -> DataFrame:
    """Close each user version at the start of the next, leaving only the latest open and current.

    The result is audited before it overwrites the dimension. Returns the written rows, with
    ``was_repaired`` flagging the versions that changed.
    """
    versions_df = with_next_start(lake.gold_users.read(), "user_id")
    next_start = F.col("next_start")
    repaired_columns = {"valid_to": next_start, "is_current": next_start.isNull()}
    was_repaired = F.struct(*repaired_columns) != F.struct(
        *(v.alias(k) for k, v in repaired_columns.items())
    )
    repaired_df = versions_df.withColumns(
        {**repaired_columns, "was_repaired": was_repaired}
    )
    with Scratch(lake.spark) as scratch:
        repaired_df = scratch.stage(
            repaired_df.select(*schemas.USER_VERSIONS.names, "was_repaired")
        )
        if violation := audit_scd2_history(repaired_df, "user_id").first():
            raise RepairRefusedError(f"the history would still be broken: {violation}")
        return lake.gold_users.replace(repaired_df)


def apply_corrections(lake: Lake, source_df: DataFrame) -> DataFrame:
    """Upsert late ratings and corrections at or before the gold high-water mark.

    Returns the changes, which are also published as the ``rating_corrections`` mart.
    """
    high_water_mark = lake.ledger.mark(GOLD, RATINGS.name)
    with Scratch(lake.spark) as scratch:
        latest_df, _ = _stage_latest_ratings(
            lake, source_df, Span(None, high_water_mark or datetime.min), scratch
        )
        report_df = upsert_ratings(lake, latest_df, scratch).changes.select(
            *RATINGS.keys,
            CHANGE,
            F.col("previous.rating").alias("old_rating"),
            F.col("rating").alias("new_rating"),
        )
        return lake.mart("rating_corrections").replace(report_df)


def split_late_ratings(
    lake: Lake, source_df: DataFrame, received_from: datetime, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split newly received ratings at the silver high-water mark and store each set separately.

    Returns the stored on-time and late rows. Late rows carry their lag in ``seconds_behind``.
    """
    high_water_mark = lake.ledger.mark(SILVER, RATINGS.name)
    batch_df = get_valid_ratings(source_df).where(
        F.col("received_at") >= timestamp(received_from)
    )
    on_time_df, late_df = split_late_records(batch_df, "rated_at", high_water_mark)
    late_df = late_df.withColumn(
        "seconds_behind", seconds_between(F.col("rated_at"), timestamp(high_water_mark))
    )
    on_time_df, late_df = run_concurrently(
        lake.spark,
        lambda: lake.arrivals("fresh_ratings").add(on_time_df, make_run_id(run_time)),
        lambda: lake.arrivals("late_ratings").add(late_df, make_run_id(run_time)),
    )
    return on_time_df, late_df


def _stage_latest_ratings(
    lake: Lake, source_df: DataFrame, span: Span, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Stage the latest rating per key; return those rows and any unresolved conflicts.

    If the source has no arrival order, conflicting ratings cannot be resolved and are quarantined.
    """
    if has_arrival_order(source_df):
        latest_df = scratch.stage(corrected_ratings(source_df, span))
        return latest_df, latest_df.limit(0)
    ratings_df = get_valid_ratings(source_df, span).select(*RATING_COLUMNS)
    latest_df, conflicts_df = RATINGS.rules.admit(ratings_df, scratch)
    return latest_df, lake.quarantine("undecided_ratings").add(
        conflicts_df, make_run_id(now())
    )
