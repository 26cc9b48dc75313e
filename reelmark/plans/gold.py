"""Silver to gold: merge the two dimensions, then upsert the fact table.

Rows that fail a table's validation rules are quarantined instead of failing the load.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.datasets import MOVIES, RATINGS, USERS, Dataset
from reelmark.datasets.users import TRACKED_ATTRIBUTES
from reelmark.functions.numbers import is_number
from reelmark.functions.times import to_naive_utc, timestamp
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import compute_batch_stats
from reelmark.operators.merge import (
    EXPORTED_AT,
    ChangeCounts,
    change_count_aggregates,
    merge_type1,
    merge_type2,
)
from reelmark.plans.facts import upsert_ratings
from reelmark.plans.outcome import (
    FAILED,
    SKIPPED,
    LoadResult,
    log_load,
    make_run_id,
    run_isolated,
)
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.plans.rollback import undoable_run
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently, write_with_metrics
from reelmark.schedule import RunWindow
from reelmark.sources.lake import GOLD, Lake
from reelmark.sources.tables import SnapshotTable


def run_gold(
    lake: Lake,
    window: RunWindow,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
) -> list[LoadResult]:
    """Merge both dimensions, then the fact table if neither failed. The run can be rolled back."""
    ensure_tables(lake)
    with undoable_run(lake, run_time) as load_id:
        dimension_steps = {
            MOVIES.name: partial(load_movies, lake, run_time, load_id),
            USERS.name: partial(load_users, lake, run_time, policy.tracked, load_id),
        }
        results = run_isolated(lake, GOLD, dimension_steps, policy.attempts)
        if any(result.status == FAILED for result in results):
            return [*results, LoadResult(GOLD, RATINGS.name, SKIPPED)]
        fact_steps = {
            RATINGS.name: partial(load_ratings, lake, window, run_time, load_id)
        }
        return results + run_isolated(lake, GOLD, fact_steps, policy.attempts)


def ensure_tables(lake: Lake) -> None:
    """Create the gold tables if they do not exist."""
    for table in (lake.gold_movies, lake.gold_users, lake.gold_ratings):
        table.create()


def load_movies(
    lake: Lake, run_time: datetime, load_id: str | None = None
) -> LoadResult:
    """Merge any missed silver movie snapshots, then the current one as of ``run_time``."""
    exports_df = _read_silver_exports(lake, MOVIES, lake.silver_movies, run_time)
    return merge_movies(lake, exports_df, run_time, load_id)


def load_users(
    lake: Lake,
    run_time: datetime,
    tracked: Sequence[str] = TRACKED_ATTRIBUTES,
    load_id: str | None = None,
) -> LoadResult:
    """Merge any missed silver user snapshots, then the current one as of ``run_time``."""
    exports_df = _read_silver_exports(lake, USERS, lake.silver_users, run_time)
    return merge_users(lake, exports_df, run_time, tracked, load_id)


def load_ratings(
    lake: Lake, window: RunWindow, run_time: datetime, load_id: str | None = None
) -> LoadResult:
    """Upsert the window's silver ratings after the gold high-water mark, with partition pruning."""
    span = window.span(after=lake.ledger.mark(GOLD, RATINGS.name))
    ratings_df = lake.silver_ratings.read_span(span).where(is_number(F.col("rating")))
    return merge_ratings(
        lake, ratings_df, window.period_end(F.col("rated_at")), run_time, load_id
    )


def get_unmerged_exports(
    lake: Lake, dataset: Dataset, silver_table: SnapshotTable
) -> dict[str, datetime]:
    """Return the export time of each superseded silver version not yet merged into gold."""
    version_by_label = {
        label: version for version, label in silver_table.history().items()
    }
    version_by_label.pop(silver_table.label(), None)
    export_times = {
        version: datetime.fromisoformat(label)
        for label, version in version_by_label.items()
        if label
    }
    merged_until = (
        export_times and lake.ledger.last_period(GOLD, dataset.name) or datetime.min
    )
    return {version: ts for version, ts in export_times.items() if ts > merged_until}


def merge_movies(
    lake: Lake, exports_df: DataFrame, run_time: datetime, load_id: str | None = None
) -> LoadResult:
    """Merge cleaned exports into the movie dimension (SCD Type 1), logging each export."""

    def write_batch(batch_df: DataFrame, _scratch: Scratch) -> ChangeCounts:
        return _overwrite_dimension(
            lake.gold_movies,
            merge_type1(lake.gold_movies.read(), batch_df, MOVIES.keys),
        )

    return _validate_and_merge(
        lake, MOVIES, exports_df, F.col(EXPORTED_AT), write_batch, run_time, load_id
    )


def merge_users(
    lake: Lake,
    exports_df: DataFrame,
    run_time: datetime,
    tracked: Sequence[str] = TRACKED_ATTRIBUTES,
    load_id: str | None = None,
) -> LoadResult:
    """Merge cleaned exports into the user dimension (SCD Type 2), logging each export."""

    def write_batch(batch_df: DataFrame, scratch: Scratch) -> ChangeCounts:
        merged_df = merge_type2(
            lake.gold_users.read(), batch_df, USERS.keys, tracked, scratch
        )
        return _overwrite_dimension(lake.gold_users, merged_df)

    return _validate_and_merge(
        lake, USERS, exports_df, F.col(EXPORTED_AT), write_batch, run_time, load_id
    )


def merge_ratings(
    lake: Lake,
    ratings_df: DataFrame,
    period_end: Column,
    run_time: datetime,
    load_id: str | None = None,
) -> LoadResult:
    """Upsert the keys that have no conflicting ratings, logging each period."""

    def write_batch(batch_df: DataFrame, scratch: Scratch) -> ChangeCounts:
        return upsert_ratings(lake, batch_df, scratch).counts

    return _validate_and_merge(
        lake, RATINGS, ratings_df, period_end, write_batch, run_time, load_id
    )


def _read_silver_exports(
    lake: Lake, dataset: Dataset, silver_table: SnapshotTable, run_time: datetime
) -> DataFrame:
    unmerged = get_unmerged_exports(lake, dataset, silver_table).items()
    earlier_exports = [
        (version, ts) for version, ts in unmerged if ts < to_naive_utc(run_time)
    ]
    read_version = replace(silver_table, keeps_extras=False).read
    return union_all(
        read_version(version).withColumn(EXPORTED_AT, timestamp(ts))
        for version, ts in [*earlier_exports, (None, run_time)]
    )


def _overwrite_dimension(
    dimension: SnapshotTable, merged_df: DataFrame
) -> ChangeCounts:
    return ChangeCounts(
        *write_with_metrics(merged_df, dimension.replace, *change_count_aggregates())
    )


def _validate_and_merge(
    lake: Lake,
    dataset: Dataset,
    df: DataFrame,
    period_end: Column,
    write_batch: Callable[[DataFrame, Scratch], ChangeCounts],
    run_time: datetime,
    load_id: str | None = None,
) -> LoadResult:
    """Validate ``df``, write the valid rows, quarantine the rest and log the load."""
    load_id = load_id or make_run_id(run_time)
    export_columns = [EXPORTED_AT] if EXPORTED_AT in df.columns else []
    with Scratch(lake.spark) as scratch:
        valid_df, rejected_df = dataset.rules.admit(df, scratch, export_columns)
        period_stats = compute_batch_stats(valid_df, dataset.mark_column, period_end)
        change_counts, quarantined_count = run_concurrently(
            lake.spark,
            lambda: write_batch(valid_df, scratch) if period_stats else ChangeCounts(),
            lambda: lake.quarantine(f"{GOLD}_{dataset.name}")
            .add(rejected_df, load_id)
            .count(),
        )
    result = log_load(lake, GOLD, dataset.name, period_stats, run_time, load_id)
    return replace(result, changes=change_counts, rows_quarantined=quarantined_count)
