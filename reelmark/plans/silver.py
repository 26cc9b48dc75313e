"""Bronze to silver: overwrite the cleaned snapshots and append the new ratings.

Source columns outside the expected schema are preserved as strings.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS, MOVIES, RATINGS, USERS, Dataset
from reelmark.datasets.movies import movie_faults, get_released_movies
from reelmark.datasets.ratings import rating_faults, get_valid_ratings
from reelmark.datasets.users import get_users_with_id, user_faults
from reelmark.functions.times import (
    DATE_FORMATS,
    to_naive_utc,
    format_path_timestamp,
    timestamp,
)
from reelmark.operators.incremental import BatchStats, compute_batch_stats
from reelmark.plans.bronze import is_fresh
from reelmark.plans.increments import find_new_rows
from reelmark.plans.outcome import (
    STALE,
    LoadResult,
    log_load,
    make_run_id,
    run_isolated,
)
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently, write_with_metrics
from reelmark.schedule import RunWindow
from reelmark.sources.lake import SILVER, Lake
from reelmark.sources.tables import SnapshotTable


def run_silver(
    lake: Lake,
    window: RunWindow,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
) -> list[LoadResult]:
    """Load each dataset whose bronze table is fresh and skip the stale ones."""

    def load_if_fresh(name: str) -> LoadResult:
        if not is_fresh(lake, name, run_time, policy.max_age):
            return LoadResult(SILVER, name, STALE)
        return load_dataset(
            lake, name, lake.bronze(name).read(), window, run_time, policy
        )

    steps = {name: partial(load_if_fresh, name) for name in DATASETS}
    return run_isolated(lake, SILVER, steps, policy.attempts)


def load_dataset(
    lake: Lake,
    name: str,
    source: DataFrame,
    window: RunWindow,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
) -> LoadResult:
    """Load one dataset and quarantine its invalid rows in their raw form."""
    cutoff = window.release_cutoff(policy.advance_cutoff)
    date_formats = policy.date_formats
    steps: dict[
        str, tuple[Callable[..., LoadResult], Callable[[], dict[str, Column]]]
    ] = {
        MOVIES.name: (
            partial(load_movies, cutoff=cutoff, date_formats=date_formats),
            partial(movie_faults, date_formats),
        ),
        USERS.name: (load_users, user_faults),
        RATINGS.name: (
            partial(load_ratings, window=window),
            partial(rating_faults, window.span()),
        ),
    }
    loader, build_checks = steps[name]
    invalid_df = DATASETS[name].unusable(source, build_checks())
    result, quarantined_count = run_concurrently(
        lake.spark,
        lambda: loader(lake, source, run_time=run_time),
        lambda: lake.quarantine(f"{SILVER}_{name}")
        .add(invalid_df, make_run_id(run_time))
        .count(),
    )
    return replace(result, rows_quarantined=quarantined_count)


def load_movies(
    lake: Lake,
    source: DataFrame,
    cutoff: datetime,
    run_time: datetime,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> LoadResult:
    """Overwrite the movie snapshot with the cleaned, deduplicated movies released by ``cutoff``."""
    movies_df = get_released_movies(source, timestamp(cutoff), date_formats)
    return _replace_snapshot(lake, lake.silver_movies, MOVIES, movies_df, run_time)


def load_users(lake: Lake, source: DataFrame, run_time: datetime) -> LoadResult:
    """Overwrite the user snapshot with the cleaned, deduplicated rows that have an ID."""
    return _replace_snapshot(
        lake, lake.silver_users, USERS, get_users_with_id(source), run_time
    )


def load_ratings(
    lake: Lake, source: DataFrame, window: RunWindow, run_time: datetime
) -> LoadResult:
    """Deduplicate the window's ratings after the high-water mark and append them by month.

    A multi-week window is loaded in one pass and logged per week. An empty batch writes
    neither files nor a ledger row.
    """
    span = window.span(after=lake.ledger.mark(SILVER, RATINGS.name))
    table = lake.silver_ratings
    batch_df = RATINGS.with_extras(get_valid_ratings(source, span)).distinct()
    with Scratch(lake.spark) as scratch:
        if table.read_span(span).isEmpty():
            # Common case: no existing rows to deduplicate against, so skip the staging write.
            table.append(batch_df)
            batch_df = table.read_span(span)
        else:
            batch_df = scratch.stage(batch_df)
            table.append(find_new_rows(table, batch_df))
        period_stats = compute_batch_stats(
            batch_df, RATINGS.mark_column, window.period_end(F.col("rated_at"))
        )
    if period_stats:
        table.add_columns(batch_df.columns)
    return log_load(lake, SILVER, RATINGS.name, period_stats, run_time)


def _replace_snapshot(
    lake: Lake,
    table: SnapshotTable,
    dataset: Dataset,
    df: DataFrame,
    run_time: datetime,
) -> LoadResult:
    # Label the snapshot with its run time, in case it is superseded before gold merges it.
    write_snapshot = partial(table.replace, label=format_path_timestamp(run_time))
    df = dataset.with_extras(df).distinct()
    metrics = F.max(dataset.mark_column), F.count("*")
    stats = BatchStats(
        to_naive_utc(run_time), *write_with_metrics(df, write_snapshot, *metrics)
    )
    period_stats = [stats] if stats.records else []
    return log_load(lake, SILVER, dataset.name, period_stats, run_time)
