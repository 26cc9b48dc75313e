"""Load archived CSV deliveries into the warehouse."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import DATASETS, RATINGS
from reelmark.datasets.ratings import distinct_ratings
from reelmark.functions.logic import first_matching_label
from reelmark.functions.times import timestamp
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import (
    compute_batch_stats,
    is_late,
    split_late_records,
)
from reelmark.operators.keys import get_latest_per_key
from reelmark.plans.bronze import ingest_inspected_files
from reelmark.plans.facts import ARRIVAL_ORDER, upsert_ratings
from reelmark.plans.increments import find_new_rows
from reelmark.plans.outcome import (
    SKIPPED,
    LoadResult,
    log_load,
    raise_on_failure,
    make_run_id,
)
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.plans.silver import load_dataset
from reelmark.plans.weekly import run_from_bronze
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import ALL_TIME, MICROSECOND, RunWindow, get_week_start
from reelmark.sources.deliveries import (
    LANDED,
    REJECTED,
    validate_files,
    parse_dataset_strict,
    read_file,
)
from reelmark.sources.lake import BRONZE, GOLD, SILVER, Lake

SKIPPED_RATINGS = "left_out_ratings"


def load_rating_files(
    lake: Lake, files_df: DataFrame, lines_df: DataFrame, run_time: datetime
) -> LoadResult:
    """Upsert overlapping rating extracts; later deliveries and lines take precedence.

    Invalid records are quarantined with their raw text, file and reason. Each file with valid
    records gets a ledger row.
    """
    is_valid = F.col("reason").isNull()
    records_df = parse_dataset_strict(files_df, lines_df, RATINGS).withColumnRenamed(
        "delivered_at", "received_at"
    )
    records_df = records_df.withColumn("csv_text", F.when(~is_valid, F.col("csv_text")))
    with Scratch(lake.spark) as scratch:
        valid_df, rejected_df = scratch.split(records_df, is_valid)
        valid_df = valid_df.select(schemas.GOLD_RATINGS.names)
        rejected_df = rejected_df.select("file_id", "line_id", "csv_text", "reason")
        latest_df = get_latest_per_key(valid_df, RATINGS.keys, ARRIVAL_ORDER)
        changes, quarantined_count, file_stats = run_concurrently(
            lake.spark,
            lambda: upsert_ratings(lake, scratch.stage(latest_df), scratch).counts,
            lambda: lake.quarantine("rating_records")
            .add(rejected_df, make_run_id(run_time))
            .count(),
            lambda: compute_batch_stats(
                valid_df, RATINGS.mark_column, F.col("received_at"), "file_id"
            ),
        )
    result = log_load(lake, GOLD, RATINGS.name, file_stats, run_time)
    return replace(result, changes=changes, rows_quarantined=quarantined_count)


def load_files_to_silver(
    lake: Lake,
    manifest_df: DataFrame,
    lines_df: DataFrame,
    policy: RunPolicy = DEFAULT_POLICY,
) -> Iterator[tuple[Row, LoadResult]]:
    """Load each landed file through bronze into silver, in order, yielding it with its result.

    Ratings are loaded regardless of their timestamp. Files in the same delivery are logged one
    microsecond apart.
    """
    landed_df = manifest_df.where(
        (F.col("status") == LANDED) & F.col("dataset_name").isin(*DATASETS)
    )
    for delivered_at, delivery in _group_by_delivery(landed_df):
        for index, file in enumerate(delivery):
            raise_on_failure(ingest_inspected_files(lake, [file], lines_df, policy))
            name = file.dataset_name
            run_time = delivered_at + index * MICROSECOND
            source_df = lake.bronze(name).read()
            yield file, load_dataset(lake, name, source_df, ALL_TIME, run_time, policy)


def replay_deliveries(
    lake: Lake,
    files_df: DataFrame,
    lines_df: DataFrame,
    policy: RunPolicy = DEFAULT_POLICY,
) -> dict[datetime, list[LoadResult]]:
    """Run the weekly pipeline as of each delivery time, in order; return the results by run time.

    A rejected delivery aborts its run. An unreadable, missing or outdated file leaves its dataset
    stale, which blocks the gold load. Once unblocked, gold merges every snapshot and all ratings
    that reached silver in the meantime. Failed steps are retried.

    Landed ratings that a run skips are quarantined as ``left_out_ratings`` and counted. Ratings in
    files that never landed are not loaded; :func:`load_rating_files` recovers both.
    """
    return {
        delivered_at: _run_delivery(lake, delivery, lines_df, delivered_at, policy)
        for delivered_at, delivery in _group_by_delivery(
            validate_files(files_df, lines_df)
        )
    }


def _group_by_delivery(manifest_df: DataFrame) -> Iterator[tuple[datetime, list[Row]]]:
    """Group the manifest (one row per file) into deliveries, in chronological order."""
    manifest = sorted(manifest_df.collect(), key=attrgetter("delivered_at", "file_id"))
    return (
        (ts, list(files)) for ts, files in groupby(manifest, attrgetter("delivered_at"))
    )


def _run_delivery(
    lake: Lake,
    delivery: list[Row],
    lines_df: DataFrame,
    run_time: datetime,
    policy: RunPolicy,
) -> list[LoadResult]:
    results = ingest_inspected_files(lake, delivery, lines_df, policy)
    results += [
        LoadResult(BRONZE, f.dataset_name, f.status)
        for f in delivery
        if f.status != LANDED
    ]
    if any(file.status == REJECTED for file in delivery):
        return results + [
            LoadResult(layer, name, SKIPPED)
            for layer in (SILVER, GOLD)
            for name in DATASETS
        ]
    window = RunWindow(None, get_week_start(run_time))
    watermarks = {
        layer: lake.ledger.mark(layer, RATINGS.name) for layer in (SILVER, GOLD)
    }
    results += run_from_bronze(lake, window, run_time, policy)

    rating_files = [
        f for f in delivery if (f.dataset_name, f.status) == (RATINGS.name, LANDED)
    ]
    if not rating_files:
        return results
    raw_dfs = (
        read_file(lines_df, f.file_id, f.header, f.record_count) for f in rating_files
    )
    landed_df = union_all(map(distinct_ratings, raw_dfs))
    skipped_count = _store_skipped_ratings(
        lake, landed_df.distinct(), watermarks, window, run_time
    )
    return [
        (
            replace(result, rows_left_out=skipped_count)
            if (result.layer, result.dataset_name) == (SILVER, RATINGS.name)
            else result
        )
        for result in results
    ]


def _store_skipped_ratings(
    lake: Lake,
    landed_df: DataFrame,
    watermarks: dict[str, datetime | None],
    window: RunWindow,
    run_time: datetime,
) -> int:
    """Quarantine and count the ratings that are neither in gold nor pending in silver."""
    rated_at = F.col("rated_at")
    reasons = {
        "behind_mark": is_late(
            rated_at, F.greatest(*map(timestamp, watermarks.values()))
        ),
        "past_window": ~window.span().holds(rated_at),
    }
    with Scratch(lake.spark) as scratch:
        on_time_df, late_df = split_late_records(
            scratch.stage(landed_df), "rated_at", watermarks[GOLD]
        )
        missing_dfs = [
            find_new_rows(lake.silver_ratings, on_time_df, with_extras=False)
        ]
        missing_dfs.append(
            find_new_rows(replace(lake.gold_ratings, schema=schemas.RATINGS), late_df)
        )
        skipped_df = union_all(missing_dfs).withColumn(
            "reason", first_matching_label(reasons, "not_loaded")
        )
        return (
            lake.quarantine(SKIPPED_RATINGS)
            .add(skipped_df, make_run_id(run_time))
            .count()
        )
