"""Per-dataset load results, with helpers for logging, retries and reporting."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.times import to_naive_utc, format_path_timestamp
from reelmark.operators.incremental import BatchStats, format_high_water_mark
from reelmark.operators.merge import ChangeCounts
from reelmark.runtime.session import run_concurrently, local_frame
from reelmark.schemas import BIGINT, TEXT, TIME, columns
from reelmark.sources.lake import Lake

LOADED = "loaded"
EMPTY = "empty"
STALE = "stale"
SKIPPED = "skipped"
FAILED = "failed"

_REPORT_SCHEMA = columns(
    run_at=TIME,
    layer=TEXT,
    dataset_name=TEXT,
    status=TEXT,
    records_loaded=BIGINT,
    max_value=TEXT,
    rows_inserted=BIGINT,
    rows_updated=BIGINT,
    rows_quarantined=BIGINT,
    rows_left_out=BIGINT,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one dataset into one layer.

    ``records_loaded`` and ``max_value`` are set only for non-empty loads, and ``changes`` only for
    gold loads. ``rows_left_out`` counts skipped valid ratings and is set only by delivery replays.
    """

    layer: str
    dataset_name: str
    status: str
    records_loaded: int | None = None
    max_value: str | None = None
    changes: ChangeCounts | None = None
    rows_quarantined: int | None = None
    rows_left_out: int | None = None
    error: Exception | None = None


def make_run_id(run_time: datetime) -> str:
    """Derive a batch run's ID from its run time, so a retry is recognised as the same load."""
    return f"run-{format_path_timestamp(run_time).removesuffix('.000000')}"


def log_load(
    lake: Lake,
    layer: str,
    dataset_name: str,
    period_stats: Sequence[BatchStats],
    run_time: datetime,
    load_id: str | None = None,
) -> LoadResult:
    """Record each period in the ledger and return the totals. Call after the data is written."""
    if not period_stats:
        log.info("%s %s: nothing to load", layer, dataset_name)
        return LoadResult(layer, dataset_name, EMPTY)
    lake.ledger.append(
        layer, dataset_name, period_stats, run_time, load_id or make_run_id(run_time)
    )
    row_count = sum(period.records for period in period_stats)
    high_water_mark = format_high_water_mark(
        max(
            (p.max_value for p in period_stats if p.max_value is not None), default=None
        )
    )
    log.info(
        "%s %s: loaded %d rows up to %s",
        layer,
        dataset_name,
        row_count,
        high_water_mark,
    )
    return LoadResult(layer, dataset_name, LOADED, row_count, high_water_mark)


def run_isolated(
    lake: Lake, layer: str, steps: Mapping[str, Callable[[], LoadResult]], attempts: int
) -> list[LoadResult]:
    """Run each dataset's step concurrently with retries. Failures are returned, not raised."""

    def run_with_retries(dataset_name: str) -> LoadResult:
        last_error = None
        for attempt in range(1, attempts + 1):
            try:
                return steps[dataset_name]()
            except Exception as error:
                log.exception("%s %s: attempt %d failed", layer, dataset_name, attempt)
                last_error = error
        return LoadResult(layer, dataset_name, FAILED, error=last_error)

    return run_concurrently(
        lake.spark, *(partial(run_with_retries, name) for name in steps)
    )


def raise_on_failure(results: Iterable[LoadResult]) -> list[LoadResult]:
    """Return the results, or raise the error from the first failed load."""
    results = list(results)
    for result in results:
        if result.error is not None:
            raise result.error
    return results


def build_load_report(
    spark: SparkSession, runs: Mapping[datetime, Iterable[LoadResult]]
) -> DataFrame:
    """Build a report with one row per load from results keyed by run time."""
    rows = [
        (
            to_naive_utc(run_time),
            result.layer,
            result.dataset_name,
            result.status,
            result.records_loaded,
            result.max_value,
            result.changes and result.changes.inserted,
            result.changes and result.changes.updated,
            result.rows_quarantined,
            result.rows_left_out,
        )
        for run_time, results in runs.items()
        for result in results
    ]
    return local_frame(spark, rows, _REPORT_SCHEMA)
