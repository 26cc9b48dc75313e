"""Source to bronze: validate the columns, report missing values and land the data unchanged."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS
from reelmark.functions.times import to_naive_utc, format_path_timestamp
from reelmark.operators.quality import check_columns, count_missing
from reelmark.plans.outcome import LoadResult, run_isolated
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.runtime.session import run_concurrently, write_with_metrics
from reelmark.schemas import ORIGIN_COLUMN
from reelmark.sources.deliveries import LANDED, UNREADABLE, read_file
from reelmark.sources.files import infer_format, last_modified, read_sources
from reelmark.sources.lake import BRONZE, Lake

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a source is missing expected columns. Nothing in its delivery is ingested."""


@dataclass(frozen=True)
class Source:
    """A raw source dataset, with its required columns and last modification time."""

    rows: DataFrame
    expected_columns: Sequence[str]
    modified_at: datetime | None


def ingest_sources(
    lake: Lake, sources: Mapping[str, Source], policy: RunPolicy = DEFAULT_POLICY
) -> list[LoadResult]:
    """Check that all sources have their expected columns, then overwrite their bronze tables."""
    for name, source in sources.items():
        check = check_columns(
            {*source.rows.columns} - {ORIGIN_COLUMN}, source.expected_columns
        )
        if check.missing:
            raise MissingColumnsError(f"{name} lacks the columns {check.missing}")
        if check.extra:
            log.warning("%s has the extra columns %s", name, check.extra)
    steps = {
        name: partial(_write_bronze, lake, name, source.rows, source.modified_at)
        for name, source in sources.items()
    }
    return run_isolated(lake, BRONZE, steps, policy.attempts)


def ingest_paths(
    lake: Lake, paths: Mapping[str, str], policy: RunPolicy = DEFAULT_POLICY
) -> list[LoadResult]:
    """Ingest CSV or Parquet files by dataset name. An unreadable file does not block the others."""
    dfs, failures = read_sources(lake.spark, paths)
    sources = {
        name: Source(
            df,
            _get_expected_columns(name, paths[name]),
            last_modified(lake.spark, paths[name]),
        )
        for name, df in dfs.items()
    }
    unreadable = [
        LoadResult(BRONZE, name, UNREADABLE, error=error)
        for name, error in failures.items()
    ]
    return ingest_sources(lake, sources, policy) + unreadable


def ingest_inspected_files(
    lake: Lake,
    manifest: Iterable[Row],
    lines_df: DataFrame,
    policy: RunPolicy = DEFAULT_POLICY,
) -> list[LoadResult]:
    """Ingest delivered files, given their manifest rows from ``validate_files``.

    Validation findings are logged for every file. Each dataset's landed files are written in
    delivery order, so after a failed write bronze still holds the previous file.
    """
    landed_files: dict[str, list[Row]] = {}
    for file in sorted(manifest, key=lambda file: (file.delivered_at, file.file_id)):
        _log_file_findings(file)
        if file.status == LANDED:
            landed_files.setdefault(file.dataset_name, []).append(file)

    def write_dataset_files(name: str) -> list[LoadResult]:
        results = []
        for file in landed_files[name]:
            df = read_file(lines_df, file.file_id, file.header, file.record_count)
            step = partial(_write_bronze, lake, name, df, file.modified_at)
            results += run_isolated(lake, BRONZE, {name: step}, policy.attempts)
        return results

    dataset_results = run_concurrently(
        lake.spark, *(partial(write_dataset_files, name) for name in landed_files)
    )
    return [result for results in dataset_results for result in results]


def is_fresh(
    lake: Lake, dataset_name: str, run_time: datetime, max_age: timedelta
) -> bool:
    """Return whether a bronze table's source was modified at most ``max_age`` before the run."""
    label = lake.bronze(dataset_name).label()
    if label is None:
        return False
    return datetime.fromisoformat(label) >= to_naive_utc(run_time) - max_age


def _get_expected_columns(name: str, path: str) -> Sequence[str]:
    if name not in DATASETS:
        return ()
    dataset = DATASETS[name]
    return (
        dataset.file_columns
        if infer_format(path) == "csv"
        else dataset.raw_schema.names
    )


def _write_bronze(
    lake: Lake, name: str, rows: DataFrame, modified_at: datetime | None
) -> LoadResult:
    # Label the table with the source's modification time so an old file does not appear fresh.
    write = partial(
        lake.bronze(name).replace,
        label=modified_at and format_path_timestamp(modified_at),
    )
    row_count, *null_counts = write_with_metrics(
        rows, write, F.count("*"), *map(count_missing, rows.schema)
    )
    missing = {
        column: count for column, count in zip(rows.columns, null_counts) if count
    }
    log.info("%s has %d missing values: %s", name, sum(null_counts), missing)
    return LoadResult(BRONZE, name, LANDED, row_count)


def _log_file_findings(file: Row) -> None:
    if file.status != LANDED:
        log.warning("%s is %s", file.file_path, file.status)
    if file.status == UNREADABLE:
        return
    if file.missing_columns:
        log.warning("%s lacks the columns %s", file.file_path, file.missing_columns)
    if file.extra_columns:
        log.warning("%s has the extra columns %s", file.file_path, file.extra_columns)
    if file.status != LANDED:
        missing = {
            name: count for name, count in zip(file.header, file.column_nulls) if count
        }
        log.info(
            "%s has %d missing values: %s", file.file_path, file.null_count, missing
        )
