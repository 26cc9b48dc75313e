"""Roll back the latest gold run.

Each run records the versions of the three gold tables before it starts and after it ends. Tables
retain their earlier files, so these run records are enough to restore them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from reelmark.operators.incremental import BatchStats
from reelmark.plans.outcome import make_run_id
from reelmark.runtime import filesystem
from reelmark.sources.lake import GOLD, Lake
from reelmark.sources.ledger import ROLLBACK_LAYER
from reelmark.sources.tables import SnapshotTable

_RUN = "run"
_UNDOING = "undoing"
_UNDONE = "undone"
_ALL_TABLES = "all"


class RollbackError(RuntimeError):
    """Raised when there is no gold run or the latest one cannot be rolled back safely."""


@dataclass(frozen=True)
class _RunRecord:
    """A run's table versions and rollback state. Only the latest record is used."""

    load_id: str
    before: dict[str, int]
    after: dict[str, int] | None = None
    state: str = _RUN


@contextmanager
def undoable_run(lake: Lake, run_time: datetime) -> Iterator[str]:
    """Record the table versions before and after a gold run, and yield its load ID.

    A retry resumes the previous run. Repeating a rolled-back run generates a new ID.
    """
    record_number, last_record = _read_latest_run_record(lake)
    record = _RunRecord(make_run_id(run_time), _versions(lake))
    if (
        last_record
        and last_record.load_id.startswith(record.load_id)
        and last_record.state == _RUN
    ):
        record = replace(last_record, after=None)
    elif last_record and lake.ledger.has_load(
        ROLLBACK_LAYER, _ALL_TABLES, record.load_id
    ):
        record = replace(record, load_id=f"{record.load_id}-{record_number}")
    _append_run_record(lake, record)
    try:
        yield record.load_id
    finally:
        _append_run_record(lake, replace(record, after=_versions(lake)))


def roll_back_gold(lake: Lake, run_time: datetime) -> str:
    """Restore the gold tables and high-water marks to before the latest gold run; return its ID.

    Only fact partitions that the run changed are restored, and no files or ledger rows are deleted.
    Rollback is idempotent and can be rerun after an interruption. It is rejected if another job has
    since modified the run's output, or if the earlier files have been expired.
    """
    _, record = _read_latest_run_record(lake)
    if record is None:
        raise RollbackError(f"{lake.root} has had no gold run")
    if record.state == _RUN:
        record = replace(record, after=record.after or _versions(lake), state=_UNDOING)
        _validate_rollback(lake, record)
        _append_run_record(lake, record)
    if record.state == _UNDOING:
        # Reset the high-water marks first: any data beyond them can safely be reloaded.
        empty_stats = [BatchStats(None, None, 0)]
        lake.ledger.append(
            ROLLBACK_LAYER, _ALL_TABLES, empty_stats, run_time, record.load_id
        )
        lake.gold_ratings.restore(_get_changed_month_writes(lake, record, "before"))
        for name, table in _get_dimension_tables(lake).items():
            label = f"before-{record.load_id}"
            if record.before[name] != record.after[name] and table.label() != label:
                table.replace(
                    table.read(_get_versions_by_number(table)[record.before[name]]),
                    label,
                )
        _append_run_record(lake, replace(record, state=_UNDONE))
    return record.load_id


def _validate_rollback(lake: Lake, record: _RunRecord) -> None:
    fact_table = lake.gold_ratings
    current_writes = fact_table.contents().months
    expired = fact_table.lacks(_get_changed_month_writes(lake, record, "before"))
    run_writes = _get_changed_month_writes(lake, record, "after")
    changed = [
        month for month in run_writes if current_writes.get(month) != run_writes[month]
    ]
    for name, table in _get_dimension_tables(lake).items():
        versions = _get_versions_by_number(table)
        if max(versions) != record.after[name] != record.before[name]:
            changed.append(name)
        if record.before[name] not in (*versions, record.after[name]):
            expired.append(name)
    if changed or expired:
        raise RollbackError(
            f"since {record.load_id}, changed: {changed}; expired: {expired}"
        )


def _get_changed_month_writes(
    lake: Lake, record: _RunRecord, as_of: str
) -> dict[str, list[str]]:
    """Return the write IDs of each month that a run changed, as of ``before`` or ``after`` it."""
    snapshots = {
        "before": lake.gold_ratings.contents(record.before["ratings"]).months,
        "after": lake.gold_ratings.contents(record.after["ratings"]).months,
    }
    changed_months = [
        m for m, ids in snapshots["after"].items() if snapshots["before"].get(m) != ids
    ]
    return {month: snapshots[as_of].get(month, []) for month in changed_months}


def _get_dimension_tables(lake: Lake) -> dict[str, SnapshotTable]:
    return {"movies": lake.gold_movies, "users": lake.gold_users}


def _get_versions_by_number(table: SnapshotTable) -> dict[int, str]:
    return {table.number_of(version): version for version in table.history()}


def _versions(lake: Lake) -> dict[str, int]:
    versions = {
        name: table.number_of(table.version())
        for name, table in _get_dimension_tables(lake).items()
    }
    return {**versions, "ratings": lake.gold_ratings.contents().number}


def _read_latest_run_record(lake: Lake) -> tuple[int, _RunRecord | None]:
    record_number = filesystem.find_last_record_number(
        lake.spark, _run_records_path(lake)
    )
    if not record_number:
        return 0, None
    return record_number, _RunRecord(
        **filesystem.read_record(
            lake.spark, f"{_run_records_path(lake)}/{record_number}.json"
        )
    )


def _append_run_record(lake: Lake, record: _RunRecord) -> None:
    record_number = (
        filesystem.find_last_record_number(lake.spark, _run_records_path(lake)) + 1
    )
    filesystem.write_record(
        lake.spark, f"{_run_records_path(lake)}/{record_number}.json", asdict(record)
    )


def _run_records_path(lake: Lake) -> str:
    return f"{lake.root}/{GOLD}/_runs"
