"""File compaction and version retention. Run on demand, and only while no load is running."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from reelmark.datasets import DATASETS, MOVIES, USERS
from reelmark.plans.gold import get_unmerged_exports
from reelmark.runtime.session import run_concurrently
from reelmark.sources.lake import Lake

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class MaintenanceResult:
    """The folders that were compacted, and the expired folders that readers no longer need."""

    compacted: list[str]
    expired: list[str]


def maintain(
    lake: Lake,
    keep: int = 2,
    file_bytes: int = TARGET_FILE_BYTES,
    expire: Callable[[str], None] | None = None,
) -> MaintenanceResult:
    """Compact small files in the tables and the ledger, and find the folders to expire.

    Each table retains its last ``keep`` versions; silver also retains any not yet merged into gold.
    Compacted files are written alongside the old ones before readers switch to them, so an
    interruption never loses or duplicates data, and a second call rewrites nothing.

    The library never deletes from a caller's lake. Each expired folder is passed to ``expire``,
    the caller's optional deletion callback, and listed in the result.
    """
    if keep < 1:
        raise ValueError("a table has to keep its current version")
    silver_snapshots = {MOVIES.name: lake.silver_movies, USERS.name: lake.silver_users}
    tables = [
        *map(lake.bronze, DATASETS),
        *silver_snapshots.values(),
        lake.silver_ratings,
    ]
    tables += [
        lake.gold_movies,
        lake.gold_users,
        lake.gold_ratings,
        lake.gold_confirmations,
    ]
    compactions = [
        lake.ledger.compact,
        *(partial(table.compact, file_bytes) for table in tables),
    ]
    compacted = list(chain.from_iterable(run_concurrently(lake.spark, *compactions)))

    unmerged_folders = {
        f"{table.path}/{version}"
        for name, table in silver_snapshots.items()
        for version in get_unmerged_exports(lake, DATASETS[name], table)
    }
    superseded = chain(
        lake.ledger.superseded(), *(table.superseded(keep) for table in tables)
    )
    expired = [folder for folder in superseded if folder not in unmerged_folders]
    for folder in expired if expire else ():
        expire(folder)
    return MaintenanceResult(compacted, expired)
