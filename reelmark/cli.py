"""Command-line interface for the pipeline jobs. Timestamps are ISO 8601 and default to UTC."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmark import schemas
from reelmark.datasets import RATINGS
from reelmark.datasets.users import USER_ATTRIBUTES
from reelmark.plans import (
    backlog,
    bronze,
    gold,
    maintenance,
    repairs,
    rollback,
    silver,
    weekly,
)
from reelmark.plans.outcome import LoadResult
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.queries.catalog import all_queries
from reelmark.reports.lake import count_quarantined_rows, count_table_rows
from reelmark.reports.ledger import get_current_watermarks
from reelmark.runtime.session import build_session
from reelmark.schedule import GO_LIVE, RunWindow, now
from reelmark.sources.files import write_table
from reelmark.sources.lake import GOLD, SILVER, Lake
from reelmark.streaming.ratings import stream_to_gold, stream_to_silver
from reelmark.streaming.runner import (
    MAX_FILES_PER_BATCH,
    CheckpointedStream,
    read_parquet_stream,
)

Command = Callable[[Namespace], list[LoadResult] | None]

# A source missing more than this fraction of a month is treated as a partial extract, not deletes.
_MAX_LOSS_RATIO = 0.05

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's folder"},
    "--source": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("DATASET", "PATH"),
        "help": "a CSV or Parquet source; repeat for each dataset",
    },
    "--start": {
        **_TIME_OPTION,
        "help": "start of the window; by default the layer's high-water mark",
    },
    "--end": {**_TIME_OPTION, "required": True, "help": "end of the window, excluded"},
    "--go-live": {
        **_TIME_OPTION,
        "default": GO_LIVE,
        "help": "end of the initial load",
    },
    "--run-time": {
        **_TIME_OPTION,
        "help": "time to judge freshness by and to log; by default now",
    },
    "--attempts": {"type": int, "help": "tries per dataset and layer"},
    "--max-age": {
        "type": lambda days: timedelta(days=float(days)),
        "metavar": "DAYS",
        "help": "how old a source may be and still count as fresh",
    },
    "--tracked": {
        "nargs": "+",
        "choices": USER_ATTRIBUTES,
        "help": "the attributes whose change opens a new version of a user",
    },
    "--advance-cutoff": {
        "action": "store_true",
        "help": "admit films released after go-live",
    },
    "--date-formats": {
        "nargs": "+",
        "metavar": "FORMAT",
        "help": "the formats of release dates, such as M/d/yyyy; the first that fits counts",
    },
    "--force": {
        "action": "store_true",
        "help": "go on even if the source lacks much of the month",
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "the versions of each table that do not expire",
    },
    "--file-mb": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES >> 20,
        "help": "size of a file",
    },
    "--max-files": {
        "type": int,
        "default": MAX_FILES_PER_BATCH,
        "help": "files in a micro-batch",
    },
    "--month": {"required": True, "help": "the month, as yyyy-MM"},
    "--layer": {"required": True, "choices": (SILVER, GOLD)},
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--checkpoint": {"required": True, "help": "the folder in which progress is saved"},
    "--interval": {
        "help": "keep running and look for input this often, e.g. '1 minute'"
    },
    "--name": {"required": True, "choices": sorted(all_queries()), "metavar": "NAME"},
    "--tables": {"required": True, "help": "the folder with the input tables"},
    "--output": {
        "help": "a new folder for the result; by default its first rows are printed"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its load results. Return exit status 1 if any load failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmark").setLevel(logging.INFO)
    results = args.command(args) or []
    for result in results:
        print(
            result.layer,
            result.dataset_name,
            result.status,
            result.records_loaded or "",
            sep="\t",
        )
    return int(any(result.error for result in results))


def _run_bronze(args: Namespace) -> list[LoadResult]:
    """Validate source files and ingest them into bronze."""
    return bronze.ingest_paths(
        _get_lake(args), dict(args.source), _build_run_policy(args)
    )


def _run_silver(args: Namespace) -> list[LoadResult]:
    """Clean each fresh bronze dataset and load it into silver."""
    return silver.run_silver(*_build_run_args(args))


def _run_gold(args: Namespace) -> list[LoadResult]:
    """Merge silver into the dimensions and the fact table."""
    return gold.run_gold(*_build_run_args(args))


def _run_weekly(args: Namespace) -> list[LoadResult]:
    """Run bronze, silver and, if all datasets are fresh, gold."""
    bronze_results = _run_bronze(args)
    return bronze_results + weekly.run_from_bronze(*_build_run_args(args))


def _backfill(args: Namespace) -> list[LoadResult]:
    """Backfill bronze ratings into silver and gold: the initial load, then each week since go-live."""
    lake, source_df = _get_lake_and_ratings(args)
    return backlog.backfill_ratings(
        lake, source_df, args.go_live, args.end, args.run_time
    )


def _catch_up(args: Namespace) -> list[LoadResult]:
    """Load bronze ratings past the gold watermark directly into the fact table."""
    lake, source_df = _get_lake_and_ratings(args)
    return [backlog.catch_up_ratings(lake, source_df, args.end, args.run_time)]


def _restate(args: Namespace) -> None:
    """Rebuild one month of the fact table from the bronze ratings."""
    max_loss_ratio = 1.0 if args.force else _MAX_LOSS_RATIO
    repairs.restate_month(*_get_lake_and_ratings(args), args.month, max_loss_ratio)


def _purge(args: Namespace) -> None:
    """Delete fact rows missing from the bronze ratings, which must contain the full history."""
    max_loss_ratio = 1.0 if args.force else _MAX_LOSS_RATIO
    deleted_by_month = repairs.purge_withdrawn(
        *_get_lake_and_ratings(args), max_loss_ratio
    )
    for month in sorted(deleted_by_month):
        print(month, deleted_by_month[month], sep="\t")


def _repair_users(args: Namespace) -> None:
    """Repair gaps and overlaps in the user dimension's validity intervals."""
    print(
        repairs.repair_user_history(_get_lake(args)).where("was_repaired").count(),
        "mended",
    )


def _rollback(args: Namespace) -> None:
    """Roll back the latest gold run."""
    print(rollback.roll_back_gold(_get_lake(args), args.run_time), "undone")


def _correct(args: Namespace) -> None:
    """Upsert late-arriving ratings and corrections behind the gold watermark."""
    changes_df = repairs.apply_corrections(*_get_lake_and_ratings(args))
    changes_df.groupBy("change_type").count().show()


def _stream(args: Namespace) -> None:
    """Stream incoming rating files into silver or gold."""
    stream_df = read_parquet_stream(
        _get_session(), args.inbox, schemas.RECEIVED_RATINGS, args.max_files
    )
    stream = CheckpointedStream(stream_df, args.checkpoint, args.interval)
    job = stream_to_silver if args.layer == SILVER else stream_to_gold
    job(_get_lake(args), stream).awaitTermination()


def _maintain(args: Namespace) -> None:
    """Compact small files and print expired directories for the lake owner to delete."""
    maintenance.maintain(_get_lake(args), args.keep, args.file_mb << 20, expire=print)


def _status(args: Namespace) -> None:
    """Print table watermarks, row counts and quarantined row counts."""
    lake = _get_lake(args)
    join_keys = ["layer", "dataset_name"]
    row_counts_df = count_table_rows(lake, [SILVER, GOLD])
    get_current_watermarks(lake.ledger.in_force()).join(
        row_counts_df, join_keys
    ).orderBy(join_keys).show()
    count_quarantined_rows(lake).show()


def _list_queries(_args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a built-in query against a directory of Parquet tables."""
    result_df = all_queries()[args.name](_get_session(), args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_lake(args: Namespace) -> Lake:
    return Lake(_get_session(), args.lake)


def _build_run_args(args: Namespace) -> tuple[Lake, RunWindow, datetime, RunPolicy]:
    window = RunWindow(args.start, args.end, args.go_live)
    return _get_lake(args), window, args.run_time, _build_run_policy(args)


def _build_run_policy(args: Namespace) -> RunPolicy:
    tracked_columns = tuple(args.tracked)
    date_formats = tuple(args.date_formats)
    return RunPolicy(
        args.attempts, args.max_age, args.advance_cutoff, tracked_columns, date_formats
    )


def _get_lake_and_ratings(args: Namespace) -> tuple[Lake, DataFrame]:
    lake = _get_lake(args)
    return lake, lake.bronze(RATINGS.name).read()


def _build_parser() -> argparse.ArgumentParser:
    run_flags = ("--lake", "--start", "--end", "--go-live", "--run-time", "--attempts")
    cleaning_flags = ("--max-age", "--advance-cutoff", "--date-formats")
    stream_flags = ("--inbox", "--checkpoint", "--interval", "--max-files")
    commands: dict[str, tuple[Command, tuple[str, ...]]] = {
        "bronze": (_run_bronze, ("--lake", "--source", "--attempts")),
        "silver": (_run_silver, (*run_flags, *cleaning_flags)),
        "gold": (_run_gold, (*run_flags, "--tracked")),
        "weekly": (_run_weekly, (*run_flags, "--source", *cleaning_flags, "--tracked")),
        "backfill": (_backfill, ("--lake", "--end", "--go-live", "--run-time")),
        "catch-up": (_catch_up, ("--lake", "--end", "--run-time")),
        "restate": (_restate, ("--lake", "--month", "--force")),
        "correct": (_correct, ("--lake",)),
        "purge": (_purge, ("--lake", "--force")),
        "mend-users": (_repair_users, ("--lake",)),
        "rollback": (_rollback, ("--lake", "--run-time")),
        "stream": (_stream, ("--lake", "--layer", *stream_flags)),
        "maintain": (_maintain, ("--lake", "--keep", "--file-mb")),
        "status": (_status, ("--lake",)),
        "queries": (_list_queries, ()),
        "query": (_query, ("--name", "--tables", "--output")),
    }
    parser = argparse.ArgumentParser(prog="reelmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        subparser.set_defaults(
            command=command, run_time=now(), **asdict(DEFAULT_POLICY)
        )
    return parser
