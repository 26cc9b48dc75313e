"""Backfill and catch-up jobs for missed weeks and exports.

Each job processes the whole backlog in one pass. It leaves the tables and the ledger in the same
state as if the missed runs had executed sequentially.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import RATINGS, USERS
from reelmark.datasets.movies import get_released_movies
from reelmark.datasets.ratings import get_valid_ratings
from reelmark.datasets.users import get_users_with_id, coerce_users
from reelmark.functions.times import week_end
from reelmark.operators.keys import drop_conflicts
from reelmark.operators.merge import EXPORTED_AT, merge_type2
from reelmark.plans import gold, silver
from reelmark.plans.outcome import LoadResult
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import local_frame
from reelmark.schedule import RunWindow
from reelmark.sources.lake import GOLD, Lake


def backfill_ratings(
    lake: Lake, source_df: DataFrame, start: datetime, end: datetime, run_time: datetime
) -> list[LoadResult]:
    """Load silver and gold with all history up to ``start`` and each week from there to ``end``."""
    window = RunWindow(None, end, go_live=start)
    return [
        silver.load_ratings(lake, source_df, window, run_time),
        gold.load_ratings(lake, window, run_time),
    ]


def catch_up_ratings(
    lake: Lake, source_df: DataFrame, end: datetime, run_time: datetime
) -> LoadResult:
    """Upsert every week between the gold watermark and ``end`` directly from the source."""
    span = RunWindow(None, end).span(after=lake.ledger.mark(GOLD, RATINGS.name))
    backlog_df = get_valid_ratings(source_df, span)
    return gold.merge_ratings(lake, backlog_df, week_end(F.col("rated_at")), run_time)


def catch_up_users(lake: Lake, exports_df: DataFrame, run_time: datetime) -> LoadResult:
    """Merge raw user exports into the dimension, keeping every intermediate version."""
    return gold.merge_users(lake, get_users_with_id(exports_df), run_time)


def catch_up_movies(
    lake: Lake, exports_df: DataFrame, run_time: datetime
) -> LoadResult:
    """Merge raw movie exports into the dimension, filtered to movies released by export time."""
    return gold.merge_movies(
        lake, get_released_movies(exports_df, F.col(EXPORTED_AT)), run_time
    )


def rebuild_users(
    lake: Lake, exports_df: DataFrame, tracked_cols: Sequence[str]
) -> None:
    """Overwrite the user dimension with a history rebuilt solely from archived exports.

    A user with conflicting rows in an export is treated as absent from that export.
    """
    users_df = coerce_users(exports_df).select(*schemas.USERS.names, EXPORTED_AT)
    deduped_df = drop_conflicts(users_df, [*USERS.keys, EXPORTED_AT])
    empty_df = local_frame(lake.spark, [], schemas.USER_VERSIONS)
    with Scratch(lake.spark) as scratch:
        lake.gold_users.replace(
            merge_type2(empty_df, deduped_df, USERS.keys, tracked_cols, scratch)
        )
