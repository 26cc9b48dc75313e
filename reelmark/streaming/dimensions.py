"""Stream full exports into dimension tables. Each micro-batch has one or more complete exports."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmark import schemas
from reelmark.datasets import MOVIES, USERS
from reelmark.datasets.movies import get_released_movies
from reelmark.datasets.users import TRACKED_ATTRIBUTES, coerce_users
from reelmark.functions.times import timestamp
from reelmark.operators.merge import EXPORTED_AT, merge_type2
from reelmark.operators.quality import TableConstraints
from reelmark.plans.gold import merge_movies
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import GO_LIVE, now
from reelmark.schemas import BOOLEAN, TIME, columns
from reelmark.sources.lake import GOLD, Lake
from reelmark.sources.tables import SnapshotTable
from reelmark.streaming.runner import CheckpointedStream


def stream_movies(
    lake: Lake, stream: CheckpointedStream, cutoff: datetime = GO_LIVE
) -> StreamingQuery:
    """Upsert each movie's latest export into the movie dimension, regardless of arrival order."""

    def process_batch(exports_df: DataFrame, load_id: str) -> None:
        merge_movies(
            lake, get_released_movies(exports_df, timestamp(cutoff)), now(), load_id
        )

    return stream.start(
        process_batch, is_done=partial(lake.ledger.has_load, GOLD, MOVIES.name)
    )


def stream_users(
    lake: Lake, stream: CheckpointedStream, tracked: Sequence[str] = TRACKED_ATTRIBUTES
) -> StreamingQuery:
    """Maintain the SCD Type 2 :func:`user_history` of ``tracked`` from time-ordered exports."""
    history_table = user_history(lake, tracked)
    constraints = TableConstraints(_build_user_schema(tracked), USERS.rules.keys)

    def process_batch(exports_df: DataFrame, load_id: str) -> None:
        with Scratch(lake.spark) as scratch:
            valid_df, rejected_df = constraints.admit(
                coerce_users(exports_df), scratch, [EXPORTED_AT]
            )
            run_concurrently(
                lake.spark,
                lambda: lake.quarantine("user_history").add(rejected_df, load_id),
                lambda: history_table.replace(
                    merge_type2(
                        history_table.read(), valid_df, USERS.keys, tracked, scratch
                    )
                ),
            )

    return stream.start(process_batch)


def user_history(
    lake: Lake, tracked: Sequence[str] = TRACKED_ATTRIBUTES
) -> SnapshotTable:
    """Return the table that :func:`stream_users` maintains."""
    schema = columns(
        _build_user_schema(tracked), valid_from=TIME, valid_to=TIME, is_current=BOOLEAN
    )
    return lake.mart("user_history", schema)


def _build_user_schema(tracked: Sequence[str]) -> StructType:
    return StructType([schemas.USERS[name] for name in (*USERS.keys, *tracked)])
