"""Stream source ratings into the silver and gold layers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.datasets import RATINGS
from reelmark.datasets.ratings import (
    corrected_ratings,
    distinct_ratings,
    get_invalid_ratings,
)
from reelmark.functions.times import timestamp
from reelmark.operators.incremental import compute_batch_stats
from reelmark.plans.facts import upsert_ratings
from reelmark.plans.increments import find_new_rows
from reelmark.plans.outcome import log_load
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import with_task_sizing, write_with_metrics
from reelmark.schedule import now
from reelmark.sources.lake import Lake
from reelmark.streaming.runner import CheckpointedStream

# Streams accept ratings of any date. They log under separate layer names so that a future-dated
# rating cannot advance the scheduled loads' high-water mark and make them skip all rows.
SILVER_STREAM = "silver_stream"
GOLD_STREAM = "gold_stream"


def stream_to_silver(lake: Lake, stream: CheckpointedStream) -> StreamingQuery:
    """Append valid ratings to silver, deduplicating across batches however late they arrive."""

    def append_new_ratings(batch_df: DataFrame, _scratch: Scratch) -> None:
        lake.silver_ratings.append(find_new_rows(lake.silver_ratings, batch_df))

    return _start_ratings_stream(
        lake, stream, SILVER_STREAM, distinct_ratings, append_new_ratings
    )


def stream_to_gold(lake: Lake, stream: CheckpointedStream) -> StreamingQuery:
    """Upsert each key's latest received rating into the fact table, regardless of arrival order."""
    return _start_ratings_stream(
        lake, stream, GOLD_STREAM, corrected_ratings, partial(upsert_ratings, lake)
    )


def _start_ratings_stream(
    lake: Lake,
    stream: CheckpointedStream,
    layer: str,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, Scratch], object],
) -> StreamingQuery:
    """For each micro-batch, quarantine invalid rows, write the transformed rows and log once."""
    quarantine = lake.quarantine(f"{layer}_{RATINGS.name}")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        def quarantine_invalid_rows(df: DataFrame) -> None:
            quarantine.add(get_invalid_ratings(df), load_id)

        (row_count,) = write_with_metrics(
            batch_df, quarantine_invalid_rows, F.count("*")
        )
        # Unlike staging, caching preserves the partitioning by key for downstream joins.
        with with_task_sizing(batch_df.sparkSession, row_count):
            ratings_df = transform(batch_df).persist()
            try:
                batch_stats = compute_batch_stats(
                    ratings_df, RATINGS.mark_column, timestamp(None)
                )
                with Scratch(lake.spark) as scratch:
                    write(ratings_df, scratch)
            finally:
                ratings_df.unpersist()
        log_load(lake, layer, RATINGS.name, batch_stats, now(), load_id)

    return stream.start(
        process_batch, is_done=partial(lake.ledger.has_load, layer, RATINGS.name)
    )
