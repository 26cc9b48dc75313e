"""Per-key time series operators that avoid sorting all of a key's rows in a single task."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_false
from reelmark.functions.times import seconds_between, timestamp
from reelmark.runtime.scratch import Scratch

VERSIONS_PER_SLICE = 16
# Broadcast threshold for the extents of long histories, in rows of 32 bytes each.
_MAX_BROADCAST_HISTORIES = 500_000


def with_next_start(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``next_start``: the key's next ``valid_from``, or null for its last version.

    Range partitioning splits a long history into partitions that are sorted independently. Only
    the last version in each then needs a cross-partition lookup. The result does not depend on the
    partition boundaries.
    """
    partitioned_df = versions_df.repartitionByRange(key, "valid_from")
    local_window = Window.partitionBy(key, "piece").orderBy("valid_from")
    windowed_df = partitioned_df.withColumn(
        "piece", F.spark_partition_id()
    ).withColumns(
        {
            "next_start": F.lead("valid_from").over(local_window),
            "piece_start": F.first("valid_from").over(local_window),
        }
    )
    resolved_partition_id = F.when(F.col("next_start").isNotNull(), F.col("piece"))
    boundary_window = Window.partitionBy(key, resolved_partition_id).orderBy(
        "valid_from"
    )
    next_start = F.coalesce("next_start", F.lead("piece_start").over(boundary_window))
    return windowed_df.select(*versions_df.columns, next_start.alias("next_start"))


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    versions_per_slice: int = VERSIONS_PER_SLICE,
) -> DataFrame:
    """Join each event to its key's latest version with ``valid_from`` at or before ``time_col``.

    An event that precedes all versions gets the earliest one, and an event whose key has no
    versions gets nulls. Events are never dropped or duplicated.

    Joining on the key alone would compare each event with every version of its key. Long histories
    are therefore split into equal time slices, and the slice becomes part of the join key. They are
    rare, so events get their slice from a broadcast join and are shuffled only once.
    """
    scratch = Scratch(events_df.sparkSession)
    extents_df = versions_df.groupBy(key).agg(
        F.min("valid_from").alias("first_start"),
        (seconds_between(F.min("valid_from"), F.max("valid_from")) + 1).alias("extent"),
        F.ceil(F.count("*") / versions_per_slice).alias("slices"),
    )
    extents_df = scratch.stage(extents_df)
    long_histories_df = extents_df.where(F.col("slices") > 1)
    if long_histories_df.count() <= _MAX_BROADCAST_HISTORIES:
        long_histories_df = F.broadcast(long_histories_df)
    end_time = F.coalesce("next_start", "valid_from")
    intervals_df = with_next_start(versions_df, key).join(extents_df, key)
    periods_df = intervals_df.select(
        F.col(key).alias("period_key"),
        F.explode(
            F.sequence(_slice_index(F.col("valid_from")), _slice_index(end_time))
        ).alias("period_slice"),
        F.nullif("valid_from", "first_start").alias("period_start"),
        F.col("next_start").alias("period_end"),
        *(name for name in versions_df.columns if name != key),
    )
    sliced_events_df = events_df.join(long_histories_df, key, "left").select(
        *events_df.columns, _slice_index(F.col(time_col)).alias("slice")
    )
    join_condition = (
        (F.col(key) == F.col("period_key"))
        & (F.col("slice") == F.col("period_slice"))
        & ~null_to_false(F.col(time_col) < F.col("period_start"))
        & ~null_to_false(F.col(time_col) >= F.col("period_end"))
    )
    return sliced_events_df.join(periods_df, join_condition, "left").drop(
        "slice", "period_key", "period_slice", "period_start", "period_end"
    )


def with_session_number(
    events_df: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_no``, from 1 per key; inactivity over ``gap_seconds`` starts a new session.

    Events in the same time bucket of width ``gap_seconds`` always share a session. Numbering the
    buckets instead of the events bounds each key's window by its time span, not its event count.
    """
    bucket = F.floor(
        (F.col(time_col) - timestamp(datetime.min)).cast("bigint") / gap_seconds
    )
    bucketed_events_df = events_df.withColumn("slot", bucket)
    buckets_df = bucketed_events_df.groupBy(key, "slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )

    window = Window.partitionBy(key).orderBy("slot")
    idle_time = F.col("first") - F.lag("last").over(window)
    is_same_session = null_to_false(
        idle_time <= F.make_dt_interval(secs=F.lit(gap_seconds))
    )
    sessions_df = buckets_df.withColumn("opens", ~is_same_session).select(
        key, "slot", F.count_if("opens").over(window).cast("int").alias("session_no")
    )
    return bucketed_events_df.join(sessions_df, [key, "slot"]).drop("slot")


def _slice_index(ts: Column) -> Column:
    """Return the index of the history slice containing ``ts``, or 0 if the key has only one."""
    fraction = seconds_between(F.col("first_start"), ts) / F.col("extent")
    index = F.least(
        F.greatest(F.floor(fraction * F.col("slices")), F.lit(0)), F.col("slices") - 1
    )
    return F.when(F.col("slices") > 1, index).otherwise(0)
