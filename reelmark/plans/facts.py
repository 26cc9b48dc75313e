"""Fact table upserts in which an older rating never overwrites a newer one.

Each fact row stores its arrival metadata, if the load provided it. Redeliveries of an unchanged
rating are appended to a confirmations table, so files are rewritten only when one of their ratings
changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.datasets import RATINGS
from reelmark.functions.logic import null_to_false
from reelmark.operators.merge import CHANGE, UPDATE, classify_upsert_changes
from reelmark.plans.increments import (
    BatchOverlap,
    UpsertResult,
    read_overlapping_rows,
    upsert_rows,
)
from reelmark.runtime.scratch import Scratch
from reelmark.sources.lake import Lake
from reelmark.sources.tables import WRITE

# Sort order that determines which record of a rating is newer. An unknown arrival sorts first.
ARRIVAL_ORDER = ("received_at", "line_id", "rating")

_CONFIRM = "confirm"


def upsert_ratings(lake: Lake, batch_df: DataFrame, scratch: Scratch) -> UpsertResult:
    """Upsert a staged batch of ratings, skipping keys whose stored rating is known to be newer.

    The returned changes include the ``previous`` rating.
    """
    confirmations = lake.gold_confirmations

    def classify(
        target_df: DataFrame, source_df: DataFrame, overlap: BatchOverlap | None
    ) -> DataFrame:
        # Confirmations matter only for existing keys, so reuse the overlap with the fact table.
        return _classify_changes(
            source_df, target_df, read_overlapping_rows(confirmations, overlap)
        )

    result = upsert_rows(lake.gold_ratings, batch_df, RATINGS.keys, classify, scratch)
    if "received_at" in batch_df.columns:
        confirmations.append(result.others)
    return result


def _classify_changes(
    batch_df: DataFrame, target_df: DataFrame, confirmations_df: DataFrame | None
) -> DataFrame:
    keys = RATINGS.keys
    arrival = F.struct(*ARRIVAL_ORDER)
    existing_df = target_df.select(*keys, "rating", WRITE, arrival.alias("latest"))
    classified_df = classify_upsert_changes(existing_df, batch_df, keys, ["rating"])
    latest = F.col("latest")
    if confirmations_df is not None:
        last_confirmed_df = confirmations_df.groupBy(*keys).agg(
            F.max(arrival).alias("last_confirmed")
        )
        classified_df = classified_df.join(last_confirmed_df, keys, "left")
        latest = F.greatest(latest, "last_confirmed")
    is_stale_update = (
        (F.col(CHANGE) == UPDATE)
        & latest["received_at"].isNotNull()
        & (arrival < latest)
    )
    change_type = F.coalesce(CHANGE, F.when(arrival > latest, _CONFIRM)).alias(CHANGE)
    changes_df = classified_df.where(~null_to_false(is_stale_update)).select(
        *batch_df.columns, "previous", WRITE, change_type
    )
    return changes_df.dropna(subset=CHANGE)
