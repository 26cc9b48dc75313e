"""Merges as DataFrame transformations: SCD Type 1, SCD Type 2 and keyed upserts.

The dimension merges accept any number of exports at once, with one row per key and
``exported_at``, and return the same result as applying them sequentially. A backlog therefore takes
one pass over the dimension, and window partition size is bounded by the number of exports.

Every result has a ``change_type`` column: ``insert``, ``update`` or null for an unchanged row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.logic import first_matching_label, null_to_false
from reelmark.functions.text import null_to_empty
from reelmark.operators.cleaning import union_all
from reelmark.runtime.scratch import Scratch
from reelmark.schemas import TEXT

CHANGE = "change_type"
INSERT = "insert"
UPDATE = "update"
EXPORTED_AT = "exported_at"


@dataclass(frozen=True)
class ChangeCounts:
    """The number of rows inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0


def merge_type1(
    dimension_df: DataFrame, exports_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply an SCD Type 1 merge: insert new keys and overwrite existing ones, even with nulls.

    Rows are never deleted. The dimension tracks ``last_updated``, the latest export that changed a
    row, and ``last_seen``, the latest that contained it. Exports older than a row's ``last_seen``
    are ignored for that row, so exports may arrive out of order.
    """
    value_cols = [
        name for name in exports_df.columns if name not in (*keys, EXPORTED_AT)
    ]
    is_existing = F.col(EXPORTED_AT).isNull()
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(F.asc_nulls_first(EXPORTED_AT))

    is_outdated = null_to_false(
        F.col(EXPORTED_AT) < F.max("last_seen").over(key_window)
    )
    versions_df = (
        union_all([dimension_df, exports_df])
        .withColumn("outdated", is_outdated)
        .where("NOT outdated")
    )

    is_unchanged = F.struct(*value_cols).eqNullSafe(
        F.lag(F.struct(*value_cols)).over(ordered_window)
    )
    versions_df = versions_df.withColumns(
        {
            "changed_at": F.when(~is_unchanged, F.col(EXPORTED_AT)),
            "is_last": F.lead(EXPORTED_AT).over(ordered_window).isNull(),
        }
    ).withColumns(
        {
            "changed_at": F.max("changed_at").over(key_window),
            "last_updated": F.max("last_updated").over(key_window),
            "was_stored": F.max(is_existing).over(key_window),
        }
    )
    change_type = first_matching_label(
        {INSERT: ~F.col("was_stored"), UPDATE: F.col("changed_at").isNotNull()}
    )
    return versions_df.where("is_last").select(
        *keys,
        *value_cols,
        F.coalesce("changed_at", "last_updated").alias("last_updated"),
        F.coalesce(EXPORTED_AT, "last_seen").alias("last_seen"),
        change_type.alias(CHANGE),
    )


def merge_type2(
    history_df: DataFrame,
    exports_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Apply an SCD Type 2 merge: expire current versions that changed and insert new versions.

    A key without a current version gets one. Only ``tracked_cols`` are compared, with null equal to
    the empty string, and keys missing from an export are left unchanged. An export is ignored for a
    key that has a version starting at or after it, so replays are idempotent.

    Changes are staged first. They are usually few, in which case the history needs no shuffle.
    """
    keys = list(keys)
    state = tracked_columns_struct(exports_df, tracked_cols)
    changes_df = scratch.stage(_get_state_changes(history_df, exports_df, keys, state))

    # A current version that matches the first export stays valid until the next state change.
    first_changes_df = changes_df.where("is_first").select(
        *keys, "state", EXPORTED_AT, "next_turn"
    )
    superseded_at = F.when(state == F.col("state"), F.col("next_turn")).otherwise(
        F.col(EXPORTED_AT)
    )
    expired_at = F.when(F.col("is_current"), superseded_at)
    existing_df = history_df.join(first_changes_df, keys, "left").withColumns(
        {
            "valid_to": F.coalesce(expired_at, "valid_to"),
            "is_current": F.col("is_current") & expired_at.isNull(),
            CHANGE: F.when(expired_at.isNotNull(), UPDATE),
        }
    )
    inserts_df = changes_df.where(F.isnull("confirmed")).withColumns(
        {
            "valid_from": F.col(EXPORTED_AT),
            "valid_to": F.col("next_turn"),
            "is_current": F.col("next_turn").isNull(),
            CHANGE: F.lit(INSERT),
        }
    )
    return union_all(
        df.select(*history_df.columns, CHANGE) for df in (existing_df, inserts_df)
    )


def tracked_columns_struct(df: DataFrame, tracked_cols: Sequence[str]) -> Column:
    """Pack the tracked columns into a struct for comparison, treating null strings as empty."""
    is_text = {name: df.schema[name].dataType == TEXT for name in tracked_cols}
    return F.struct(
        *(null_to_empty(F.col(c)).alias(c) if is_text[c] else c for c in tracked_cols)
    )


def classify_upsert_changes(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add the upsert change type and the ``previous`` values to each batch row.

    A row is an update if its ``compare_cols`` differ from those of the matching target row. The
    remaining columns of ``target_df`` are included in the result.
    """
    new = F.struct(*compare_cols)
    previous = F.col("previous")
    joined_df = batch_df.join(
        target_df.withColumn("previous", new).drop(*compare_cols), list(keys), "left"
    )
    change_type = first_matching_label(
        {INSERT: previous.isNull(), UPDATE: new != previous}
    )
    return joined_df.withColumn(CHANGE, change_type)


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows with the batch rows that match on ``keys`` and insert the rest."""
    return union_all([target_df.join(batch_df, list(keys), "left_anti"), batch_df])


def change_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the inserts and updates in a merge result."""
    return [
        F.count_if(F.col(CHANGE) == change_type) for change_type in (INSERT, UPDATE)
    ]


def _get_state_changes(
    history_df: DataFrame, exports_df: DataFrame, keys: list[str], state: Column
) -> DataFrame:
    """Return each key's first applicable export and any later ones that change its state.

    ``confirmed`` counts the current versions that match the first export. A key is omitted if all
    of its current versions match and no later export differs.
    """
    summary_df = history_df.groupBy(*keys).agg(
        F.max("valid_from").alias("newest_start"),
        F.count_if("is_current").alias("currents"),
    )
    applicable_df = exports_df.withColumn("state", state).join(summary_df, keys, "left")
    applicable_df = applicable_df.where(
        ~null_to_false(F.col(EXPORTED_AT) <= F.col("newest_start"))
    )
    ordered_window = Window.partitionBy(*keys).orderBy(EXPORTED_AT)
    prev_state = F.col("state_before")
    changes_df = (
        applicable_df.withColumn("state_before", F.lag("state").over(ordered_window))
        .where(~F.col("state").eqNullSafe(prev_state))
        .withColumns(
            {
                "is_first": prev_state.isNull(),
                "next_turn": F.lead(EXPORTED_AT).over(ordered_window),
            }
        )
    )
    current_df = (
        history_df.where("is_current").groupBy(*keys, state.alias("state")).count()
    )
    changes_df = changes_df.join(
        current_df.withColumnRenamed("count", "confirmed"), [*keys, "state"], "left"
    )
    changes_df = changes_df.withColumn(
        "confirmed", F.when(F.col("is_first"), F.col("confirmed"))
    )
    all_confirmed = null_to_false(F.col("confirmed") == F.col("currents"))
    return changes_df.where(F.isnotnull("next_turn") | ~all_confirmed)
