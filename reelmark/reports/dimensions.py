"""Dimension integrity checks and change detection for source exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets.movies import MOVIE_ATTRIBUTES, clean_movies
from reelmark.datasets.users import TRACKED_ATTRIBUTES, coerce_users
from reelmark.functions.logic import all_matching_labels, first_matching_label
from reelmark.functions.text import empty_to_null
from reelmark.operators.cleaning import union_all
from reelmark.operators.keys import (
    CONFLICT,
    deduplicate_and_flag_conflicts,
    drop_conflicts,
    get_latest_per_key,
    skew_join,
)
from reelmark.operators.merge import EXPORTED_AT
from reelmark.operators.timeline import with_next_start


def find_orphan_references(
    facts: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """List user and movie ids that are referenced by ratings but missing from the dimensions."""

    def find_missing_ids(name: str, dimension: DataFrame, key: str) -> DataFrame:
        referenced_ids = facts.groupBy(F.col(key).alias("missing_id")).agg(
            F.count("*").alias("rating_count"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        # Avoid an anti join: Spark may push it below the aggregation, where hot keys cause skew.
        known_ids = dimension.select(F.col(key).alias("known_id")).distinct()
        joined_df = referenced_ids.join(
            known_ids, F.col("missing_id") == F.col("known_id"), "left"
        )
        unmatched_df = joined_df.where(F.col("known_id").isNull())
        return unmatched_df.select(
            F.lit(name).alias("dimension_name"), *referenced_ids.columns
        )

    return union_all(
        [
            find_missing_ids("users", users, "user_id"),
            find_missing_ids("movies", movies, "item_id"),
        ]
    )


def audit_scd2_history(history: DataFrame, key: str) -> DataFrame:
    """Return one row per version and integrity violation in an SCD Type 2 dimension."""
    current_counts = history.groupBy(key).agg(
        F.count_if("is_current").alias("currents")
    )
    versions = skew_join(with_next_start(history, key), current_counts, key, "inner")
    valid_to = F.col("valid_to")
    next_start = F.col("next_start")
    violations = {
        "gap": valid_to < next_start,
        "overlap": next_start.isNotNull()
        & (valid_to.isNull() | (valid_to > next_start)),
        "empty_period": valid_to <= F.col("valid_from"),
        "flag_mismatch": F.col("is_current") != valid_to.isNull(),
        "no_current": next_start.isNull() & (F.col("currents") == 0),
        "several_current": F.col("is_current") & (F.col("currents") > 1),
    }
    return versions.select(
        key, "valid_from", F.explode(all_matching_labels(violations)).alias("problem")
    )


def preview_user_merge(export: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each exported or current user as absent, conflict, new, changed or unchanged."""
    tracked_cols = TRACKED_ATTRIBUTES
    incoming_df = deduplicate_and_flag_conflicts(
        coerce_users(export).select("user_id", *tracked_cols), ["user_id"]
    )
    current_df = history.where("is_current").select(
        "user_id", "valid_from", *tracked_cols
    )
    current_df = get_latest_per_key(current_df, ["user_id"], ["valid_from"])
    old_values = F.struct(
        *(empty_to_null(F.col(name)).alias(name) for name in tracked_cols)
    )
    users = incoming_df.select(
        "user_id", CONFLICT, F.struct(*tracked_cols).alias("new")
    ).join(current_df.select("user_id", old_values.alias("old")), "user_id", "full")
    change_types = {
        "absent": F.col("new").isNull(),
        "conflict": F.col(CONFLICT),
        "new": F.col("old").isNull(),
        "changed": F.col("old") != F.col("new"),
    }
    sides = {"old": F.col("old"), "new": F.when(~F.col(CONFLICT), F.col("new"))}
    return users.select(
        "user_id",
        first_matching_label(change_types, "unchanged").alias("change_type"),
        *(
            sides[side][name].alias(f"{side}_{name}")
            for name in tracked_cols
            for side in sides
        ),
    )


def build_movie_change_log(exports: DataFrame) -> DataFrame:
    """Return one row per attribute that changed since the previous export containing the movie."""
    valid_df = clean_movies(exports).where(F.col("item_id").isNotNull())
    versions = drop_conflicts(valid_df, ["item_id", EXPORTED_AT])
    formatted_df = versions.withColumn(
        "release_date", F.col("release_date").cast("date").cast("string")
    )
    movie_window = Window.partitionBy("item_id").orderBy(EXPORTED_AT)
    previous_version = F.lag(F.struct(EXPORTED_AT, *MOVIE_ATTRIBUTES)).over(
        movie_window
    )

    def build_change_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[EXPORTED_AT].alias("previous_at"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )

    return (
        formatted_df.withColumn("before", previous_version)
        .where(F.col("before").isNotNull())
        .select(
            "item_id",
            EXPORTED_AT,
            F.inline(F.array(*map(build_change_struct, MOVIE_ATTRIBUTES))),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
