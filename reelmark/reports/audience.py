"""Audience reports: user demographics, sessions, reach and retention."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets.movies import with_genre
from reelmark.datasets.ratings import filter_finite_ratings
from reelmark.datasets.users import USER_ATTRIBUTES
from reelmark.functions.logic import first_matching_label, null_to_false
from reelmark.functions.numbers import is_finite
from reelmark.functions.text import UNKNOWN, fill_unknown
from reelmark.functions.times import month_key, month_number, month_start, week_start
from reelmark.operators.keys import get_latest_per_key
from reelmark.operators.timeline import join_as_of, with_session_number
from reelmark.reports.sources import SKETCH_PRECISION
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import with_task_sizing

SESSION_GAP_SECONDS = 1800


def ratings_in_context(
    facts: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Enrich each rating with its movie and the user's attributes as of the rating time.

    ``in_period`` is false when no user version covers that time and the nearest one is used.
    """
    rated_at = F.col("rated_at")
    is_expired = null_to_false(rated_at >= F.col("valid_to"))
    in_period = null_to_false(rated_at >= F.col("valid_from")) & ~is_expired
    enriched_df = join_as_of(facts, users, "user_id", "rated_at").join(
        movies, "item_id", "left"
    )
    return enriched_df.select(
        "user_id",
        "item_id",
        "rated_at",
        "rating",
        "movie_title",
        "primary_genre",
        *USER_ATTRIBUTES,
        "valid_from",
        in_period.alias("in_period"),
    )


def build_demographic_cube(
    facts: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build a ratings cube by genre and by gender, age band and occupation at rating time."""
    demographics = {
        "gender": fill_unknown(F.col("gender")),
        "age_band": _age_band(F.col("age")),
        "occupation": fill_unknown(F.col("occupation")),
    }
    versions = users.withColumns(demographics).select(
        "user_id", "valid_from", *demographics
    )
    ratings = join_as_of(
        with_genre(filter_finite_ratings(facts), movies),
        versions,
        "user_id",
        "rated_at",
    )
    # From here on, a null genre represents the rollup across all genres.
    ratings = ratings.fillna(UNKNOWN).withColumn(
        "genre", F.explode(F.array("genre", F.lit(None)))
    )
    user_totals = ratings.groupBy("user_id", "genre", *demographics).agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("total")
    )

    # The cube expands each row eightfold. Most users have one profile, so they fall into one cell
    # per grouping set and can be pre-aggregated. Only the rest need their id for a distinct count.
    has_multiple_profiles = (
        F.count("*").over(Window.partitionBy("user_id", "genre")) > 1
    )
    cells = user_totals.withColumn(
        "user_id", F.when(has_multiple_profiles, F.col("user_id"))
    )
    cells = cells.groupBy("user_id", "genre", *demographics).agg(
        F.sum("ratings").alias("ratings"),
        F.sum("total").alias("total"),
        F.count_if(F.col("user_id").isNull()).alias("steady_users"),
    )
    grouping_sets = [
        ["genre", *subset] for n in range(4) for subset in combinations(demographics, n)
    ]
    rollup_level = F.grouping_id() + F.when(
        F.col("genre").isNull(), 2 ** len(demographics)
    ).otherwise(0)
    cube = cells.groupingSets(grouping_sets, "genre", *demographics).agg(
        rollup_level.cast("int").alias("rollup_level"),
        F.sum("ratings").alias("rating_count"),
        (F.sum("steady_users") + F.count_distinct("user_id")).alias("user_count"),
        (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
    )
    return cube.fillna("ALL").select(
        "rollup_level",
        "genre",
        *demographics,
        "rating_count",
        "user_count",
        "mean_rating",
    )


def count_users_by_occupation(
    users: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Count users per occupation as of the start of each given date."""
    as_of_time = F.col("as_of").cast("timestamp_ntz")
    active_versions = (
        users.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .where(
            (F.col("valid_from") <= as_of_time)
            & ~null_to_false(F.col("valid_to") <= as_of_time)
        )
        .select("as_of", "user_id", "valid_from", "occupation", "age")
    )
    latest_df = get_latest_per_key(
        active_versions, ["as_of", "user_id"], ["valid_from"]
    )
    return latest_df.groupBy(
        "as_of", fill_unknown(F.col("occupation")).alias("occupation")
    ).agg(F.count("*").alias("user_count"), F.avg("age").alias("mean_age"))


def retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of new users, through the last month of data."""
    user_months = facts.select(
        "user_id", month_start(F.col("rated_at")).alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    monthly_counts = (
        user_months.withColumn("cohort", cohort).groupBy("cohort", "month").count()
    )

    def month_offset(month: Column) -> Column:
        return month_number(month) - month_number(F.col("cohort"))

    # From here on there is one row per cohort month, with a map of month offset to user count.
    cohorts = monthly_counts.groupBy("cohort").agg(
        F.map_from_entries(
            F.collect_list(F.struct(month_offset(F.col("month")), "count"))
        ).alias("at"),
        F.max("month").alias("last_month"),
    )
    cohorts = cohorts.withColumn(
        "last_month", F.max("last_month").over(Window.partitionBy())
    )
    offsets = F.explode(F.sequence(F.lit(0), month_offset(F.col("last_month"))))
    cohort_size = F.col("at")[0]
    active_users = F.coalesce(F.try_element_at("at", "month_offset"), F.lit(0))
    return cohorts.withColumn("month_offset", offsets).select(
        month_key(F.col("cohort")).alias("cohort_month"),
        "month_offset",
        cohort_size.alias("cohort_size"),
        active_users.alias("active_users"),
        (active_users / cohort_size).alias("retention"),
    )


def summarise_sessions(
    facts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarise each user's sessions, splitting on inactivity longer than ``gap_seconds``."""
    sessionised_df = with_session_number(facts, "user_id", "rated_at", gap_seconds)
    sessions = sessionised_df.groupBy("user_id", "session_no").agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        F.count("*").alias("row_count"),
        F.count_distinct("item_id").alias("movie_count"),
        F.avg(F.when(is_finite(F.col("rating")), F.col("rating"))).alias("mean_rating"),
    )
    with with_task_sizing(facts.sparkSession, facts.count()):
        return Scratch(facts.sparkSession).stage(sessions)


def build_weekly_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KB) of each week's users."""
    return facts.groupBy(week_start(F.col("rated_at")).alias("week_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct users from weekly sketches.

    Unpartitioned windows are safe here because there is only one row per calendar week.
    """
    date_window = Window.orderBy(F.unix_date("week_start"))
    windows = {
        "four_week_users": date_window.rangeBetween(-21, 0),
        "total_users": date_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    merged_sketches = {
        name: F.hll_union_agg("users").over(window) for name, window in windows.items()
    }
    return sketches.withColumns(
        {"week_users": F.col("users"), **merged_sketches}
    ).select(
        "week_start",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in ("week_users", *windows)),
    )


def _age_band(age: Column) -> Column:
    bands = {"<18": age < 18, "18-29": age < 30, "30-49": age < 50, "50+": age >= 50}
    return first_matching_label(bands, UNKNOWN)
