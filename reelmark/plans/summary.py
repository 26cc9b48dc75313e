"""A per-movie rating summary, maintained incrementally to avoid full scans of the fact table.

The summary has one row per movie and month. An upsert recomputes only the affected months,
so updated ratings are not double-counted and replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.numbers import is_finite
from reelmark.functions.times import month_start
from reelmark.operators.incremental import count_by_month
from reelmark.plans.facts import upsert_ratings
from reelmark.runtime.scratch import Scratch
from reelmark.schemas import BIGINT, DATE, DOUBLE, columns
from reelmark.sources.lake import Lake
from reelmark.sources.tables import MonthlyTable

_SUMMARY_SCHEMA = columns(
    item_id=BIGINT, month=DATE, rating_count=BIGINT, rating_sum=DOUBLE
)


def build_summary(lake: Lake) -> None:
    """Build the summary from the full fact table."""
    _write_monthly_summary(lake, lake.gold_ratings.read())


def upsert_and_refresh(lake: Lake, batch_df: DataFrame) -> None:
    """Upsert a materialised batch (one rating per key), then refresh the summary for its months."""
    with Scratch(lake.spark) as scratch:
        upsert_ratings(lake, batch_df, scratch)
    months = [row.month_key for row in count_by_month(batch_df, "rated_at").collect()]
    _write_monthly_summary(lake, lake.gold_ratings.read_months(months))


def read_summary(lake: Lake) -> DataFrame:
    """Return ``rating_count`` and ``mean_rating`` for each movie in the fact table."""
    by_movie = _get_summary_table(lake).read().groupBy("item_id")
    return by_movie.agg(
        F.sum("rating_count").alias("rating_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
    )


def _write_monthly_summary(lake: Lake, facts_df: DataFrame) -> None:
    finite_rating = F.when(is_finite(F.col("rating")), F.col("rating"))
    summary_df = facts_df.groupBy(
        "item_id", month_start(F.col("rated_at")).alias("month")
    ).agg(
        F.count(finite_rating).alias("rating_count"),
        F.sum(finite_rating).alias("rating_sum"),
    )
    _get_summary_table(lake).replace_months(summary_df)


def _get_summary_table(lake: Lake) -> MonthlyTable:
    return lake.monthly_mart("movie_summary", _SUMMARY_SCHEMA, "month")
