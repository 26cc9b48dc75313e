"""Dataset definition, validation and deduplication for the ratings fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets.spec import Dataset
from reelmark.functions.logic import any_null, any_of, first_matching_label
from reelmark.functions.numbers import is_finite, is_number
from reelmark.functions.times import from_epoch, is_valid_epoch
from reelmark.operators.cleaning import align_to_schema
from reelmark.operators.keys import get_latest_per_key
from reelmark.operators.quality import TableConstraints
from reelmark.schedule import Span
from reelmark.schemas import ORIGIN_COLUMN, TIME, columns

RATINGS = Dataset(
    name="ratings",
    file_columns=("user_id", "item_id", "rating", "timestamp"),
    raw_schema=schemas.RAW_RATINGS,
    rules=TableConstraints(schemas.RATINGS, keys=("user_id", "item_id", "rated_at")),
    mark_column="rated_at",
)

RATING_COLUMNS = tuple(schemas.RATINGS.names)

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
MIN_LIKED_RATING = 4.0


def rating_faults(span: Span | None = None) -> dict[str, Column]:
    """Return rejection conditions for source rows, keyed by reason in priority order.

    If ``span`` is given, rows timestamped outside it are left for their own period's load to check.
    """
    epoch = F.col("rated_epoch")
    is_incomplete = any_null(["user_id", "item_id", "rated_epoch"]) | ~is_number(
        F.col("rating")
    )
    if span is not None:
        is_incomplete &= epoch.isNull() | span.holds_epoch(epoch)
    return {"missing_value": is_incomplete, "bad_time": ~is_valid_epoch(epoch)}


def with_rated_at(df: DataFrame) -> DataFrame:
    """Replace ``rated_epoch`` with the equivalent ``rated_at`` timestamp."""
    converted_df = df.withColumn("rated_epoch", from_epoch(F.col("rated_epoch")))
    return converted_df.withColumnRenamed("rated_epoch", "rated_at")


def get_valid_ratings(source: DataFrame, span: Span | None = None) -> DataFrame:
    """Return valid source rows, including duplicates, with ``rated_at`` in place of the epoch.

    ``span`` filters on the raw epoch so predicate pushdown can skip row groups in a typed source.
    """
    valid_df = RATINGS.parse(source).where(~any_of(rating_faults().values()))
    if span is not None:
        valid_df = valid_df.where(span.holds_epoch(F.col("rated_epoch")))
    return with_rated_at(valid_df)


def get_invalid_ratings(source: DataFrame) -> DataFrame:
    """Return the source rows rejected by :func:`get_valid_ratings`, with a ``reason`` column."""
    rejection_rules = rating_faults()
    invalid_df = RATINGS.parse(source).where(any_of(rejection_rules.values()))
    return invalid_df.withColumn("reason", first_matching_label(rejection_rules))


def distinct_ratings(source: DataFrame, span: Span | None = None) -> DataFrame:
    """Return valid ratings with exact duplicates removed."""
    return get_valid_ratings(source, span).select(*RATING_COLUMNS).distinct()


def has_arrival_order(source: DataFrame) -> bool:
    """Return whether the source has a column that orders ratings with the same key by arrival."""
    return not {"received_at", ORIGIN_COLUMN}.isdisjoint(RATINGS.parse(source).columns)


def corrected_ratings(source: DataFrame, span: Span | None = None) -> DataFrame:
    """Return the most recently received record per key, breaking ties by highest rating.

    CSV rows are ordered by file modification time, then by position within the file.
    """
    valid_df = get_valid_ratings(source, span)
    output_schema = columns(schemas.RATINGS, received_at=TIME)
    if ORIGIN_COLUMN not in valid_df.columns:
        return get_latest_per_key(
            align_to_schema(valid_df, output_schema),
            RATINGS.keys,
            ["received_at", "rating"],
        )
    latest_df = get_latest_per_key(
        valid_df.select(*RATING_COLUMNS, ORIGIN_COLUMN), RATINGS.keys, [ORIGIN_COLUMN]
    )
    return latest_df.select(
        *RATING_COLUMNS, F.col(ORIGIN_COLUMN)["modified_at"].alias("received_at")
    )


def filter_finite_ratings(fact_df: DataFrame) -> DataFrame:
    """Return fact rows with a finite rating, including out-of-range values."""
    return fact_df.where(is_finite(F.col("rating")))


def filter_in_range_ratings(fact_df: DataFrame) -> DataFrame:
    """Return fact rows whose rating is within the valid range."""
    return fact_df.where(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))


def get_distinct_likes(fact_df: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs with any rating of at least ``MIN_LIKED_RATING``."""
    liked_df = filter_finite_ratings(fact_df).where(F.col("rating") >= MIN_LIKED_RATING)
    return liked_df.select("user_id", "item_id").distinct()
