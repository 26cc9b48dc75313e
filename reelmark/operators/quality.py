"""Data quality checks for columns, missing values, keys and types."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from reelmark.functions.logic import any_null, any_of, first_matching_label, named
from reelmark.functions.numbers import is_number, parse_plain_int
from reelmark.functions.text import is_missing_text
from reelmark.operators.cleaning import safe_cast
from reelmark.operators.keys import CONFLICT, deduplicate_and_flag_conflicts
from reelmark.runtime.scratch import Scratch
from reelmark.schemas import INT, TEXT


@dataclass(frozen=True)
class ColumnCheck:
    """A table's missing and extra columns, relative to the expected ones."""

    missing: list[str]
    extra: list[str]


def check_columns(actual: Iterable[str], expected: Iterable[str]) -> ColumnCheck:
    """Compare actual and expected column names by exact match, ignoring order."""
    actual, expected = set(actual), set(expected)
    return ColumnCheck(sorted(expected - actual), sorted(actual - expected))


def count_missing(column: StructField) -> Column:
    """Count a column's nulls, NaNs and missing-value tokens."""
    return F.count_if(_is_missing(column))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and missing-value tokens in one scan; list the columns that have any."""
    counts = [
        F.struct(
            F.lit(f.name).alias("column_name"), count_missing(f).alias("null_count")
        )
        for f in df.schema
    ]
    totals_df = df.agg(
        F.array(*counts).alias("counts"), F.count("*").alias("row_count")
    )
    total_nulls = F.aggregate(
        "counts.null_count", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    profile_df = totals_df.select(
        F.inline("counts"), "row_count", total_nulls.alias("dataset_nulls")
    )
    return profile_df.where(F.col("null_count") > 0)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null and non-unique keys, distinguishing exact duplicates from conflicts."""
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_counts_df = variants_df.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("variant_count")
    )
    reason = first_matching_label(
        {
            "null_key": any_null(keys),
            "conflict": F.col("variant_count") > 1,
            "repeat": F.col("row_count") > 1,
        }
    )
    return key_counts_df.withColumn("reason", reason).where(F.col("reason").isNotNull())


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of a warehouse table, checked row by row instead of failing a whole load."""

    schema: StructType
    keys: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def typed(self, df: DataFrame) -> dict[str, Column]:
        """Return each column cast to its warehouse type, or null where the value does not fit."""
        return {
            target.name: _cast_lossless(df.schema[target.name], target)
            for target in self.schema
        }

    def violation(self, df: DataFrame) -> Column:
        """Return a row's first violation (``null_key`` or ``bad_<column>``), or null if valid."""
        rules = {"null_key": any_null(self.keys)}
        for name, cast_col in self.typed(df).items():
            violations = [
                cast_col.isNull()
                & (F.col(name).isNotNull() | F.lit(name in self.not_null))
            ]
            if name in self.max_lengths:
                violations.append(F.length(name) > self.max_lengths[name])
            rules[f"bad_{name}"] = any_of(violations)
        return first_matching_label(rules)

    def conform(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into valid rows, cast to the schema, and invalid rows, unchanged with a reason."""
        checked_df = df.withColumn("reason", self.violation(df))
        valid_df = checked_df.where(F.col("reason").isNull()).drop("reason")
        return valid_df.withColumns(self.typed(df)), checked_df.where(
            F.col("reason").isNotNull()
        )

    def admit(
        self, df: DataFrame, scratch: Scratch, group_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return a staged batch with one typed row per key, and the distinct rejected rows.

        In addition to the row-level checks, a key must have exactly one distinct row within each
        ``group_cols`` group. Otherwise all of its rows are rejected as a ``key_conflict``.
        """
        keys = [*self.keys, *group_cols]
        df = df.select(*self.schema.names, *group_cols)
        conflict_reason = F.when(F.col(CONFLICT) & ~any_null(self.keys), "key_conflict")
        reason = F.coalesce(conflict_reason, self.violation(df))
        checked_df = deduplicate_and_flag_conflicts(df, keys).withColumn(
            "reason", reason
        )
        valid_df, invalid_df = scratch.split(checked_df, F.col("reason").isNull())

        # Pack the keys into a struct to make the join null-safe.
        join_key = F.struct(*keys).alias("packed_key")
        rejected_df = df.select("*", join_key).join(
            invalid_df.select(join_key, "reason"), "packed_key"
        )
        batch_df = valid_df.select(df.columns).withColumns(self.typed(df))
        return batch_df, rejected_df.drop("packed_key").distinct()


def _cast_lossless(source: StructField, target: StructField) -> Column:
    # Cleaning has already stripped the exporter's ".0" suffix, so only digits are valid here.
    if (source.dataType, target.dataType) == (TEXT, INT):
        return parse_plain_int(F.col(source.name))
    return safe_cast(F.col(source.name), source.dataType, target.dataType)


def _is_missing(column: StructField) -> Column:
    value = named(column.name)
    if column.dataType == TEXT:
        return is_missing_text(value)
    if isinstance(column.dataType, DoubleType | FloatType):
        return ~is_number(value)
    return value.isNull()
