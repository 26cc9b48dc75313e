"""Dataset specification shared by the pipeline jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.functions.logic import first_matching_label, named
from reelmark.operators.cleaning import (
    apply_types,
    with_pushdown_barrier,
    normalize_columns,
    normalize_name,
    normalize_nulls,
)
from reelmark.operators.quality import TableConstraints
from reelmark.schemas import ORIGIN_COLUMN, TEXT

# Column names reserved by the pipeline. Source string columns that collide get EXTRA_SUFFIX.
_RESERVED_NAMES = (
    ORIGIN_COLUMN,
    "received_at",
    "exported_at",
    "rated_at",
    "month_key",
    "write_id",
)
EXTRA_SUFFIX = " (source)"


@dataclass(frozen=True)
class Dataset:
    """A source dataset and its target warehouse table.

    Attributes:
        name: The dataset name used in deliveries and in the ledger.
        file_columns: The required CSV header columns, in ``raw_schema`` order.
        raw_schema: The names and types of those columns after parsing.
        rules: The constraints of the warehouse table.
        mark_column: The watermark column, whose maximum value is recorded in the ledger.
    """

    name: str
    file_columns: tuple[str, ...]
    raw_schema: StructType
    rules: TableConstraints
    mark_column: str

    @property
    def keys(self) -> list[str]:
        """The key columns of the warehouse table."""
        return list(self.rules.keys)

    def parse(self, source: DataFrame) -> DataFrame:
        """Parse CSV strings or typed data by column name, converting missing-value tokens to null.

        If normalized names collide, the first column is kept. Unnamed columns are dropped.
        """
        normalized_df = normalize_nulls(self._named(source))
        typed_df = apply_types(normalized_df, self.raw_schema)
        # Preserve predicate pushdown for sources that are already typed.
        string_columns = (
            name for name, dtype in normalized_df.dtypes if dtype == "string"
        )
        has_parsed_columns = any(
            typed_df.schema[name].dataType != TEXT for name in string_columns
        )
        return with_pushdown_barrier(typed_df) if has_parsed_columns else typed_df

    def with_extras(self, df: DataFrame) -> DataFrame:
        """Select the dataset's columns, plus any extra source columns cast to string."""
        known_names = (
            *self.rules.schema.names,
            *self.raw_schema.names,
            *_RESERVED_NAMES,
        )
        dataset_columns = [
            name.replace("rated_epoch", "rated_at") for name in self.raw_schema.names
        ]
        extra_columns = (
            named(name).cast(TEXT) for name in df.columns if name not in known_names
        )
        return df.select(*dataset_columns, *extra_columns)

    def unusable(
        self, source: DataFrame, rejection_rules: Mapping[str, Column]
    ) -> DataFrame:
        """Return the raw values of rows rejected after parsing, with the first matching reason."""
        raw_df = self._named(source).select(self.raw_schema.names)
        raw_values = F.struct(
            *(F.col(name).cast(TEXT).alias(name) for name in raw_df.columns)
        )
        parsed_df = self.parse(raw_df.withColumn("delivered", raw_values))
        return parsed_df.select(
            "delivered.*", first_matching_label(rejection_rules).alias("reason")
        ).dropna(subset="reason")

    def _named(self, source: DataFrame) -> DataFrame:
        original_names: dict[str, str] = {}
        for name in source.columns:
            original_names.setdefault(normalize_name(name), name)
        original_names.pop("", None)
        name_pairs = zip(map(normalize_name, self.file_columns), self.raw_schema.names)
        aliases = {
            name: alias
            for name, alias in name_pairs
            if name != alias and name in original_names
        }
        for name in (*_RESERVED_NAMES, *aliases.values()):
            if (
                name in original_names
                and source.schema[original_names[name]].dataType == TEXT
            ):
                aliases[name] = name + EXTRA_SUFFIX
        return normalize_columns(
            source.select(*map(named, original_names.values())), aliases
        )
