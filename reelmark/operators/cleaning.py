"""Standardise the column names and types of source tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from reelmark.functions.logic import named
from reelmark.functions.numbers import parse_double, parse_int, parse_long
from reelmark.functions.text import missing_to_null, strip
from reelmark.functions.times import as_naive, parse_date
from reelmark.schemas import BIGINT, DOUBLE, INT, TEXT, TIME

_TEXT_PARSERS = {
    BIGINT: parse_long,
    INT: parse_int,
    DOUBLE: parse_double,
    TIME: lambda text: parse_date(strip(text)),
}


def normalize_name(name: str) -> str:
    """Strip and lower-case a column name, replacing spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalise all column names, then apply ``aliases``. Raise ``ValueError`` if names collide."""
    names = [
        (aliases or {}).get(name, name) for name in map(normalize_name, df.columns)
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"column names collide once normalised: {df.columns}")
    return df.toDF(*names)


def deduplicate_column_names(header: Iterable[str]) -> list[str]:
    """Append spaces to column names until all are non-empty and unique, ignoring case."""
    names: dict[str, str] = {}
    for name in header:
        while not name or name.lower() in names:
            name += " "
        names[name.lower()] = name
    return list(names.values())


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return df.withColumns(
        {name: missing_to_null(named(name)) for name in _text_columns(df)}
    )


def strip_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Strip whitespace from the given string columns. Blank strings become empty, not null."""
    return df.withColumns({name: strip(F.col(name)) for name in names})


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null if it is malformed or would have to be rounded."""
    if source_type == target_type:
        return value
    if source_type == TEXT and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](value)
    if source_type == TimestampType() and target_type == TIME:
        return as_naive(value)
    converted = value.try_cast(target_type)
    return (
        F.when(converted == value, converted)
        if target_type in (BIGINT, INT)
        else converted
    )


def apply_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns named in ``schema`` and leave all others unchanged."""
    return df.withColumns(
        {
            f.name: safe_cast(F.col(f.name), df.schema[f.name].dataType, f.dataType)
            for f in schema
        }
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that later filters do not recompute a column on each reference.

    Spark inlines a column's expression into every filter, but pushes no filter through a generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, filling missing ones with null."""
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == TEXT]
