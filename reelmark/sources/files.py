"""Reading and writing CSV and Parquet files."""

import secrets
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.functions.logic import named
from reelmark.functions.times import as_naive
from reelmark.operators.cleaning import normalize_nulls
from reelmark.schemas import ORIGIN_COLUMN
from reelmark.sources.csv_files import read_csv

_RFC_4180_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Controls whether a successful write creates a _SUCCESS marker.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def infer_format(path: str) -> str:
    """Infer Parquet for paths ending in ``.parquet``, and CSV with a header otherwise."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Read a file or directory, matching ``schema`` by column name. Types are never inferred.

    CSV values are read as strings and cast to ``schema`` if given. Null tokens and missing
    trailing fields become null. Extra fields and invalid quoting raise an error.
    """
    if (file_format or infer_format(path)) == "parquet":
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            path
        )
    text_df = normalize_nulls(read_csv(spark, path).drop(ORIGIN_COLUMN))
    if schema is None:
        return text_df
    return text_df.select(
        *(named(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


def write_table(rows: DataFrame, path: str, file_format: str | None = None) -> None:
    """Write ``rows`` to a new directory with a ``_SUCCESS`` marker. Raise if ``path`` exists."""
    writer = rows.write.option(SUCCESS_MARKER_KEY, True)
    if (file_format or infer_format(path)) == "parquet":
        writer.parquet(path)
    else:
        writer.options(**_RFC_4180_OPTIONS).csv(path)


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files without committing pending output left by an earlier killed job."""
    # Hadoop commits all finished tasks under an attempt id, which defaults to 0 for every job.
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).parquet(path)


def read_sources(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[dict[str, DataFrame], dict[str, Exception]]:
    """Read raw datasets and return the DataFrames and any read errors, both keyed by name."""
    dataframes, errors = {}, {}
    for name, path in paths.items():
        try:
            dataframes[name] = (
                read_csv if infer_format(path) == "csv" else read_table
            )(spark, path)
        except Exception as error:
            errors[name] = error
    return dataframes, errors


def last_modified(spark: SparkSession, path: str) -> datetime | None:
    """Return the latest file modification time under ``path``, without reading file contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.agg(as_naive(F.max("modificationTime"))).first()[0]
