"""Parsing and validation of CSV deliveries stored as a file manifest and a table of raw records.

Records are not grouped by file, so a large file is parsed by many tasks. Column positions are
resolved from the header once per file, on the manifest side of the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS, RATINGS, Dataset
from reelmark.datasets.ratings import with_rated_at
from reelmark.functions.logic import (
    any_null,
    first_matching_label,
    null_to_false,
    null_to_zero,
)
from reelmark.functions.numbers import parse_bigint
from reelmark.functions.records import field_value, split_header, split_record, unquote
from reelmark.functions.text import column_name, is_missing_text
from reelmark.operators.cleaning import (
    apply_types,
    deduplicate_column_names,
    normalize_name,
)
from reelmark.runtime.session import compute_task_count
from reelmark.schemas import BIGINT

LANDED = "landed"
REJECTED = "rejected"
UNREADABLE = "unreadable"

# Below this many records per task, shuffling costs more than parsing in place.
_MIN_RECORDS_PER_TASK = 20_000


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header`` (null if invalid) and ``expected`` column names."""
    dataset_cases = [
        F.when(F.col("dataset_name") == dataset.name, F.lit(list(dataset.file_columns)))
        for dataset in DATASETS.values()
    ]
    expected = F.coalesce(*dataset_cases, F.array().cast("array<string>"))
    return files.withColumns(
        {"header": split_header(F.col("header_text")), "expected": expected}
    )


def parse_dataset(
    files: DataFrame, lines: DataFrame, dataset: Dataset, exact_names: bool = False
) -> DataFrame:
    """Parse a dataset's records into typed columns, using each file's own header.

    Column names are normalized unless ``exact_names`` is set; the first match is used. Absent
    fields, missing or malformed values, and integers over 18 digits become null. ``reason`` holds
    the error for records that are structurally invalid.
    """
    header = F.col("header") if exact_names else F.transform("header", column_name)
    expected = (
        dataset.file_columns
        if exact_names
        else map(normalize_name, dataset.file_columns)
    )
    layouts = with_headers(files.where(F.col("dataset_name") == dataset.name)).select(
        "file_id",
        "delivered_at",
        F.array_size("header").alias("width"),
        F.array(
            *(F.array_position(header, name).cast("int") - 1 for name in expected)
        ).alias("at"),
    )
    values = [
        field_value(F.col("fields"), F.col("at")[index]).alias(name)
        for index, name in enumerate(dataset.raw_schema.names)
    ]
    text_df = _with_fields(lines.join(layouts, "file_id")).select(
        F.struct("line_id", "file_id", "delivered_at", "csv_text").alias("origin"),
        first_matching_label(_record_error_conditions()).alias("reason"),
        *values,
    )
    int_cols = [field.name for field in dataset.raw_schema if field.dataType == BIGINT]
    raw_df = dataset.parse(
        text_df.withColumns({name: parse_bigint(F.col(name)) for name in int_cols})
    )
    typed_df = apply_types(
        with_rated_at(raw_df) if dataset is RATINGS else raw_df, dataset.rules.schema
    )
    return typed_df.select("origin.*", "*").drop("origin")


def read_dataset(files: DataFrame, lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's well-formed records as typed rows with ``line_id`` and ``file_id``."""
    valid_df = parse_dataset(files, lines, dataset).where(F.col("reason").isNull())
    return valid_df.drop("delivered_at", "csv_text", "reason")


def parse_dataset_strict(
    files: DataFrame, lines: DataFrame, dataset: Dataset
) -> DataFrame:
    """Run :func:`parse_dataset` with exact names, also flagging any null value as ``bad_value``."""
    null_reason = F.when(any_null(dataset.rules.schema.names), "bad_value")
    records = parse_dataset(files, lines, dataset, exact_names=True)
    return records.withColumn("reason", F.coalesce("reason", null_reason))


def find_malformed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-empty records that do not match their file's header, with the first error."""
    widths = with_headers(files).select(
        "file_id", F.array_size("header").alias("width")
    )
    records = _with_fields(
        lines.where(F.col("csv_text") != "").join(widths, "file_id", "left")
    )
    field_count = F.array_size("fields")
    reason = first_matching_label(
        {**_record_error_conditions(), "too_few_fields": field_count < F.col("width")}
    )
    return records.select(
        "line_id",
        "file_id",
        reason.alias("reason"),
        F.when(F.col("width").isNotNull(), field_count).alias("field_count"),
        "csv_text",
    ).where(F.col("reason").isNotNull())


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each file a landing status and count its missing values in one scan of the records.

    A file is ``unreadable`` if it has no valid header or a record has bad quoting or extra fields.
    If a readable file is missing an expected column, all readable files in that delivery are
    ``rejected``. ``column_nulls`` has one count per header column; absent fields count as null.
    """
    is_readable = (
        F.col("header").isNotNull()
        & ~null_to_false(F.col("badly_quoted"))
        & ~null_to_false(F.col("widest") > F.array_size("header"))
    )
    file_stats = with_headers(files).join(_compute_file_stats(lines), "file_id", "left")
    file_stats = file_stats.withColumns(
        {
            "record_count": F.when(is_readable, null_to_zero("record_count")),
            "missing_columns": F.array_except("expected", "header"),
            "extra_columns": F.array_except("header", "expected"),
        }
    )
    has_missing_columns = is_readable & (F.array_size("missing_columns") > 0)
    is_rejected = F.max(has_missing_columns).over(Window.partitionBy("delivered_at"))

    def count_column_nulls(_name: Column, index: Column) -> Column:
        return F.col("record_count") - F.coalesce(
            F.try_element_at("filled", index), F.lit(0)
        )

    return file_stats.select(
        *files.columns,
        "header",
        "missing_columns",
        "extra_columns",
        first_matching_label(
            {UNREADABLE: ~is_readable, REJECTED: is_rejected}, LANDED
        ).alias("status"),
        "record_count",
        (F.col("record_count") * F.array_size("header") - null_to_zero("values")).alias(
            "null_count"
        ),
        F.when(is_readable, F.transform("header", count_column_nulls)).alias(
            "column_nulls"
        ),
    )


def read_file(
    lines: DataFrame, file_id: int, header: list[str], record_count: int = 0
) -> DataFrame:
    """Return a readable file's values as strings, unquoted but otherwise unchanged.

    A file's records are usually concentrated in a few input partitions. If ``record_count`` is
    large, they are repartitioned first so that parsing and later reads of the output use all cores.
    """
    records = lines.where((F.col("file_id") == file_id) & (F.col("csv_text") != ""))
    max_tasks = record_count // _MIN_RECORDS_PER_TASK
    if (
        num_tasks := min(
            compute_task_count(lines.sparkSession, record_count), max_tasks
        )
    ) > 1:
        records = records.repartition(num_tasks, "line_id")
    names = deduplicate_column_names(header)
    values = (
        field_value(F.col("fields"), index).alias(name)
        for index, name in enumerate(names)
    )
    return _with_fields(records).select(*values)


def _with_fields(records: DataFrame) -> DataFrame:
    # explode() blocks predicate pushdown, so each record is split only once.
    return records.withColumn(
        "fields", F.explode(F.array(split_record(F.col("csv_text"))))
    )


def _record_error_conditions() -> dict[str, Column]:
    return {
        "no_header": F.col("width").isNull(),
        "empty_record": F.col("csv_text") == "",
        "bad_quoting": F.col("fields").isNull(),
        "too_many_fields": F.array_size("fields") > F.col("width"),
    }


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute per-file statistics; ``filled`` maps each field index to its non-missing count."""
    fields = lines.where(F.col("csv_text") != "").select(
        "file_id",
        F.posexplode_outer(split_record(F.col("csv_text"))).alias("index", "field"),
    )
    index = F.coalesce("index", F.lit(-1)).alias("index")
    field_stats = fields.groupBy("file_id", index).agg(
        F.count("*").alias("records"),
        F.count_if(~is_missing_text(unquote(F.col("field")))).alias("values"),
    )
    return field_stats.groupBy("file_id").agg(
        (F.min("index") < 0).alias("badly_quoted"),
        (F.max("index") + 1).alias("widest"),
        F.max("records").alias("record_count"),
        F.sum("values").alias("values"),
        F.map_from_entries(F.collect_list(F.struct("index", "values"))).alias("filled"),
    )
