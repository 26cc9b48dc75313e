"""Parallel CSV reader that preserves raw values, for files of any size.

Spark's built-in reader processes each multiline file in a single task and silently repairs
malformed records. This reader uses splittable text input instead. A line break is inside a value
if and only if an odd number of quotes precedes it, so quote parity is used to reassemble records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_false
from reelmark.functions.records import field_value, split_header, split_record
from reelmark.functions.times import as_naive
from reelmark.operators.cleaning import deduplicate_column_names
from reelmark.schemas import ORIGIN_COLUMN


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 files with a common header as string columns, plus ``ORIGIN_COLUMN``.

    Blank lines are skipped and missing trailing fields are null. Extra fields, invalid quoting and
    mismatched headers raise when the DataFrame is evaluated.
    """
    header_row = spark.read.csv(path, multiLine=True, escape='"').first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    header = [name or "" for name in header_row]
    lines = spark.read.text(path, lineSep="\n").select(
        as_naive(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("is_odd"),
    )
    text = F.col("text")
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    may_be_header = text.contains(header[0].replace('"', '""'))
    is_header = may_be_header & null_to_false(split_header(text) == F.lit(header))

    if _is_one_record_per_line(lines, is_header):
        records = lines.where(~is_header)
    else:
        records = _merge_multiline_records(lines)
        is_first_line = (F.col("block") == 0) & (F.col("line") == 1)
        header_error = F.raise_error(F.concat(F.lit("another header in "), "file"))
        records = records.where(
            F.when(~is_first_line, True).when(~is_header, header_error)
        )

    origin = F.struct("modified_at", "file", "block", "line").alias(ORIGIN_COLUMN)
    # explode() blocks predicate pushdown, so each record is split only once.
    parsed = records.where(text != "").withColumn(
        "fields", F.explode(F.array(split_record(text)))
    )
    error_msg = F.concat(F.lit("malformed record "), "text")
    valid_df = parsed.where(
        F.assert_true(F.array_size("fields") <= len(header), error_msg).isNull()
    )
    names = deduplicate_column_names([ORIGIN_COLUMN, *header])[1:]
    values = (
        field_value(F.col("fields"), index).alias(name)
        for index, name in enumerate(names)
    )
    return valid_df.select(origin, *values)


def _is_one_record_per_line(lines: DataFrame, is_header: Column) -> bool:
    """Return whether each file has one header and no multiline values, so no shuffle is needed."""
    files = lines.groupBy("file").agg(
        (F.bool_or("is_odd") | (F.count_if(is_header) != 1)).alias("needs_order")
    )
    return files.where("needs_order").isEmpty()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, keeping the position of its first line.

    Quote parity is computed within each file block, then across blocks from per-block aggregates.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines = lines.withColumn("line", F.row_number().over(block_window).cast("long"))
    position = F.struct("block", "line")
    odd_count = F.count_if("is_odd")
    last_odd_pos = F.max(F.when(F.col("is_odd"), position))

    prev_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = lines.groupBy("file", "block").agg(
        odd_count.alias("odd"), last_odd_pos.alias("last")
    )
    blocks = blocks.select(
        "file",
        "block",
        F.coalesce(F.sum("odd").over(prev_blocks), F.lit(0)).alias("odd_before"),
        F.max("last").over(prev_blocks).alias("last_before"),
    )
    prev_lines = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = (F.col("odd_before") + odd_count.over(prev_lines)) % 2 == 1
    record_start = F.when(
        is_continuation, F.coalesce(last_odd_pos.over(prev_lines), "last_before")
    )
    lines = lines.join(blocks, ["file", "block"])
    lines = lines.withColumn("opener", record_start.when(F.col("is_odd"), position))

    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    by_record = lines.where(F.isnotnull("opener")).groupBy(
        "modified_at", "file", "opener"
    )
    merged_df = by_record.agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    merged_df = merged_df.select("modified_at", "file", "opener.*", "text")
    return lines.where(F.isnull("opener")).select(merged_df.columns).union(merged_df)
