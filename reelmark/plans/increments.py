"""Idempotent incremental writes to tables partitioned by month.

Batches must be staged or cached, and their keys must be non-null and include the table's time
column. Only the batch's months are read, and only earlier writes with a changed row are rewritten.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.logic import named
from reelmark.functions.times import month_key
from reelmark.operators.cleaning import align_to_schema
from reelmark.operators.incremental import count_by_month
from reelmark.operators.keys import MAX_BLOOM_FILTER_KEYS, KeyBloomFilter
from reelmark.operators.merge import CHANGE, INSERT, UPDATE, ChangeCounts, upsert
from reelmark.runtime.scratch import Scratch
from reelmark.schedule import Span
from reelmark.sources.tables import MONTH, WRITE, MonthlyTable

# A Bloom filter is worthwhile when a month has more than this many stored rows per batch row.
_KEY_FILTER_THRESHOLD = 2
# A Bloom filter this far over capacity still rejects most non-matching rows.
_MAX_FILTER_KEYS = 4 * MAX_BLOOM_FILTER_KEYS


@dataclass(frozen=True)
class UpsertResult:
    """An upsert's counts and labelled rows. The rows are readable while its scratch folder exists.

    ``changes`` holds the inserts and updates; ``others`` holds the rows with any other label.
    """

    counts: ChangeCounts
    changes: DataFrame
    others: DataFrame


@dataclass(frozen=True)
class BatchOverlap:
    """The partitions and time range of a table that may contain a batch's keys.

    Attributes:
        months: The months present in both the table and the batch.
        span: The batch's time range within those months.
        write_sizes: The number of stored rows by month and ``write_id``.
        thin: The months where the batch is sparse relative to the table, as with late data.
        sieve: A Bloom filter of the batch's keys in the sparse months, if there are any.
    """

    months: list[str]
    span: Span
    write_sizes: dict[tuple[str, str], int]
    thin: list[str]
    sieve: KeyBloomFilter | None


def find_new_rows(
    table: MonthlyTable, batch_df: DataFrame, with_extras: bool = True
) -> DataFrame:
    """Return the batch rows not already in the table, treating missing extra columns as null."""
    columns = table.schema.names
    existing_df = read_overlapping_rows(table, find_overlap(table, batch_df, columns))
    if existing_df is None:
        return batch_df
    extra_columns = sorted(
        {*batch_df.columns, *existing_df.columns} - {*columns, MONTH, WRITE}
    )

    def pack_extras(df: DataFrame) -> DataFrame:
        values = (
            named(name) if name in df.columns else F.lit(None) for name in extra_columns
        )
        return df.withColumn("all extras", F.array(*values).cast("array<string>"))

    join_keys = [*columns, "all extras"] if extra_columns and with_extras else columns
    return (
        pack_extras(batch_df)
        .join(pack_extras(existing_df), join_keys, "left_anti")
        .drop("all extras")
    )


def upsert_rows(
    table: MonthlyTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    classify: Callable[[DataFrame, DataFrame, BatchOverlap | None], DataFrame],
    scratch: Scratch,
) -> UpsertResult:
    """Write the inserts and updates labelled by ``classify(existing_df, batch_df, overlap)``.

    ``classify`` must propagate the ``write_id`` of each existing row being replaced.
    """
    batch_df = align_to_schema(batch_df, table.schema)
    overlap = find_overlap(table, batch_df, keys)
    if overlap is None:
        inserts_df = classify(table.read_months([], with_write_id=True), batch_df, None)
        return UpsertResult(
            ChangeCounts(inserted=_apply_inserts(table, inserts_df)),
            inserts_df,
            inserts_df.limit(0),
        )

    labelled_df = classify(read_overlapping_rows(table, overlap), batch_df, overlap)
    change_type = F.col(CHANGE)
    updates_df, inserts_df, others_df = scratch.split(
        labelled_df, change_type == UPDATE, change_type == INSERT
    )
    updated_count = _apply_updates(table, updates_df, keys, overlap)
    return UpsertResult(
        ChangeCounts(_apply_inserts(table, inserts_df), updated_count),
        updates_df.union(inserts_df),
        others_df,
    )


def find_overlap(
    table: MonthlyTable, batch_df: DataFrame, keys: Sequence[str]
) -> BatchOverlap | None:
    """Return the batch's overlap with the table, or None if its time range has no stored rows."""
    existing_months = set(table.months())
    batch_stats = (
        count_by_month(batch_df, table.time_column).collect() if existing_months else []
    )
    overlap_stats = [row for row in batch_stats if row.month_key in existing_months]
    if not overlap_stats:
        return None
    months = [row.month_key for row in overlap_stats]
    span = Span(
        min(row.first_at for row in overlap_stats),
        max(row.last_at for row in overlap_stats),
    )
    by_write = table.read_months(months, with_write_id=True).groupBy(MONTH, WRITE)
    counts = by_write.agg(
        F.count("*"), F.count_if(span.holds(F.col(table.time_column)))
    ).collect()
    write_sizes, in_span_counts = {}, Counter()
    for month, write_id, row_count, in_span_count in counts:
        write_sizes[month, write_id] = row_count
        in_span_counts[month] += in_span_count
    if not in_span_counts.total():
        return None
    sparse_months, key_count = [], 0
    for month in sorted(overlap_stats, key=lambda row: row.row_count):
        is_sparse = (
            _KEY_FILTER_THRESHOLD * month.row_count < in_span_counts[month.month_key]
        )
        if is_sparse and key_count + month.row_count <= _MAX_FILTER_KEYS:
            sparse_months.append(month.month_key)
            key_count += month.row_count
    sparse_df = batch_df.where(month_key(F.col(table.time_column)).isin(sparse_months))
    return BatchOverlap(
        months,
        span,
        write_sizes,
        sparse_months,
        KeyBloomFilter(sparse_df, keys, key_count) if sparse_months else None,
    )


def read_overlapping_rows(
    table: MonthlyTable, overlap: BatchOverlap | None
) -> DataFrame | None:
    """Return the table's rows within ``overlap``, or None if it has none of those months.

    The result includes every row in those months that matches a batch key. Sparse months are
    pre-filtered with a Bloom filter to reduce the shuffle in the downstream join.
    """
    if overlap is None or set(table.months()).isdisjoint(overlap.months):
        return None
    candidates_df = table.read_months(overlap.months, with_write_id=True)
    candidates_df = candidates_df.where(overlap.span.holds(F.col(table.time_column)))
    if overlap.sieve:
        is_sparse = F.col(MONTH).isin(overlap.thin)
        filtered_df, _ = overlap.sieve.split(candidates_df.where(is_sparse))
        candidates_df = filtered_df.unionByName(candidates_df.where(~is_sparse))
    # Spark cannot estimate the filtered size, so hint a sort-merge join to prevent a broadcast.
    return candidates_df.hint("merge")


def _apply_updates(
    table: MonthlyTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    overlap: BatchOverlap,
) -> int:
    counts = (
        updates_df.groupBy(month_key(F.col(table.time_column)), WRITE).count().collect()
    )
    writes_by_month = defaultdict(list)
    for month, write_id, _ in counts:
        writes_by_month[month].append(write_id)
    updated_count = sum(row["count"] for row in counts)
    if updated_count:
        bloom_filter = KeyBloomFilter(updates_df, keys, updated_count)
        replacements_df = updates_df.drop(WRITE)
        rewrite_row_count = sum(
            overlap.write_sizes[month, write_id] for month, write_id, _ in counts
        )
        table.rewrite(
            writes_by_month,
            lambda existing_df: upsert(existing_df, replacements_df, keys),
            bloom_filter.split,
            rewrite_row_count,
        )
    return updated_count


def _apply_inserts(table: MonthlyTable, inserts_df: DataFrame) -> int:
    inserted_count = inserts_df.count()
    if inserted_count:
        table.append(inserts_df)
    return inserted_count
