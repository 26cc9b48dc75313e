"""Lake table reports: row counts, checksums, diffs, extra columns and quarantined rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.datasets import DATASETS, RATINGS, Dataset
from reelmark.datasets.spec import EXTRA_SUFFIX
from reelmark.functions.logic import any_null, named
from reelmark.functions.times import month_key
from reelmark.operators.cleaning import align_to_schema, union_all
from reelmark.reports.ledger import get_current_watermarks
from reelmark.runtime.session import local_frame
from reelmark.schemas import BIGINT, TEXT, TIME, columns
from reelmark.sources.lake import GOLD, SILVER, Lake
from reelmark.sources.tables import MONTH, MonthlyTable

EXTRA_VALUES_SCHEMA = columns(
    file_id=BIGINT,
    dataset_name=TEXT,
    user_id=BIGINT,
    item_id=BIGINT,
    rated_at=TIME,
    column_name=TEXT,
    column_value=TEXT,
)


def count_table_rows(
    lake: Lake, layers: Sequence[str], count_col: str = "table_rows"
) -> DataFrame:
    """Count the rows of each dataset in the given layers."""
    return union_all(
        replace(lake.table(layer, name), keeps_extras=False)
        .read()
        .select(F.lit(layer), F.lit(name), F.count("*"))
        .toDF("layer", "dataset_name", count_col)
        for layer in layers
        for name in DATASETS
    )


def collect_daily_checksums(facts: DataFrame) -> dict[int, Row]:
    """Collect the fact row count and 64-bit checksum for each calendar day."""
    row_hash = F.xxhash64(*facts.columns, *map(F.isnull, facts.columns))
    checksums_df = facts.groupBy(_rated_day().alias("day")).agg(
        month_key(F.min("rated_at")).alias(MONTH),
        F.count("*").alias("row_count"),
        F.count_if(any_null(RATINGS.keys)).alias("null_keys"),
        # Sum the high and low 32 bits of the hash separately to avoid overflow.
        F.sum(F.shiftright(row_hash, 32)).alias("high"),
        F.sum(F.shiftright(F.shiftleft(row_hash, 32), 32)).alias("low"),
    )
    return {row.day: row for row in checksums_df.collect()}


def diff_gold_tables(
    lake: Lake,
    baseline: Mapping[str, DataFrame],
    baseline_checksums: Mapping[int, Row] | None = None,
) -> DataFrame:
    """Diff each gold table against a baseline by key; return counts and the watermark as a string.

    All gold data is scanned, but facts are joined only for days whose count or checksum differs.
    To reuse a baseline across comparisons, pass :func:`collect_daily_checksums` of its facts.
    """
    if baseline_checksums is None:
        baseline_checksums = collect_daily_checksums(baseline[RATINGS.name])

    def diff_table(name: str) -> DataFrame:
        keys = DATASETS[name].keys + ["valid_from"] * (
            "valid_from" in baseline[name].columns
        )
        table, skipped_count = lake.table(GOLD, name), 0
        current_df = table.read()
        baseline_df = baseline[name]
        if isinstance(table, MonthlyTable):
            current_df, baseline_df, skipped_count = _drop_unchanged_days(
                current_df, baseline_df, baseline_checksums
            )
        values = F.struct(*baseline_df.drop(*keys).columns)
        current_df = current_df.select(*keys, values.alias("now"))
        baseline_df = baseline_df.select(*keys, values.alias("then"))
        return current_df.join(baseline_df, keys, "full").select(
            F.lit(name).alias("dataset_name"),
            (F.count("now") + skipped_count).alias("table_rows"),
            F.count_if(F.isnull("then")).alias("rows_added"),
            F.count_if(F.isnull("now")).alias("rows_missing"),
            F.count_if(F.col("now") != F.col("then")).alias("rows_changed"),
        )

    watermark = F.coalesce(
        F.col("mark_time").cast(TEXT), F.col("mark_id").cast(TEXT)
    ).alias("mark")
    watermarks = get_current_watermarks(lake.ledger.in_force()).where(
        F.col("layer") == GOLD
    )
    counts = union_all(map(diff_table, DATASETS))
    return counts.join(watermarks.select("dataset_name", watermark), "dataset_name")


def unpivot_extra_columns(lake: Lake, dataset_name: str, file_id: int) -> DataFrame:
    """Unpivot a silver table's extra columns into rows matching ``EXTRA_VALUES_SCHEMA``."""
    table = lake.table(SILVER, dataset_name)
    df = table.read()
    extra_structs = [
        F.struct(
            F.lit(name.removesuffix(EXTRA_SUFFIX)).alias("column_name"),
            named(name).alias("column_value"),
        )
        for name in df.drop(*table.schema.names, MONTH).columns
    ]
    if not extra_structs:
        return local_frame(lake.spark, [], EXTRA_VALUES_SCHEMA)
    source_cols = F.lit(file_id).alias("file_id"), F.lit(dataset_name).alias(
        "dataset_name"
    )
    unpivoted_df = df.select(
        *source_cols, *DATASETS[dataset_name].keys, F.inline(F.array(*extra_structs))
    )
    return align_to_schema(unpivoted_df, EXTRA_VALUES_SCHEMA)


def count_quarantined_rows(lake: Lake) -> DataFrame:
    """Count the rows and distinct keys quarantined by gold loads, per dataset and reason."""

    def count_by_reason(dataset: Dataset) -> DataFrame:
        key_schema = StructType([dataset.rules.schema[key] for key in dataset.keys])
        quarantined_df = lake.quarantine(f"{GOLD}_{dataset.name}").read(
            columns(key_schema, reason=TEXT)
        )
        return quarantined_df.groupBy(
            F.lit(dataset.name).alias("dataset_name"), "reason"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*dataset.keys)).alias("key_count"),
        )

    return union_all(map(count_by_reason, DATASETS.values()))


def _drop_unchanged_days(
    current_df: DataFrame, baseline_df: DataFrame, baseline_checksums: Mapping[int, Row]
) -> tuple[DataFrame, DataFrame, int]:
    """Drop days with matching checksums from both DataFrames and count the rows dropped from each.

    Days with null keys are retained because nulls never match in a join. Month partitions with no
    remaining days are pruned, and the baseline is not rescanned if none of its days remain.
    """
    current_checksums = collect_daily_checksums(current_df.select(baseline_df.columns))
    comparable_days = (
        day for day, row in current_checksums.items() if not row.null_keys
    )
    unchanged_days = {
        day
        for day in comparable_days
        if current_checksums[day] == baseline_checksums.get(day)
    }
    current_days = current_checksums.keys() - unchanged_days
    baseline_days = baseline_checksums.keys() - unchanged_days
    months = sorted({current_checksums[day].month_key for day in current_days} - {None})
    current_df = current_df.where(F.col(MONTH).isin(months) | F.isnull(MONTH))
    skipped_count = sum(current_checksums[day].row_count for day in unchanged_days)
    return (
        _filter_by_days(current_df, current_days),
        _filter_by_days(baseline_df, baseline_days),
        skipped_count,
    )


def _filter_by_days(facts: DataFrame, days: Iterable[int]) -> DataFrame:
    days_df = F.broadcast(local_frame(facts.sparkSession, zip(days), "listed_day int"))
    return facts.join(days_df, _rated_day() == F.col("listed_day"), "semi")


def _rated_day() -> Column:
    return F.coalesce(F.unix_date(F.col("rated_at").cast("date")), F.lit(0))
