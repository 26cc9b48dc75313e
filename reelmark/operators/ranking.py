"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.runtime.scratch import Scratch


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies this limit in every task before the shuffle, so large groups are not shuffled in
    full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= k)


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Scratch,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group. Group columns must not be null.

    If ``weight`` names a column, each row spans that many positions and is assigned the first.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the
    preceding partitions. Range boundaries are sampled, so the data is staged to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = scratch.stage(partitioned_df)
    row_weight = F.lit(1) if weight is None else F.col(weight)
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    sizes_df = partitioned_df.groupBy(*group_cols, "range").agg(
        F.sum(row_weight).alias("count")
    )
    offsets_df = sizes_df.select(
        *group_cols, "range", (running_total - F.col("count")).alias("offset")
    )

    window = Window.partitionBy(*group_cols, "range").orderBy(*order_by)
    local_position = (
        F.sum(row_weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - row_weight
    )
    numbered_df = partitioned_df.withColumn("in_range", local_position).join(
        offsets_df, [*group_cols, "range"]
    )
    return numbered_df.select(
        *df.columns, (F.col("offset") + F.col("in_range")).alias("position")
    )
