"""Skew-tolerant aggregations and joins, for data where one key may hold a large share of rows.

Spark partially aggregates before a shuffle and splits skewed joins, but it runs each window
partition in a single task. These operators therefore use aggregates and joins even where a window
function would be more concise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFLICT = "is_conflict"

# Caps the Bloom filter size. With more keys it stays correct, but the false positive rate rises.
MAX_BLOOM_FILTER_KEYS = 1 << 21
_KEYS_PER_WORD = 4


class KeyBloomFilter:
    """A Bloom filter over the keys of ``count`` rows, stored as a broadcast table of at most 8 MB.

    Used to filter out most non-matching rows before the shuffle of an exact join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], count: int) -> None:
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        num_words = min(count, MAX_BLOOM_FILTER_KEYS) // _KEYS_PER_WORD + 1
        self._word = F.pmod(F.shiftright(key_hash, 24), F.lit(num_words))
        self._bits = reduce(
            Column.bitwiseOR, (_bit_mask(key_hash, shift) for shift in range(0, 24, 6))
        )
        grouped = rows.groupBy(self._word.alias("sieve word"))
        self._words = F.broadcast(grouped.agg(F.bit_or(self._bits).alias("sieve bits")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        has_bits = F.col("sieve bits").bitwiseAND(self._bits) == self._bits
        might_match = (F.col("sieve word") == self._word) & has_bits
        return rows.join(self._words, might_match, "semi"), rows.join(
            self._words, might_match, "anti"
        )


def skew_join(
    rows: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``rows`` with ``agg_df``, which is already aggregated by the join key.

    Spark splits a hot key only if both sides of a join come directly from a shuffle, and a side
    aggregated by that key needs no further shuffle. Repartitioning ``agg_df`` first forces one.
    """
    keys = [on] if isinstance(on, str) else on
    return rows.join(agg_df.repartition(F.xxhash64(*keys)), keys, how)


def deduplicate_and_flag_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with ``is_conflict`` set if its rows differ (null-safe comparison).

    Deduplication and conflict detection share one shuffle. A conflicting key gets the values of
    an arbitrary one of its rows.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if len(value_cols) == 1:
        # A plain numeric column allows a hash aggregate; a struct would force a sort aggregate.
        (value_col,) = value_cols
        partly_null = F.count(value_col).between(1, F.count("*") - 1)
        is_conflict = partly_null | ~F.min(value_col).eqNullSafe(F.max(value_col))
        return rows.groupBy(*keys).agg(
            F.min(value_col).alias(value_col), is_conflict.alias(CONFLICT)
        )
    min_row = F.min(F.struct(*value_cols))
    max_row = F.max(F.struct(*value_cols))
    agg_df = rows.groupBy(*keys).agg(
        min_row.alias("least"), (min_row != max_row).alias(CONFLICT)
    )
    return agg_df.select(*keys, "least.*", CONFLICT)


def drop_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, dropping any key that has more than one distinct row."""
    return (
        deduplicate_and_flag_conflicts(rows, keys)
        .where(~F.col(CONFLICT))
        .select(rows.columns)
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key; the remaining columns break ties."""
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    latest_df = rows.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("winner"))
    return latest_df.select(*keys, "winner.*").select(rows.columns)


def _bit_mask(key_hash: Column, shift: int) -> Column:
    """Return a single-bit mask, using the six bits of ``key_hash`` at ``shift`` as the index."""
    bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
