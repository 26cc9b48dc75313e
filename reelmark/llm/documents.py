"""Reading the id and text of documents, with built-in expressions only."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a row weighs besides its text, so that empty texts fill slices and shards too.
ROW_BYTES = 256


def sanitize_text(column: Column | str) -> Column:
    """Read a column as text: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Reduce documents to ``doc_id`` and ``text``, so that no other column can clash."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def compute_shard_count(rows: DataFrame, size: Column, shard_bytes: int) -> int:
    """Return how many shards hold the rows, given each row's size in bytes."""
    total = rows.agg(F.sum(size + ROW_BYTES)).first()[0]
    return math.ceil((total or 1) / shard_bytes)
