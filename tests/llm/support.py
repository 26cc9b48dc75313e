"""Synthetic text data and assertion helpers shared by the text operator tests."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelmark.runtime.session import session_settings
from tests.support import rows_of

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 12 o'clock;  we'll see.\r\n\r\n  Done  ",
    "no   break   　x\u0085 \x1c y  \n z",
    "\x00nul\x00 and\x7f control",
    "ΟΔΟΣ İstanbul ǅ é ́a ﬁ",
    "漢字かな 😀👩‍👩‍👧 مرحبا",
    "<|endoftext|> a<|startoftext|>b <|im_end|>",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri mo su ka le pi"
) -> str:
    """Generate deterministic sentences of synthetic words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def assert_matches_corpus_sql(
    result_df: DataFrame, data_dir: str, table: str, sql: str
) -> None:
    """Assert that the result's leading columns match DuckDB's names, types and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert rows_of(actual) == rows_of(expected)


@contextmanager
def many_partitions(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Force ``num_partitions`` shuffle partitions and disable auto-broadcast, as at scale."""
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
