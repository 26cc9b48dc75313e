"""Spark session creation, configuration and execution helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

ROWS_PER_TASK = 500_000

_STARTUP_SETTINGS = {
    # Loads reuse a few hundred generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet decompresses to several times its file size; reflect that in broadcast estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs. The tuning does not affect results.

    SQL defaults never override values set by the caller or the cluster.
    """
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("reelmark").config(map=options).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def compute_task_count(spark: SparkSession, rows: int, scale: int = 1) -> int:
    """Return a task count that uses all cores, with at most ``scale * ROWS_PER_TASK`` rows each."""
    return max(
        spark.sparkContext.defaultParallelism, -(-rows // (scale * ROWS_PER_TASK))
    )


def with_task_sizing(
    spark: SparkSession, rows: int, scale: int = 1
) -> AbstractContextManager[None]:
    """Temporarily set scan and shuffle partition counts from :func:`compute_task_count`.

    Spark sizes tasks by compressed input bytes, a poor estimate of the memory needed for hash
    tables and sorts. Sizing by ``rows`` adds tasks as the data grows instead of enlarging them.
    """
    num_tasks = compute_task_count(spark, rows, scale)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), struct.names), struct
    )


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], *metrics: Column
) -> list:
    """Write ``rows`` and return metrics observed during the write, avoiding a second scan."""
    observation = Observation()
    write_fn(
        rows.observe(observation, *(m.alias(f"m{i}") for i, m in enumerate(metrics)))
    )
    values = observation.get
    return [values[f"m{i}"] for i in range(len(metrics))]


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in a thread pool and return their results in order.

    Waits for every step to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
