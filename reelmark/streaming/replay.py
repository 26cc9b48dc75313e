"""Replay an archived table through a streaming job by arrival time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.logic import null_to_false
from reelmark.functions.times import timestamp
from reelmark.runtime import filesystem
from reelmark.runtime.scratch import Scratch
from reelmark.streaming.runner import CheckpointedStream, read_parquet_stream


def replay(
    df: DataFrame,
    arrival_time: Column,
    job: Callable[[CheckpointedStream], StreamingQuery],
    num_chunks: int = 3,
    newest_first: bool = False,
    max_files: int | None = None,
) -> None:
    """Stream all of ``df`` through ``job`` in chunks of roughly equal size.

    Rows with the same ``arrival_time`` stay in the same chunk. The job stops after each chunk and
    resumes from its checkpoint for the next, as it would between scheduled runs. ``max_files``
    splits a large chunk into micro-batches; leave it unset for jobs that require ordered input.
    """
    spark = df.sparkSession
    quantiles = [n / num_chunks for n in range(1, num_chunks)]
    bounds = (
        df.agg(F.percentile_approx(arrival_time, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    chunk_col = sum(
        (
            null_to_false(arrival_time > timestamp(bound)).cast("int")
            for bound in bounds or []
        ),
        F.lit(0),
    )
    with Scratch(spark) as scratch:
        staging_dir, input_dir, checkpoint_dir = (scratch.new_path() for _ in range(3))
        df.withColumn("instalment", chunk_col).write.partitionBy("instalment").parquet(
            staging_dir
        )
        filesystem.make_folder(spark, input_dir)
        for chunk_id in sorted(range(num_chunks), reverse=newest_first):
            if filesystem.exists(
                spark, chunk_dir := f"{staging_dir}/instalment={chunk_id}"
            ):
                filesystem.move(spark, chunk_dir, f"{input_dir}/{chunk_id}")
                stream = CheckpointedStream(
                    read_parquet_stream(spark, input_dir, df.schema, max_files),
                    checkpoint_dir,
                )
                job(stream).awaitTermination()
