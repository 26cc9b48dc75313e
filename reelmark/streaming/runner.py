"""Read an input directory as a stream and process its micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Enough files to keep a large cluster busy, while a failed micro-batch stays cheap to retry.
MAX_FILES_PER_BATCH = 4096


@dataclass(frozen=True)
class CheckpointedStream:
    """A streaming DataFrame and its checkpoint location.

    Attributes:
        rows: The streaming DataFrame.
        checkpoint: A directory on shared storage. Restarting with it resumes the stream.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and stops.
    """

    rows: DataFrame
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        process_batch: Callable[[DataFrame, str], object],
        is_done: Callable[[str], bool] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch(batch_df, load_id)`` for each micro-batch.

        After a failure, Spark replays one batch with the same ID at the start of the next run.
        That batch is skipped if ``is_done`` reports that it was already loaded.
        """
        check_for_replay = is_done is not None

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal check_for_replay
            # Batch IDs restart with a new checkpoint, so add the query ID to keep load IDs unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            load_id = f"stream-{query_id}-{batch_id}"
            if not (check_for_replay and is_done(load_id)):
                process_batch(batch_df, load_id)
            check_for_replay = False

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(output_mode).foreachBatch(
            handle_batch
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory.

    ``max_files`` limits the size of a micro-batch. Leave it unset for exports, which must not be
    split across batches.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
