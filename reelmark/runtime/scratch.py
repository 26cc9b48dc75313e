"""Staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.runtime import filesystem

# Staged data is read only a few times, so dictionary encoding is not worth the write cost.
_SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


class Scratch:
    """A new private folder under ``spark.checkpoint.dir``.

    As a context manager it removes that folder when the block ends. Otherwise the folder lasts
    as long as the application, for results that are returned lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{_get_checkpoint_dir(spark)}/reelmark-{uuid.uuid4().hex}"
        filesystem.make_folder(spark, self._folder)
        self._filesystem, self._path = filesystem.resolve_hadoop_path(
            spark, self._folder
        )
        self._filesystem.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def discard(self, directory: str) -> None:
        """Delete a subdirectory early. Raise if it is outside the scratch directory."""
        if not directory.startswith(f"{self._folder}/") or ".." in directory.split("/"):
            raise ValueError(f"{directory} is not part of this run's scratch space")
        self._filesystem.delete(
            filesystem.resolve_hadoop_path(self._spark, directory)[1], True
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates lineage, isolates the result from later changes to its inputs, and gives
        Spark accurate size statistics, so it is broadcast only if it is small.
        """
        path = self.new_path()
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def split(self, df: DataFrame, *conditions: Column) -> list[DataFrame]:
        """Stage ``df`` in one pass as one DataFrame per condition, plus one for unmatched rows.

        Each row is assigned to the first condition it matches.
        """
        path = self.new_path()
        default_index = len(conditions)
        cases = (F.when(condition, index) for index, condition in enumerate(conditions))
        tagged_df = df.withColumn("part", F.coalesce(*cases, F.lit(default_index)))
        tagged_df.write.options(**_SCRATCH_WRITE_OPTIONS).partitionBy("part").parquet(
            path
        )
        spark, schema = df.sparkSession, df.schema
        partition_dirs = (f"{path}/part={index}" for index in range(default_index + 1))
        return [
            filesystem.read_or_empty(spark, directory, schema)
            for directory in partition_dirs
        ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
