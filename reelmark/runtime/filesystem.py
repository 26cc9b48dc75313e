"""File and directory operations for any Hadoop-compatible file system."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmark.runtime.session import local_frame


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Connection and permission errors propagate."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {directory}")


def move(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Rename a file or directory, raising if the destination already exists."""
    fs, target = resolve_hadoop_path(spark, dst_path)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, src_path)[1], target
    ):
        raise FileExistsError(
            f"cannot move {src_path} to {dst_path}; has another writer made it?"
        )


def list_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each data file directly under ``directory``."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    files = fs.listStatus(hadoop_path)
    return [
        file.getLen()
        for file in files
        if not file.getPath().getName().startswith(("_", "."))
    ]


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a small record to a new JSON file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_record`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def find_last_record_number(spark: SparkSession, directory: str) -> int:
    """Find the last number in ``1.json``, ``2.json``, ... by exponential search; 0 if none."""
    low, high = 0, 1
    while exists(spark, f"{directory}/{high}.json"):
        low, high = high, 2 * high
    while (mid := (low + high) // 2) > low:
        if exists(spark, f"{directory}/{mid}.json"):
            low = mid
        else:
            high = mid
    return low


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet, or return an empty DataFrame if ``path`` is missing. Other errors propagate."""
    if not exists(spark, path):
        return local_frame(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(path)
