"""Run Arrow UDFs on the executors, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmark.llm.arrays import lengths_to_offsets, run_length_encode
from reelmark.llm.documents import ROW_BYTES
from reelmark.runtime.filesystem import resolve_hadoop_path
from reelmark.runtime.scratch import Scratch

SLICE_BYTES = 1 << 20


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or list array on row boundaries into slices of about ``slice_bytes``."""
    if pa.types.is_nested(values.type):
        sizes = 4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, counts = run_length_encode(
        lengths_to_offsets(sizes + ROW_BYTES)[:-1] // slice_bytes
    )
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        yield values[start:stop]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF whose working memory does not depend on Spark's batch size."""
    ship_library()

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slices(values, slice_bytes)])

    return F.arrow_udf(apply, return_type)


def ship_library() -> None:
    """Distribute this package so that executors can import it without having it installed."""
    _ship_library_once(SparkSession.active().sparkContext)


@cache
def _ship_library_once(sc: SparkContext) -> None:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("reelmark"), "reelmark"):
            zip_file.writestr(name, source)
    spark = SparkSession.active()
    filesystem, path = resolve_hadoop_path(spark, f"{Scratch(spark).new_path()}.zip")
    stream = filesystem.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    sc.addPyFile(filesystem.makeQualified(path).toUri().toString())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
