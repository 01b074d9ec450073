"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports.

Each task attempt writes to unique file names, and a manifest written last lists the files from
successful attempts. A failed or retried task therefore cannot corrupt committed output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dockcast.sources import files


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's fully qualified URI, or raise `FileExistsError` if not empty."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.get_qualified_uri(spark, folder)


def task_attempt_name() -> str:
    """Return a file name that is unique to this task attempt and sorts by partition."""
    task_context = TaskContext.get()
    return f"part-{task_context.partitionId():08d}-{task_context.taskAttemptId()}"


def write_manifest(entries: DataFrame, folder: str) -> None:
    entries.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed output's manifest (one row per `name`), range-partitioned across tasks."""
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished output")
    entries = spark.read.parquet(f"{folder}/manifest")
    return entries.repartitionByRange(max(entries.count(), 1), "name")


def create(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapped if local and with range reads otherwise."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def read_array_range(
    source: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements `[start, stop)` of a flat binary array; zero-copy if it is memory-mapped."""
    source.seek(start * dtype.itemsize)
    return np.frombuffer(
        source.read_buffer((stop - start) * dtype.itemsize), dtype, stop - start
    )
