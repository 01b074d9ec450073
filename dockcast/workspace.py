"""Utilities for storing intermediate results and running Spark actions concurrently."""

from __future__ import annotations

import gc
import io
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.operators.partitions import required_partitions
from dockcast.sources import files

Result = TypeVar("Result")

# Py4J notifies the JVM of garbage-collected Python references once per second.
_RELEASE_WAIT_SECONDS = 1.2

# Config key and default for the interval between shuffle file cleanups, in seconds.
RELEASE_INTERVAL_KEY = "spark.dockcast.shuffleReleaseSeconds"
_DEFAULT_RELEASE_INTERVAL = "30"

# Config key for the whole-stage codegen method size limit, and the limit to use for wide rows.
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_SHORT_METHOD_BYTES = 3000

_cached_frames: list[DataFrame] = []
_cache_lock = threading.Lock()
_previous_method_limits: WeakKeyDictionary[SparkSession, list[int]] = (
    WeakKeyDictionary()
)
_limit_lock = threading.Lock()
_contexts_with_package = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a folder that lasts until it ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{tempfile.gettempdir()}/dockcast-{uuid.uuid4().hex}"
        files.create_temporary_folder(spark, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors so that tasks can import it.

    This is a no-op if the package was loaded from an archive, as it is then already importable.
    """
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark, package_dir.name)
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def materialize(
    frame: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    The result survives executor loss, supports column and partition pruning, and gives the
    optimizer size statistics.
    """
    spark = frame.sparkSession
    folder = f"{create_scratch_folder(spark, prefix)}/rows"
    frame.write.partitionBy(*partition_by).parquet(folder)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    return materialized_df.select(*frame.columns) if partition_by else materialized_df


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitions and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed.

    Spark shares one cache entry between semantically equal DataFrames, so the entry is only
    unpersisted when the last context using it exits.
    """
    with _cache_lock:
        _cached_frames.append(frame.persist(level))
    try:
        yield frame
    finally:
        with _cache_lock:
            _cached_frames.remove(frame)
            if not any(map(frame.sameSemantics, _cached_frames)):
                frame.unpersist()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages that would generate large methods.

    The JVM runs the large methods generated for wide joins far slower than the unfused operators.
    Contexts may overlap in any order; the original limit is restored when the last one exits.
    """
    with _limit_lock:
        previous_limits = _previous_method_limits.setdefault(spark, [])
        previous_limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        spark.conf.set(
            HUGE_METHOD_LIMIT_KEY, min(previous_limits[0], _SHORT_METHOD_BYTES)
        )
    try:
        yield
    finally:
        with _limit_lock:
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, previous_limits.pop())


def release_shuffles(spark: SparkSession, n_rows: int) -> None:
    """Trigger cleanup of unreferenced shuffle files after a step that processed many rows.

    Spark removes them on driver garbage collection, which an idle driver runs every 30 minutes.
    """
    if required_partitions(spark, n_rows):
        # Run GC twice, because a query that has just finished can survive the first pass.
        for _ in range(2):
            gc.collect()
            time.sleep(_RELEASE_WAIT_SECONDS)
            spark._jvm.System.gc()


@contextmanager
def releasing_shuffles(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Periodically clean up the shuffle files of finished jobs during a large multi-job step."""
    interval = float(spark.conf.get(RELEASE_INTERVAL_KEY, _DEFAULT_RELEASE_INTERVAL))
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(interval):
            release_shuffles(spark, n_rows)

    cleanup_thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, such as a score table, whose size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order.

    The first failure in that order cancels pending tasks and is raised once running tasks finish.
    """
    # Each task is wrapped separately so that it gets its own copy of the caller's job properties.
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda task: task(), wrapped_tasks))
