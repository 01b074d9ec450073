"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from dockcast.llm.columns import text_or_empty
from dockcast.workspace import ship_package

# Bytes of text processed per slice. Intermediate arrays take tens of times as much memory.
_SLICE_BYTES = 2 * 1024 * 1024


def _release_memory() -> None:
    """Return unused memory to the OS from Arrow's pool and from `malloc` (NumPy and others).

    Both allocators cache freed memory, and Spark reuses idle workers for later jobs. Without this,
    each worker would stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, plus the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group segments into slices of total size at most `limit`; an oversized one gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield non-null texts in slices of at most `limit` bytes; an oversized text gets its own."""
    for row_slice in bounded_slices(
        sizes_to_offsets(pc.binary_length(texts).to_numpy()), limit
    ):
        yield texts[row_slice].cast(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of `values`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def apply_text_udf(
    df: DataFrame, text: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, slice by slice. Nulls become empty strings.

    Only the text column is sent to Python, and each slice's results are returned immediately; the
    other columns stay in the JVM.
    """
    ship_package(df.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(func, chain.from_iterable(map(text_slices, batches))):
            _release_memory()
            yield result.cast(arrow_type)
        _release_memory()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(process_slices, spark_type).asNondeterministic()(
        text_or_empty(text)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict | list[dict]]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition. It must yield dicts of columns or lists of row dicts."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batch for batch in batches if len(batch)):
            if isinstance(result, dict):
                yield pa.RecordBatch.from_pydict(result, arrow_schema)
            else:
                yield pa.RecordBatch.from_pylist(result, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group is split, yielding (batch, group offsets) pairs.

    This amortizes per-batch overhead across many small groups. Each group must fit in memory.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.zeros(len(rows) - 1, bool)
        for key in keys:
            previous, current = rows[key][:-1], rows[key][1:]
            null_mismatch = pc.xor(previous.is_null(), current.is_null())
            key_changed |= np.asarray(
                pc.coalesce(pc.not_equal(previous, current), null_mismatch)
            )
        group_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts
        pending = [rows.slice(group_starts[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
