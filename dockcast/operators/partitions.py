"""Shuffle partition sizing based on row counts.

Spark sizes partitions by compressed bytes and never creates more than
`spark.sql.shuffle.partitions`. A reading compresses to about one byte, so sort and aggregation
tasks would grow with the input until they spill. These helpers size partitions by row count
instead, which is available from Parquet footers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Session config key for the target number of rows per sort or aggregation task, and its default.
SHUFFLE_ROWS_PER_TASK_KEY = "spark.dockcast.shuffleRowsPerTask"
_DEFAULT_SHUFFLE_ROWS_PER_TASK = "500000"


def required_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count needed for `n_rows`, or None if Spark's default is sufficient."""
    n_partitions = math.ceil(
        n_rows
        / int(spark.conf.get(SHUFFLE_ROWS_PER_TASK_KEY, _DEFAULT_SHUFFLE_ROWS_PER_TASK))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        n_partitions
        if n_partitions > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def spread(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` only if the estimated `n_rows` needs more partitions than the default.

    Aggregations and windows whose keys include these then reuse the partitioning without a shuffle.
    """
    n_partitions = required_partitions(frame.sparkSession, n_rows)
    return frame.repartition(n_partitions, *keys) if n_partitions else frame


def repartition_by_keys(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys` like `spread`, but also when the input is small."""
    n_partitions = required_partitions(frame.sparkSession, n_rows)
    return (
        frame.repartition(n_partitions, *keys)
        if n_partitions
        else frame.repartition(*keys)
    )


def spread_join(
    frame: DataFrame, table: DataFrame, on: Sequence[str], n_rows: int
) -> DataFrame:
    """Left-join two DataFrames that both grow with the input; the larger has about `n_rows` rows."""
    return spread(frame, n_rows, *on).join(spread(table, n_rows, *on), list(on), "left")
