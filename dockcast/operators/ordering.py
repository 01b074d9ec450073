"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned by the sort order, and each partition is processed by its own task.
Partition offsets are computed from per-partition totals. The partitioned data is checkpointed,
because Spark samples the range bounds at random and recomputing them would invalidate the totals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.workspace import checkpoint, create_local_df

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a position column, and its row count."""

    rows: DataFrame
    size: int


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> NumberedRows:
    """Add each row's 0-based position in the sort order, which must have no ties.

    The result is sorted within and across partitions, so it can be written without another sort.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
    ]
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    local_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(
        sorted_df.withColumn(output_col, partition_offset + local_index),
        sum(row_counts.values()),
    )


def with_running_total(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], weight: Column
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` per group, and `group_total`.

    `group_col` must be a low-cardinality string column, such as one holding column names. A group
    may have any number of rows. The sort order must have no ties within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(group_col, "_range").agg(F.sum(weight))
    _, sum_type = partition_totals.dtypes[-1]
    group_totals, offsets = Counter(), []
    for group, partition_id, total in sorted(partition_totals.collect()):
        offsets.append((group, partition_id, group_totals[group]))
        group_totals[group] += total
    # One row per partition, plus one for each group boundary inside a partition.
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (group, partition_id, offset, group_totals[group])
            for group, partition_id, offset in offsets
        ],
        f"{group_col} string, _range int, _before {sum_type}, group_total {sum_type}",
    )
    window = Window.partitionBy(group_col, "_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partitioned_df.join(F.broadcast(offsets_df), [group_col, "_range"])
        .withColumn("running_total", F.col("_before") + F.sum(weight).over(window))
        .drop("_range", "_before")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows of each group, numbered from 1.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default, Spark applies
    the limit in every task before the shuffle, so a group may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
