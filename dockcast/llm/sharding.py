"""Shard rows by consistent hashing with bounded loads, using only built-in DataFrame functions.

Each shard owns many virtual nodes on a 64-bit hash ring. Rows are assigned in ring order, each to
the first node clockwise from its key's hash whose shard has spare capacity. All rows on the arc
between two nodes probe the same nodes, so the assignment needs only one row count per arc, and a
row's shard and slot are piecewise functions of its position in ring order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col, unique_column_name
from dockcast.operators.joins import content_hash
from dockcast.operators.ordering import with_position

# The ring is embedded in the query plan, so its size is capped.
MAX_RING_NODES = 1 << 20


class _ShardRange(NamedTuple):
    """A range of rows that is contiguous both in ring order and within one shard."""

    first_place: int
    shard: int
    first_slot: int


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return each node's (hash, shard) in ring order. Adding shards never moves existing nodes."""
    if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(f"a ring has 1 to {MAX_RING_NODES} nodes")
    shard = F.floor(F.col("id") / virtual_nodes)
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(shards * virtual_nodes).select(
        F.xxhash64(shard, replica), shard
    )
    return sorted(map(tuple, nodes.collect()))


def shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's maximum row count. With zero slack, they sum to exactly `n_rows`."""
    if slack > 0:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the zero-based consecutive row number in that shard.

    No shard gets more than `1 + slack` times the mean row count, rounded up. With zero slack,
    counts differ by at most one. Adding a shard moves that shard's share of the rows, plus some of
    the few overflow rows. More slack or more virtual nodes reduce the overflow.

    Null keys are treated like any other key, and text content is never parsed. Rows that share a
    key, including duplicates, are ordered by content hash; each takes its own slot and can overflow
    like any other row. Empty input gives empty output. Other columns pass through, but existing
    `shard` and `slot` columns are overwritten.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    node_hashes, node_shards = zip(
        *build_hash_ring(df.sparkSession, shards, virtual_nodes)
    )
    hash_col, tiebreak_col, position_col = (
        unique_column_name(df, name) for name in ("_spot", "_tie", "_place")
    )
    hashed_df = df.withColumns(
        {hash_col: F.xxhash64(quoted_col(key)), tiebreak_col: content_hash(df)}
    )
    ordered_df, n_rows = with_position(
        hashed_df, [hash_col, tiebreak_col], position_col
    )

    arc = _bisect_right(node_hashes, F.col(hash_col)).alias("arc")
    arc_counts = dict(ordered_df.select(arc).groupBy("arc").count().collect())
    ranges = list(
        _allocate_shard_ranges(
            arc_counts, node_shards, shard_capacities(n_rows, shards, slack)
        )
    ) or [_ShardRange(0, 0, 0)]

    range_idx = _bisect_right([r.first_place for r in ranges], F.col(position_col)) - 1
    slot_offsets = _array_literal([r.first_slot - r.first_place for r in ranges])
    return ordered_df.withColumns(
        {
            "shard": F.get(_array_literal([r.shard for r in ranges]), range_idx).cast(
                "int"
            ),
            "slot": F.col(position_col) + F.get(slot_offsets, range_idx),
        }
    ).drop(hash_col, tiebreak_col, position_col)


def _allocate_shard_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[_ShardRange]:
    """Assign each arc's rows to the next nodes with spare capacity.

    Yields one range per arc, plus one whenever a shard fills up partway through an arc.
    """
    loads = [0] * len(capacities)
    position = 0
    node = 0
    for arc, remaining in sorted(arc_counts.items()):
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            assigned = min(remaining, capacities[shard] - loads[shard])
            if assigned:
                yield _ShardRange(position, shard, loads[shard])
            else:
                node += 1
            loads[shard] += assigned
            position += assigned
            remaining -= assigned


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single string, which the optimizer constant-folds."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are less than or equal to `value`, using binary search."""
    bounds_array = _array_literal(bounds)
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        candidate = (count + stride).cast("int")
        return F.when(F.get(bounds_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(strides, F.lit(0), advance)
