"""Connected components of an arbitrarily large graph, using iterative graph contraction.

Each iteration maps every node to the lowest-ranked node in its neighbourhood and relabels the
edges. Even iterations rank by id, which immediately collapses the star graphs typical of near
duplicates. Odd iterations rank by a reseeded hash, which shrinks any graph by a constant factor in
expectation. Each iteration is materialized to shared storage, so losing an executor costs at most
part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.tasks import map_batches
from dockcast.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"
_BATCHES_PER_CHUNK = 50


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable node in an in-memory graph on 0 to `num_nodes - 1`."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Replace each bounded chunk of edges with star graphs that have the same connectivity."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *np.split(endpoints, 2))]
        yield {"a": roots[roots != nodes], "b": nodes[roots != nodes]}


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    return materialize(
        map_batches(distinct_edges, _to_star_edges, EDGE_SCHEMA), "links"
    )


def _contraction_mapping(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column) if iteration % 2 else F.col(column)

    lowest_ranked = F.when(rank("target") < rank("node"), F.col("target")).otherwise(
        F.col("node")
    )
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min_by("neighbour", rank("neighbour")).alias("target"))
        .withColumn("target", lowest_ranked)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_moved_to"), column, "left")
    return joined.withColumn(column, F.coalesce("_moved_to", column)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `component_id`, the smallest node in its component.

    Edges are read from columns `a` and `b`. Self-loops and edges with a null endpoint are ignored.
    """
    edges, mappings = _materialize_edges(edges), []
    while not edges.isEmpty():
        mappings.append(
            materialize(_contraction_mapping(edges, len(mappings)), "moves")
        )
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if len(mappings) < 2:
        return (mappings[0] if mappings else edges).toDF("node", "component_id")
    composed = mappings.pop()
    while mappings:
        composed = materialize(
            _relabel_nodes(mappings.pop(), "target", composed), "moves"
        )
    min_nodes = materialize(
        composed.groupBy("target").agg(F.min("node").alias("first")), "components"
    )
    return _relabel_nodes(composed, "target", min_nodes).toDF("node", "component_id")


def with_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the `component_id` of each row's key, and a `kept` flag set where the two are equal."""
    components = connected_components(edges).withColumnRenamed("node", key)
    return (
        df.join(components, key, "left")
        .withColumn("component_id", F.coalesce("component_id", key))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
    )
