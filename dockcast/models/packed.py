"""Tree training for large datasets, with rows packed into one byte per feature.

MLlib stores about 300 bytes of objects per training row. Once these exceed executor memory, it
deserializes them one by one for every tree level, and each of its small tasks shuffles full
histograms. This module trains the same trees from compressed blocks, aggregating many per task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dockcast.models.base import InputLayout, RowOrder
from dockcast.models.histograms import (
    MAX_BINS,
    Bins,
    Block,
    Node,
    Routes,
    node_histograms,
    quantile_edges,
    split_node,
    variance,
)
from dockcast.models.sampling import sample_for_bin_edges
from dockcast.workspace import (
    cached,
    create_scratch_folder,
    ship_package,
    create_local_df,
)

# Spark config key and default for the minimum number of training rows that triggers packing.
PACKED_FIT_ROWS_KEY = "spark.dockcast.packedFitRows"
_DEFAULT_PACKED_FIT_ROWS = "1000000"

# Keep blocks and shuffled histograms small. While other tasks are decompressing, the JVM can fail
# to allocate a multi-megabyte array even with most of its heap free.
_BLOCK_BYTES = 400_000
_NODES_PER_TASK = 3

# Headroom for a larger-than-expected sample, which yields a few more bins than requested.
_SPARE_BINS = 16

_PARTS_PER_TASK = 12
_NODES_PER_PASS = 400
_MIN_EDGE_SAMPLE = 10_000
_BLOCK_SCHEMA = "bins binary, labels binary, draws binary"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def should_pack(spark: SparkSession, n_rows: int, max_bins: int = 0) -> bool:
    """Return whether a fit on `n_rows` training rows should use the packed format."""
    is_large = n_rows >= int(
        spark.conf.get(PACKED_FIT_ROWS_KEY, _DEFAULT_PACKED_FIT_ROWS)
    )
    return is_large and max_bins + _SPARE_BINS <= MAX_BINS


def _to_matrix(list_array: pa.Array, n_features: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, n_features)


def _serialize_block(
    bins: np.ndarray, labels: np.ndarray, draws: np.ndarray
) -> pa.Table:
    if not np.isfinite(labels).all():
        raise ValueError("labels must be finite numbers")
    block_rows = max(
        1, _BLOCK_BYTES // (bins.shape[1] + len(draws) + 2 * labels.itemsize)
    )
    starts = range(0, len(labels), block_rows)
    columns = (
        pa.array(
            [array[..., start : start + block_rows].tobytes() for start in starts],
            pa.binary(),
        )
        for array in (bins.T, labels, draws)
    )
    return pa.table(list(columns), ["bins", "labels", "draws"])


def _block(row: Row) -> Block:
    labels = np.frombuffer(row.labels)
    bins, draws = (
        np.frombuffer(buf, np.uint8).reshape(-1, len(labels))
        for buf in (row.bins, row.draws)
    )
    return Block(bins, labels, np.zeros(len(labels)), draws)


class PackedRows:
    """Computes bin edges for a training set and packs each `RowOrder` partition into blocks.

    Only the keys are shuffled before the rows are binned. Must be used within `short_methods`.
    """

    def __init__(
        self,
        train: DataFrame,
        label: str,
        layout: InputLayout,
        order: RowOrder,
        max_bins: int,
        seed: int,
    ):
        self.spark = train.sparkSession
        self.layout = layout
        self.n_tasks = order.n_tasks
        self._keys = [f"key_{i}" for i in range(len(order.key))]
        self._columns = (
            F.col(label).cast("double").alias("label"),
            layout.compiled_values().alias("inputs"),
        )
        self._train = train.select(*map(F.col, order.key), *self._columns).toDF(
            *self._keys, "label", "inputs"
        )
        ship_package(self.spark)

        with cached(
            order.arrange(train.select(*order.key)), StorageLevel.MEMORY_AND_DISK
        ) as keys_df:
            partition_sizes = keys_df.groupBy(F.spark_partition_id()).count()
            n_rows, self.part_rows = partition_sizes.agg(
                F.sum("count"), F.max("count")
            ).first()
            fraction = min(
                1.0, max(min(max_bins, n_rows) ** 2, _MIN_EDGE_SAMPLE) / n_rows
            )
            sample = self._inputs_of(
                sample_for_bin_edges(keys_df, fraction, seed).toDF(*self._keys)
            )
        edges = [
            (
                np.arange(len(layout.categories[name])) + 0.5
                if name in layout.categories
                else quantile_edges(column, fraction * n_rows, min(max_bins, n_rows))
            )
            for name, column in zip(layout.inputs, sample.T)
        ]
        self.bins = Bins(edges, frozenset(map(layout.inputs.index, layout.categories)))

    def _inputs_of(self, keys_df: DataFrame) -> np.ndarray:
        """Collect the features of the sampled keys. Sample size scales with bins, not rows."""
        hash_expr = f"xxhash64({', '.join(self._keys)})"
        sampled_hashes = keys_df.selectExpr(hash_expr).toArrow()[0].to_numpy()
        hashes, counts = np.unique(sampled_hashes, return_counts=True)
        # Unlike a join, a filter is pushed down through the upstream shuffles.
        matched_df = self._train.filter(
            f"{hash_expr} IN ({', '.join(f'{h}L' for h in hashes)})"
        )
        matched_df = matched_df.selectExpr(
            f"{hash_expr} AS digest", "inputs"
        ).dropDuplicates(["digest"])
        features = matched_df.toArrow().sort_by("digest")["inputs"].combine_chunks()
        return _to_matrix(features, len(self.layout.inputs)).repeat(counts, axis=0)

    def train_blocks(self, draws_df: DataFrame) -> RDD[Block]:
        """Pack the training rows, matching sample counts by position within each partition."""
        bins = self.bins
        keys = self._keys
        n_features = len(self.layout.inputs)

        def bin_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buffer = pa.py_buffer(bins.of(_to_matrix(batch["inputs"], n_features)))
                binned = pa.Array.from_buffers(
                    pa.binary(n_features), len(batch), [None, buffer]
                )
                yield batch.drop_columns("inputs").append_column(
                    "bins", binned.cast(pa.binary())
                )

        def pack_partition(rows: pa.Table, draws: pa.Table) -> pa.Table:
            rows = rows.sort_by(
                [(key, "ascending") for key in keys], null_placement="at_start"
            )
            buffer = rows["bins"].combine_chunks().buffers()[2] or b""
            binned = np.frombuffer(buffer, np.uint8, len(rows) * n_features).reshape(
                -1, n_features
            )
            draws_by_tree = draws.sort_by("tree")["draws"].to_pylist()
            counts = np.array(
                [np.frombuffer(buf, np.uint8, len(rows)) for buf in draws_by_tree]
            )
            return _serialize_block(binned, rows["label"].to_numpy(), counts)

        schema = self._train.drop("inputs").withColumn("bins", F.lit(b"")).schema
        binned_df = self._train.mapInArrow(bin_features, schema)
        binned_df = binned_df.withColumn(
            "part", F.pmod(F.hash(*keys), F.lit(self.n_tasks))
        )
        cores = self.spark.sparkContext.defaultParallelism
        n_groups = min(
            self.n_tasks, cores * math.ceil(self.n_tasks / _PARTS_PER_TASK / cores)
        )
        grouped = [
            df.repartitionById(n_groups, "part").groupBy("part")
            for df in (binned_df, draws_df)
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(pack_partition, _BLOCK_SCHEMA)
            .rdd.map(_block)
        )

    def unseen_blocks(self, df: DataFrame) -> RDD[Block]:
        """Pack held-out rows using the training bins. They are not sampled for any tree."""
        bins = self.bins
        n_features = len(self.layout.inputs)

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                binned = bins.of(_to_matrix(batch["inputs"], n_features))
                labels = np.asarray(batch["label"])
                yield from _serialize_block(
                    binned, labels, np.empty((0, len(batch)))
                ).to_batches()

        return (
            df.select(*self._columns)
            .mapInArrow(pack_batches, _BLOCK_SCHEMA)
            .rdd.map(_block)
        )


@contextmanager
def kept(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    """Persist blocks within the context. Partitions lost with an executor are recomputed."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def staged_rmse(
    blocks: RDD[Block], trees: Sequence[tuple[Routes, float]]
) -> list[float]:
    """Return the RMSE after each additional weighted tree; empty if there are no rows."""
    block_errors = blocks.map(partial(Block.squared_errors, trees=trees))
    n_rows, *totals = block_errors.fold(np.zeros(1 + len(trees)), add)
    return [math.sqrt(total / n_rows) for total in totals] if n_rows else []


def grow_trees(
    blocks: RDD[Block],
    bins: Bins,
    n_trees: int,
    max_depth: int,
    *,
    min_leaf_rows: int = 1,
    subsets: Iterator[Sequence[int]] | None = None,
    scale: int = 1,
) -> list[list[Node]]:
    """Grow one tree per row of the blocks' `draws`, fitted to the residuals times `scale`.

    Each pass builds histograms for a level's nodes, reduces them by node, and collects the splits.
    """
    subsets = subsets or repeat(range(len(bins.edges)))
    trees = [[Node(np.zeros(3))] for _ in range(n_trees)]

    def find_splits(
        node_keys: Sequence[tuple[int, int]],
    ) -> dict[tuple[int, int], Node]:
        features = dict(zip(node_keys, subsets))
        nodes_by_tree = {}
        for tree_id, node_id in node_keys:
            nodes_by_tree.setdefault(tree_id, []).append(node_id)
        frontier = {
            tree_id: (Routes(trees[tree_id]), ids)
            for tree_id, ids in nodes_by_tree.items()
        }
        return (
            blocks.mapPartitions(
                partial(node_histograms, bins=bins, wanted=frontier, scale=scale)
            )
            .reduceByKey(
                add, math.ceil(len(node_keys) / _NODES_PER_TASK), node_keys.index
            )
            .map(
                lambda kv: (
                    kv[0],
                    split_node(kv[1], bins, features[kv[0]], min_leaf_rows),
                )
            )
            .collectAsMap()
        )

    level = [(tree_id, 0) for tree_id in range(n_trees)]
    for _ in range(max_depth):
        children = []
        for batch in batched(level, _NODES_PER_PASS):
            split_nodes = find_splits(batch)
            for tree_id, node_id in batch:
                node = trees[tree_id][node_id] = split_nodes[tree_id, node_id]
                if node.split:
                    node.left = len(trees[tree_id])
                    for sums in node.split.sides:
                        if abs(variance(sums)) >= np.finfo(float).eps:
                            children.append((tree_id, len(trees[tree_id])))
                        trees[tree_id].append(Node(sums))
        # Assign feature subsets to the newest nodes first, as MLlib does.
        level = children[::-1]
    return trees


def _to_mllib_node(node_id: int, node: Node, bins: Bins) -> tuple:
    fields = (
        node_id,
        node.mean,
        variance(node.sums),
        node.sums.tolist(),
        int(node.sums[0]),
    )
    if not (split := node.split):
        return *fields, -1.0, -1, -1, (-1, [], -1)
    edges = bins.edges[split.input]
    if split.input in bins.categorical:
        rule = split.left_bins.astype(float).tolist(), len(edges) + 1
    else:
        rule = [edges[split.left_bins[-1]]], -1
    return *fields, split.gain, node.left, node.left + 1, (split.input, *rule)


def to_mllib_model(
    model_class: type[Model],
    estimator: Estimator,
    packed_rows: PackedRows,
    trees: Sequence[list[Node]],
    weights: Sequence[float],
) -> Model:
    """Write the trees and the estimator's params in MLlib's format, and load them as a model."""
    spark = packed_rows.spark
    package = "org.apache.spark.ml.regression"
    folder = create_scratch_folder(spark, "trees")
    model_metadata = {
        "numFeatures": len(packed_rows.layout.inputs),
        "numTrees": len(trees),
    }
    DefaultParamsWriter.saveMetadata(
        estimator,
        folder,
        spark,
        {"class": f"{package}.{model_class.__name__}", **model_metadata},
    )
    tree_metadata = {
        "class": f"{package}.DecisionTreeRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "paramMap": {},
        "defaultParamMap": {},
    }
    metadata_rows = [
        (i, json.dumps({**tree_metadata, "uid": f"tree_{i}"}), w)
        for i, w in enumerate(weights)
    ]
    metadata_df = create_local_df(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    metadata_df.write.parquet(f"{folder}/treesMetadata")
    nodes = (
        (tree_id, _to_mllib_node(node_id, node, packed_rows.bins))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    )
    create_local_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{folder}/data")
    return model_class.load(folder)
