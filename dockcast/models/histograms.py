"""Executor-side operations on binned rows: tree traversal, histograms and split finding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

# Bin indices are stored in one byte.
MAX_BINS = 256

# Blocks are aggregated in batches to amortize the overhead of each NumPy call.
_BLOCKS_PER_BATCH = 8


class Bins(NamedTuple):
    """Upper bin edges per feature, excluding the last bin. Each category has its own bin."""

    edges: list[np.ndarray]
    categorical: frozenset[int]

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin indices for a matrix with one column per feature."""
        binned = (
            edges.searchsorted(column) for edges, column in zip(self.edges, values.T)
        )
        return np.stack([bins.astype(np.uint8) for bins in binned], axis=1)

    def spans(self) -> list[slice]:
        """Return the histogram slice that holds each feature's bins."""
        ends = np.cumsum([len(edges) + 1 for edges in self.edges]).tolist()
        return list(map(slice, [0, *ends], ends))


class Block(NamedTuple):
    """Binned rows. `bins` is (features, rows); `draws` holds sample counts as (trees, rows)."""

    bins: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray
    draws: np.ndarray

    def with_trees(self, trees: Iterable[tuple[Routes, float]]) -> Block:
        """Return the block with the weighted output of `trees` added to its predictions."""
        rows = np.arange(len(self.labels))
        predictions = self.predictions
        for tree, weight in trees:
            predictions = (
                predictions + tree.means.take(tree.leaves(self, rows)) * weight
            )
        return self._replace(predictions=predictions)

    def drawn_for(self, tree_id: int) -> Block:
        """Return the rows sampled for a tree, with only that tree's sample counts."""
        block = self._replace(draws=self.draws[[tree_id]])
        rows = np.flatnonzero(self.draws[tree_id] > 0)
        return Block(*(array.take(rows, axis=-1) for array in block))

    def squared_errors(self, trees: Iterable[tuple[Routes, float]]) -> np.ndarray:
        """Return the row count, then the sum of squared errors after each additional tree."""
        block, sums = self, [len(self.labels)]
        for tree in trees:
            block = block.with_trees([tree])
            sums.append(np.square(block.labels - block.predictions).sum())
        return np.array(sums)


class Split(NamedTuple):
    """A split's feature index, left-child bins, variance reduction and per-child statistics."""

    input: int
    left_bins: np.ndarray
    gain: float
    sides: np.ndarray


@dataclass
class Node:
    """A tree node. `sums` is (count, label sum, sum of squares); the right child is `left + 1`."""

    sums: np.ndarray
    split: Split | None = None
    left: int = -1

    @property
    def mean(self) -> float:
        return self.sums[1] / max(self.sums[0], 1)


class Routes:
    """A tree flattened into lookup arrays, in which each leaf points to itself."""

    def __init__(self, nodes: Sequence[Node]):
        self.means = np.array([node.mean for node in nodes])
        self._inputs = np.zeros(len(nodes), np.intp)
        self._left = np.arange(len(nodes))
        self._goes_right = np.zeros((len(nodes), MAX_BINS), bool)
        depths = np.zeros(len(nodes), int)
        for node_id, node in enumerate(nodes):
            if node.split:
                self._inputs[node_id], self._left[node_id] = node.split.input, node.left
                self._goes_right[node_id] = True
                self._goes_right[node_id, node.split.left_bins] = False
                depths[node.left : node.left + 2] = depths[node_id] + 1
        self._depth = depths.max()

    def leaves(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each of the given row indices."""
        node_ids = np.zeros(len(rows), np.intp)
        offsets = self._inputs * len(block.labels)
        for _ in range(self._depth):
            bins = block.bins.take(offsets.take(node_ids) + rows)
            node_ids = self._left.take(node_ids) + self._goes_right.take(
                node_ids * MAX_BINS + bins
            )
        return node_ids


def variance(sums: np.ndarray) -> np.ndarray:
    """Compute the label variance from (count, sum, sum of squares); 0 if the count is 0."""
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def quantile_edges(
    sample: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    """Compute approximate equal-frequency bin edges. As in MLlib, zeros pad a short sample."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-6:
        idx = values.searchsorted(0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges, cum_counts = [], np.cumsum(counts).tolist()
    target = stride = expected_size / max_bins
    for edge, count_before, count_after in zip(midpoints, cum_counts, cum_counts[1:]):
        if abs(count_before - target) < abs(count_after - target):
            edges.append(edge)
            target += stride
    return np.array(edges)


def node_histograms(
    blocks: Iterable[Block],
    bins: Bins,
    wanted: Mapping[int, tuple[Routes, list[int]]],
    scale: int,
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield a histogram of the scaled residuals for each leaf in `wanted`, by (tree, node) ID."""
    spans = bins.spans()
    width = spans[-1].stop
    counts = {
        tree_id: np.zeros(len(node_ids) * width)
        for tree_id, (_, node_ids) in wanted.items()
    }
    # Pack each residual and its square into a complex number to accumulate both in one operation.
    moments = {
        tree_id: np.zeros(len(cells), complex) for tree_id, cells in counts.items()
    }
    for batch in batched(blocks, _BLOCKS_PER_BATCH):
        block = Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*batch)))
        residuals = scale * (block.labels - block.predictions)
        for tree_id, (tree, node_ids) in wanted.items():
            node_offsets = np.full(len(tree.means), -1)
            node_offsets[node_ids] = np.arange(len(node_ids)) * width
            rows = np.flatnonzero(block.draws[tree_id] > 0)
            offsets = node_offsets.take(tree.leaves(block, rows))
            rows = rows[offsets >= 0]
            offsets = offsets[offsets >= 0]
            weights = block.draws[tree_id].take(rows).astype(float)
            residual = residuals.take(rows)
            terms = weights * residual + 1j * (weights * residual * residual)
            for column, span in zip(block.bins, spans):
                cells = offsets + (
                    column.take(rows) if len(rows) < len(column) else column
                )
                np.add.at(counts[tree_id][span.start :], cells, weights)
                np.add.at(moments[tree_id][span.start :], cells, terms)
    for tree_id, (_, node_ids) in wanted.items():
        sums = np.array([counts[tree_id], moments[tree_id].real, moments[tree_id].imag])
        yield from (
            ((tree_id, node_id), hist)
            for node_id, hist in zip(node_ids, np.hsplit(sums, len(node_ids)))
        )


def split_node(
    histogram: np.ndarray, bins: Bins, features: Iterable[int], min_rows: int
) -> Node:
    """Return a node with the best split that reduces variance, if any. Ties go to the first."""
    spans = bins.spans()
    node = Node(histogram[:, spans[0]].sum(axis=1))
    for feature in features:
        sums = histogram[:, spans[feature]]
        order = np.arange(sums.shape[1], dtype=np.uint8)
        if feature in bins.categorical:
            means = np.where(sums[0] > 0, sums[1] / np.maximum(sums[0], 1), np.inf)
            order = order[means.argsort(kind="stable")]
        left = sums[:, order].cumsum(axis=1)
        right = left[:, -1:] - left
        gains = variance(node.sums)
        for side in (left, right):
            gains = gains - side[0] / max(node.sums[0], 1) * variance(side)
        gains[np.minimum(left[0], right[0]) < min_rows] = 0
        best = gains.argmax()
        if gains[best] > (node.split.gain if node.split else 0):
            child_sums = np.array([left[:, best], right[:, best]])
            node.split = Split(feature, order[: best + 1], gains[best], child_sums)
    return node
