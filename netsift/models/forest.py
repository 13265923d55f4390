"""Decision forests as plain data, so that trained and deployed models share storage, scoring and explanation code.

The table format has one row per tree: ``tree_id`` and ``nodes``, root first. A record goes to ``left_child`` if
its feature at ``feature_pos`` is at most ``threshold``. In a leaf, ``feature_pos`` and both children are -1.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.models.busy_splits import BusySplits
from netsift.operators.batches import Batches, map_batches, to_matrix, to_vectors
from netsift.runtime import new_scratch_path
from netsift.schema import CLASSES
from netsift.sources.task_files import resolve_path

LEAF = -1
BLOCK_BYTES = 32 * 2**20
TREES_SCHEMA = (
    "tree_id bigint, nodes array<struct<"
    "feature_pos: bigint, threshold: double, left_child: int, right_child: int, class_weights: array<double>>>"
)

_NODE_BYTES = 112
_TRAVERSALS_PER_CHUNK = 2**16
_STEPS_BETWEEN_CHECKS = 3

# Minimum and maximum number of rows per group for the bitset traversal in BusySplits.
_LEAST_ROWS_TOGETHER = 2**11
_MOST_ROWS_TOGETHER = 2**16
_CHUNKS_PER_GROUP = 64


class Subforest(NamedTuple):
    """The first ``n_trees`` trees of a forest, pruned by :meth:`TreeBlock.cut`."""

    n_trees: int
    max_depth: int
    min_split: int


@dataclass(frozen=True, eq=False)
class TreeBlock:
    """A group of trees stored as flat node arrays. Each tree's nodes are contiguous, and a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_weights: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.Array) -> "TreeBlock":
        """Build a block from the ``nodes`` column of the table format."""
        nodes = trees.flatten()
        sizes = trees.value_lengths().to_numpy()
        if nodes.field("class_weights").value_lengths().unique().to_pylist() != [
            len(CLASSES)
        ]:
            raise ValueError(
                f"a forest needs {len(CLASSES)} class weights in every node"
            )
        feature, threshold, left, right = (
            nodes.field(name).to_numpy()
            for name in ("feature_pos", "threshold", "left_child", "right_child")
        )
        roots = np.cumsum(sizes) - sizes
        weights = to_matrix(nodes.field("class_weights"))
        children = np.where(
            feature == LEAF,
            np.arange(len(nodes)),
            np.repeat(roots, sizes) + [left, right],
        ).T.copy()
        return cls(
            roots,
            feature,
            threshold,
            children,
            weights,
            weights / weights.sum(axis=1, keepdims=True),
        )

    def to_arrow(self) -> pa.Array:
        offsets = np.append(self.roots, len(self.feature))
        local_children = self.children.T - np.repeat(self.roots, np.diff(offsets))
        left, right = np.where(self.feature == LEAF, LEAF, local_children).astype(
            np.int32
        )
        nodes = pa.StructArray.from_arrays(
            [self.feature, self.threshold, left, right, to_vectors(self.class_weights)],
            ["feature_pos", "threshold", "left_child", "right_child", "class_weights"],
        )
        return pa.ListArray.from_arrays(offsets, nodes)

    def cut(self, max_depth: int, min_split: int) -> "TreeBlock":
        """Prune the trees as if training had stopped at ``max_depth`` and at nodes with fewer than ``min_split`` rows."""
        keep_mask, is_split = np.zeros((2, len(self.feature)), dtype=bool)
        frontier = self.roots
        keep_mask[frontier] = True
        for _ in range(max_depth):
            frontier = frontier[
                (self.feature[frontier] != LEAF)
                & (self.class_weights[frontier].sum(axis=1) >= min_split)
            ]
            is_split[frontier] = True
            frontier = self.children[frontier].ravel()
            keep_mask[frontier] = True
        new_ids = np.cumsum(keep_mask) - 1
        return TreeBlock(
            new_ids[self.roots],
            np.where(is_split, self.feature, LEAF)[keep_mask],
            self.threshold[keep_mask],
            np.where(is_split[:, None], new_ids[self.children], new_ids[:, None])[
                keep_mask
            ],
            self.class_weights[keep_mask],
            self.class_shares[keep_mask],
        )

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each feature row by averaging its leaf class distributions over the trees."""
        return np.concatenate(
            [
                self.class_shares.take(leaves, axis=0).mean(axis=0)
                for leaves in self._walks(matrix)
            ]
        )

    def probabilities_by_cut(
        self, subforests: Iterable[Subforest], matrix: np.ndarray
    ) -> dict[Subforest, np.ndarray]:
        """Compute :meth:`probabilities` for several subforests.

        A row's leaf in the full tree determines its leaf in every pruned tree, so one traversal is enough.
        """
        node_maps = {
            subforest: self._stops(subforest.max_depth, subforest.min_split)
            for subforest in set(subforests)
        }
        results = {subforest: [] for subforest in node_maps}
        for leaves in self._walks(matrix):
            for subforest, node_map in node_maps.items():
                results[subforest].append(
                    self.class_shares.take(
                        node_map.take(leaves[: subforest.n_trees]), axis=0
                    ).mean(axis=0)
                )
        return {
            subforest: np.concatenate(chunks) for subforest, chunks in results.items()
        }

    def _stops(self, max_depth: int, min_split: int) -> np.ndarray:
        """Map each node to itself if :meth:`cut` keeps it, or else to its deepest retained ancestor."""
        node_map = np.arange(len(self.feature))
        frontier = self.roots
        depth = 0
        while len(frontier := frontier[self.feature[frontier] != LEAF]):
            below_min_split = (
                self.class_weights.take(frontier, axis=0).sum(axis=1) < min_split
            )
            pruned_splits = frontier[
                (node_map[frontier] != frontier)
                | below_min_split
                | (depth >= max_depth)
            ]
            node_map[self.children[pruned_splits]] = node_map[pruned_splits, None]
            frontier = self.children.take(frontier, axis=0).ravel()
            depth = depth + 1
        return node_map

    @cached_property
    def _busy_splits(self) -> BusySplits:
        return BusySplits.of(
            self.roots,
            self.feature,
            self.threshold,
            self.children,
            sum(self.class_weights.T),
        )

    def _walks(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices by tree and row for each chunk of rows. Column-major matrices are the fastest."""
        chunk_size = max(1, _TRAVERSALS_PER_CHUNK // len(self.roots))
        group_size = min(_MOST_ROWS_TOGETHER, _CHUNKS_PER_GROUP * chunk_size)
        for group_start in range(0, len(matrix), group_size):
            columns = np.ascontiguousarray(
                matrix[group_start : group_start + group_size].T
            )
            rows = np.arange(columns.shape[1])
            if len(rows) >= _LEAST_ROWS_TOGETHER:
                start_nodes = self._busy_splits.exits(columns)
            else:
                start_nodes = np.broadcast_to(
                    self.roots[:, None], (len(self.roots), len(rows))
                )
            for offset in range(0, len(rows), chunk_size):
                yield self._leaves(
                    columns,
                    rows[offset : offset + chunk_size],
                    start_nodes[:, offset : offset + chunk_size],
                )

    def _leaves(
        self, columns: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Traverse all trees in lockstep from ``start_nodes`` to the leaves, periodically dropping finished traversals."""
        values = columns.ravel()
        children = self.children.ravel()
        leaves = start_nodes.flatten()
        active = np.flatnonzero(self.feature.take(leaves) != LEAF)
        node = leaves.take(active)
        row = np.tile(rows, len(start_nodes)).take(active)
        while len(active):
            for _ in range(_STEPS_BETWEEN_CHECKS):
                goes_right = values.take(
                    self.feature.take(node) * columns.shape[1] + row
                ) > self.threshold.take(node)
                node = children.take(2 * node + goes_right)
            leaves[active] = node
            unfinished = np.flatnonzero(self.feature.take(node) != LEAF)
            active = active.take(unfinished)
            node = node.take(unfinished)
            row = row.take(unfinished)
        return leaves.reshape(start_nodes.shape)


def mean_over_trees(
    blocks: Iterable[TreeBlock], block_mean_fn: Callable[..., np.ndarray], *args
) -> np.ndarray:
    """Compute the forest-wide mean by averaging ``block_mean_fn(block, *args)`` over blocks, weighted by tree count."""
    mean, n_trees = 0.0, 0
    for block in blocks:
        n_trees += len(block.roots)
        mean = mean + (block_mean_fn(block, *args) - mean) * (
            len(block.roots) / n_trees
        )
    return mean


def predict_subforest_probabilities(
    blocks: Iterable[TreeBlock], subforests: Sequence[Subforest], matrix: np.ndarray
) -> np.ndarray:
    """Predict class probabilities for each feature row, concatenated column-wise in subforest order."""
    means, n_trees_seen = np.zeros((len(subforests), len(matrix), len(CLASSES))), 0
    for block in blocks:
        block_subforests = {
            index: subforest._replace(
                n_trees=min(subforest.n_trees - n_trees_seen, len(block.roots))
            )
            for index, subforest in enumerate(subforests)
            if subforest.n_trees > n_trees_seen
        }
        block_means = block.probabilities_by_cut(block_subforests.values(), matrix)
        for index, subforest in block_subforests.items():
            means[index] += (block_means[subforest] - means[index]) * (
                subforest.n_trees / (n_trees_seen + subforest.n_trees)
            )
        n_trees_seen += len(block.roots)
    return np.hstack(means)


@dataclass(frozen=True)
class _StoredBlocks:
    """Lazily reads blocks of about ``max_nodes`` nodes from a shared Parquet table within a task."""

    folder: str
    max_nodes: int

    def __iter__(self) -> Iterator[TreeBlock]:
        file_system, folder = resolve_path(self.folder)
        trees, n_nodes = [], 0
        for path in sorted(pq.ParquetDataset(folder, filesystem=file_system).files):
            for tree in pq.ParquetFile(path, filesystem=file_system).iter_batches(
                1, columns=["nodes"]
            ):
                if trees and n_nodes + len(tree["nodes"][0]) > self.max_nodes:
                    yield TreeBlock.from_arrow(pa.concat_arrays(trees))
                    trees, n_nodes = [], 0
                trees.append(tree["nodes"])
                n_nodes += len(tree["nodes"][0])
        yield TreeBlock.from_arrow(pa.concat_arrays(trees))


@dataclass(frozen=True, eq=False)
class Forest:
    """A forest of any size, backed by the ``trees`` DataFrame, with at most ``n_nodes`` nodes over ``n_features`` features."""

    trees: DataFrame
    n_nodes: int
    n_features: int

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Forest":
        n_nodes, max_feature_pos = trees.select(
            F.sum(F.size("nodes")), F.max(F.array_max("nodes.feature_pos"))
        ).first()
        if not n_nodes:
            raise ValueError("a forest needs at least one tree")
        return cls(trees.select("tree_id", "nodes"), n_nodes, max_feature_pos + 1)

    def first(self, n_trees: int) -> "Forest":
        """Return a forest of the trees whose ``tree_id`` is below ``n_trees``."""
        return replace(self, trees=self.trees.where(F.col("tree_id") < n_trees))

    def cut(self, max_depth: int, min_split: int) -> "Forest":
        """Prune all trees with :meth:`TreeBlock.cut` on the executors."""

        def prune_trees(batches: Batches) -> Batches:
            for batch in batches:
                trees = TreeBlock.from_arrow(batch["nodes"]).cut(max_depth, min_split)
                yield pa.record_batch(
                    {"tree_id": batch["tree_id"], "nodes": trees.to_arrow()}
                )

        return replace(self, trees=map_batches(self.trees, prune_trees, TREES_SCHEMA))

    @property
    def is_small(self) -> bool:
        """Whether all the trees fit into one block."""
        return self.n_nodes * _NODE_BYTES <= BLOCK_BYTES

    @cached_property
    def blocks(self) -> Iterable[TreeBlock]:
        """The trees as blocks for use in tasks. A task holds at most ``BLOCK_BYTES``, or one larger tree, at a time.

        A forest within that budget is serialized in the task closure. A larger one is written to shared storage.
        """
        if self.is_small:
            return [
                TreeBlock.from_arrow(
                    self.trees.toArrow().sort_by("tree_id")["nodes"].combine_chunks()
                )
            ]
        folder = new_scratch_path(self.trees.sparkSession, "forest")
        self.trees.orderBy("tree_id").write.parquet(folder)
        return _StoredBlocks(folder, BLOCK_BYTES // _NODE_BYTES)
