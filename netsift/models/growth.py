"""Distributed training of Gini decision trees: large nodes use partition-level histograms, small nodes are task-local.

Nodes too large for one task are split level by level. In each pass, every partition aggregates its rows by node,
feature, bin and class, and the histograms are shuffled by node; only the best splits are collected to the driver. The
rows of the remaining nodes are then shuffled once, in compressed chunks, and tasks grow the full subtrees locally. Every
split is computed from all rows of its node, and the number of rows per task is bounded.

If the whole encoded dataset fits within that bound, the histogram passes are skipped: trees are distributed across
tasks, and trees in the same task share a single copy of the encoded data.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from netsift.models import subtrees
from netsift.models.bins import Binning, midpoints
from netsift.models.draws import (
    bootstrap_weights,
    derive_keys,
    sample_candidate_features,
)
from netsift.models.forest import LEAF
from netsift.models.splits import (
    N_CLASSES,
    SPLIT,
    LongNodeRows,
    NodeRows,
    find_best_splits,
    purity,
)
from netsift.models.subtrees import NODES, ROOT, SubtreeGrower
from netsift.models.value_blocks import ValueBlock, read_blocks, value_blocks
from netsift.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    register_pickle_by_value,
    to_vectors,
)
from netsift.runtime import materialize_to_parquet

# Maps (tree ID, node path) to (split feature, highest code routed to the left child).
Routes = Mapping[tuple[int, str], tuple[int, int]]

_BATCH_BYTES = 24 * 2**20
_PARTS_PER_TASK = 8
_ROWS_OF_LONG_NODE = 1024
_LEAST_MASKED_SHARE = 1 / 16

# Encoded rows are much smaller than raw rows, so a forest with at least this many trees may exceed the per-task row
# limit by the same factor, with its trees sharing the encoded data.
_SHARING_TREES = 10

_PIECES = "part int, nodes binary, sizes binary, n_bytes bigint, labels binary, columns binary"


class _RowBlock(NamedTuple):
    """A block of rows within a task; ``exact`` is None if only the bin codes were read."""

    row_keys: np.ndarray
    y: np.ndarray
    codes: np.ndarray
    exact: ValueBlock | None


class Nodes(NamedTuple):
    """A batch of unsplit nodes, each with an RNG ``key`` and class ``weights``."""

    tree_id: np.ndarray
    path: np.ndarray
    key: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Nodes"]) -> "Nodes":
        return cls(*map(np.concatenate, zip(*batches)))

    @property
    def names(self) -> list[tuple[int, str]]:
        return list(zip(self.tree_id.tolist(), self.path))

    def take(self, selector: np.ndarray) -> "Nodes":
        return Nodes(*(field[selector] for field in self))

    def children(self, splits: np.ndarray) -> "Nodes":
        """Return all left children followed by all right children."""
        left = Nodes(
            self.tree_id,
            self.path + "L",
            derive_keys(self.key, 1),
            splits["totals"] - splits["right"],
        )
        return Nodes.joined(
            [
                left,
                Nodes(
                    self.tree_id,
                    self.path + "R",
                    derive_keys(self.key, 2),
                    splits["right"],
                ),
            ]
        )

    def table(
        self, features: np.ndarray | int = LEAF, thresholds: np.ndarray | float = 0.0
    ) -> pa.Table:
        """Convert to an Arrow table with the ``NODES`` schema. Nodes are marked as leaves by default."""
        columns = {
            "tree_id": self.tree_id,
            "path": pa.array(self.path, pa.string()),
            "feature_pos": np.full(len(self.key), features),
            "threshold": np.full(len(self.key), thresholds),
            "class_weights": to_vectors(self.weights),
        }
        return pa.table(columns)


def fits_into_tasks(n_rows: int, n_trees: int) -> bool:
    """Return whether the training set is small enough for :meth:`TreeGrower.grow_in_tasks`."""
    return n_rows <= subtrees.ROWS_PER_TASK * (
        _SHARING_TREES if n_trees >= _SHARING_TREES else 1
    )


@dataclass(frozen=True, eq=False)
class TreeGrower:
    """Grows decision trees, evaluating ``n_tried`` random candidate features per split.

    ``rate`` is the expected number of times each row is sampled per tree; None disables bootstrapping.

    A node becomes a leaf if no binned split on its candidate features has positive gain and at least ``min_leaf``
    samples on each side. With ``to_the_end``, the search instead falls back to all features, accepts zero-gain splits,
    and uses exact values for any node that fits in one task.
    """

    binning: Binning
    n_tried: int
    max_depth: float
    seed: int
    rate: float | None = None
    min_leaf: float = 0.0
    to_the_end: bool = False

    def binned(self, unbinned_df: DataFrame) -> DataFrame:
        """Materialize rows or their :func:`value_blocks` as blocks of bin codes, which are cheap to scan on each pass."""

        def serialize_blocks(blocks: Iterator[_RowBlock]) -> Batches:
            for block in blocks:
                yield pa.record_batch(
                    {
                        name: [getattr(block, name).tobytes()]
                        for name in ("row_keys", "y", "codes")
                    }
                )

        return materialize_to_parquet(
            self._map_blocks(
                unbinned_df, serialize_blocks, "row_keys binary, y binary, codes binary"
            )
        )

    def grow(
        self,
        binned_df: DataFrame,
        unbinned_df: DataFrame,
        n_rows: int,
        tree_ids: Sequence[int],
    ) -> DataFrame:
        """Grow trees and return them in the ``NODES`` schema. ``binned_df`` may be :meth:`binned` or unbinned rows."""
        spark = binned_df.sparkSession
        nodes = self._roots(tree_ids, n_rows)
        routes, node_tables, small_nodes, unsplittable_names = {}, [], [], []
        while True:
            is_large = nodes.weights.sum(axis=1) > subtrees.ROWS_PER_TASK
            small_nodes.append(nodes.take(~is_large))
            if not is_large.any():
                break
            nodes = nodes.take(is_large)
            splits = self._choose(
                nodes, partial(self._search_partitions, binned_df, routes, nodes)
            )
            nodes = nodes._replace(weights=splits["totals"])
            is_split = splits["feature"] != LEAF
            unsplit_nodes = nodes.take(~is_split)
            nodes = nodes.take(is_split)
            splits = splits[is_split]
            needs_exact_split = self._is_open(unsplit_nodes) & self.to_the_end
            unsplittable_names += unsplit_nodes.take(needs_exact_split).names
            routes |= zip(nodes.names, splits[["feature", "low"]].tolist())
            children = nodes.children(splits)
            is_open = self._is_open(children)
            node_tables += (
                unsplit_nodes.take(~needs_exact_split).table(),
                children.take(~is_open).table(),
            )
            node_tables.append(
                nodes.table(
                    splits["feature"],
                    self.binning.edges(splits["feature"], splits["low"]),
                )
            )
            nodes = children.take(is_open)
        trees_df = self._finish(
            unbinned_df if self.to_the_end else binned_df,
            routes,
            Nodes.joined(small_nodes),
        )
        if driver_tables := [table for table in node_tables if len(table)]:
            trees_df = trees_df.unionByName(
                spark.createDataFrame(
                    pa.concat_tables(driver_tables).combine_chunks(), trees_df.schema
                )
            )
        if unsplittable_names:
            trees_df = trees_df.unionByName(
                self.finish_unbinned(unbinned_df, routes, unsplittable_names)
            )
        return trees_df

    def grow_in_tasks(
        self,
        blocks_df: DataFrame,
        n_rows: int,
        tree_ids: Sequence[int],
        convert: Callable[[pa.Table], pa.Table] = lambda nodes: nodes,
        schema: str = NODES,
    ) -> DataFrame:
        """Grow trees from the :func:`value_blocks` of a training set that satisfies :func:`fits_into_tasks`.

        The output uses the ``NODES`` schema by default. Each task holds complete trees, so it can ``convert`` them to
        another ``schema`` without a shuffle.
        """
        register_pickle_by_value()
        trees_per_batch = max(
            1, _SHARING_TREES * subtrees.ROWS_PER_TASK // (2 * n_rows)
        )
        n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            n_cores, len(tree_ids), -(-len(tree_ids) * n_rows // subtrees.ROWS_PER_TASK)
        )

        def grow_partition(replica: pa.Table) -> pa.Table:
            task_tree_ids, (block, distinct_values) = tree_ids[
                replica["part"][0].as_py() :: n_tasks
            ], self._joined(replica.to_batches())
            node_tables = []
            for start in range(0, len(task_tree_ids), trees_per_batch):
                roots = self._roots(
                    task_tree_ids[start : start + trees_per_batch], n_rows
                )
                if samples_by_root := dict(self._rows_of(block, {}, roots.names)):
                    sample_arrays = zip(
                        *[
                            (sample.weight, sample.rows, sample.sizes)
                            for sample in samples_by_root.values()
                        ]
                    )
                    node_rows = NodeRows(
                        self.binning.layout,
                        block.codes,
                        block.y,
                        *map(np.concatenate, sample_arrays),
                    )
                    node_tables.append(
                        self._grow_nodes(
                            roots.take(list(samples_by_root)),
                            node_rows,
                            distinct_values,
                        )
                    )
            return convert(pa.concat_tables(node_tables or [roots.table()[:0]]))

        replicated_df = blocks_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
        )
        return (
            replicated_df.repartitionById(n_tasks, "part")
            .groupBy("part")
            .applyInArrow(grow_partition, schema)
        )

    def _joined(
        self, batches: Sequence[pa.RecordBatch]
    ) -> tuple[_RowBlock, Sequence[np.ndarray] | None]:
        """Concatenate value blocks into one encoded block.

        With ``to_the_end``, also return each numeric column's code-to-value lookup.
        """
        binning = (
            self.binning.exact(read_blocks(batches))
            if self.to_the_end
            else self.binning
        )
        table = pa.Table.from_batches(batches)
        row_keys = _unpack_binary_array(table["row_keys"], np.uint64)
        y = _unpack_binary_array(table["y"], np.uint8)
        codes = np.empty((binning.n_columns, len(y)), binning.dtype)
        start = 0
        for block in read_blocks(batches):
            codes[:, start : (start := start + len(block.y))] = binning.encode(block)
        # Sort for memory locality: rows with the same class and category tend to fall into the same nodes.
        order = np.lexsort([*codes[binning.layout.n_numbers :], y])
        for column in codes:
            column[:] = column.take(order)
        return _RowBlock(row_keys.take(order), y.take(order), codes, None), (
            binning.thresholds if self.to_the_end else None
        )

    def finish_unbinned(
        self,
        unbinned_df: DataFrame,
        routes: Routes,
        node_names: Sequence[tuple[int, str]],
    ) -> DataFrame:
        """Grow the subtrees rooted at the given nodes, of any size, from exact values using :class:`SubtreeGrower`."""

        def assign_to_nodes(blocks: Iterator[_RowBlock]) -> Batches:
            for block in blocks:
                x = block.exact.columns().T
                for node_idx, node in self._rows_of(block, routes, node_names):
                    tree_id, path = (
                        pa.repeat(value, len(node.rows))
                        for value in node_names[node_idx]
                    )
                    y = node.y[node.rows].astype(np.int32)
                    weight = node.weight.astype(np.int64)
                    yield pa.record_batch(
                        [tree_id, path, y, to_vectors(x[node.rows]), weight],
                        [*group_cols, "weight"],
                    )

        group_cols = ["tree_id", "path", "y", "x"]
        schema = "tree_id bigint, path string, y int, x array<double>, weight bigint"
        assigned_df = self._map_blocks(unbinned_df, assign_to_nodes, schema)
        samples_df = materialize_to_parquet(
            assigned_df.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))
        )
        return SubtreeGrower(
            self.binning.layout, self.n_tried, self.max_depth, self.seed
        ).finish(samples_df)

    def _tree_keys(self, tree_ids: np.ndarray) -> np.ndarray:
        return derive_keys(
            derive_keys(np.array([self.seed % 2**64], np.uint64), 1), tree_ids
        )

    def _roots(self, tree_ids: Sequence[int], n_rows: int) -> Nodes:
        """Create root nodes, using the expected weights as placeholders until their rows are counted."""
        ids = np.array(tree_ids)
        expected_weights = np.full(
            (len(tree_ids), N_CLASSES), n_rows * (self.rate or 1) / N_CLASSES
        )
        return Nodes(
            ids, np.full(len(ids), ROOT, object), self._tree_keys(ids), expected_weights
        )

    def _tried(self, keys: np.ndarray, n_tried: int) -> np.ndarray:
        return sample_candidate_features(keys, n_tried, self.binning.layout.width)

    def _is_open(self, nodes: Nodes) -> np.ndarray:
        depths = np.fromiter(map(len, nodes.path), np.int64) - 1
        return (np.count_nonzero(nodes.weights, axis=1) > 1) & (depths < self.max_depth)

    def _choose(
        self, nodes: Nodes, search_splits: Callable[[np.ndarray, int], np.ndarray]
    ) -> np.ndarray:
        """Select a ``SPLIT`` per node. ``search_splits(mask, n_tried)`` returns the best splits of the masked nodes."""
        splits = search_splits(np.ones(len(nodes.key), bool), self.n_tried)
        is_open = self._is_open(nodes._replace(weights=splits["totals"]))
        if (
            self.to_the_end
            and (needs_full_search := is_open & (splits["feature"] == LEAF)).any()
        ):
            splits[needs_full_search] = search_splits(
                needs_full_search, self.binning.layout.width
            )
        splits["feature"][~is_open] = LEAF
        return splits

    def _best(
        self,
        cells: np.ndarray,
        counts: np.ndarray,
        candidate_features: np.ndarray,
        n_codes: int,
    ) -> np.ndarray:
        return find_best_splits(
            cells,
            counts,
            candidate_features,
            n_codes,
            self.min_leaf,
            -np.inf if self.to_the_end else 0.0,
        )

    def _map_blocks(
        self,
        rows: DataFrame,
        func: Callable[[Iterator[_RowBlock]], Batches],
        schema: str,
    ) -> DataFrame:
        def encode_blocks(batches: Batches) -> Iterator[_RowBlock]:
            for block in read_blocks(batches):
                yield _RowBlock(
                    block.row_keys, block.y, self.binning.encode(block), block
                )

        def deserialize_blocks(batches: Batches) -> Iterator[_RowBlock]:
            single_row_batches = (
                batch.slice(offset, 1)
                for batch in batches
                for offset in range(len(batch))
            )
            for batch in coalesce_batches(single_row_batches, _BATCH_BYTES):
                flat_codes = (
                    np.frombuffer(blob.as_buffer(), self.binning.dtype)
                    for blob in batch["codes"]
                )
                codes = np.hstack(
                    [array.reshape(self.binning.n_columns, -1) for array in flat_codes]
                )
                yield _RowBlock(
                    _unpack_binary_array(batch["row_keys"], np.uint64),
                    _unpack_binary_array(batch["y"], np.uint8),
                    codes,
                    None,
                )

        if "codes" not in rows.columns:
            return map_batches(
                value_blocks(rows), lambda batches: func(encode_blocks(batches)), schema
            )
        return map_batches(
            rows, lambda batches: func(deserialize_blocks(batches)), schema
        )

    def _rows_of(
        self, block: _RowBlock, routes: Routes, node_names: Sequence[tuple[int, str]]
    ) -> Iterator[tuple[int, NodeRows]]:
        """Yield ``(index in node_names, sampled rows)`` for each given node that the block's sampled rows reach."""
        layout, (row_keys, y, codes, _) = self.binning.layout, block
        sorted_indices = sorted(range(len(node_names)), key=node_names.__getitem__)
        for tree_id, node_indices in groupby(
            sorted_indices, lambda node_idx: node_names[node_idx][0]
        ):
            index_by_path = {
                node_names[node_idx][1]: node_idx for node_idx in node_indices
            }
            [tree_key] = self._tree_keys(np.array([tree_id]))
            for path, rows in self._routed(codes, routes, tree_id, index_by_path):
                weight = np.ones(len(rows), np.uint8)
                if self.rate:
                    weight = bootstrap_weights(row_keys.take(rows), tree_key, self.rate)
                    in_bag = np.flatnonzero(weight != 0)
                    weight = weight.take(in_bag)
                    rows = rows.take(in_bag)
                if len(rows):
                    yield index_by_path[path], NodeRows(
                        layout, codes, y, weight, rows, np.array([len(rows)])
                    )

    def _routed(
        self, codes: np.ndarray, routes: Routes, tree_id: int, paths: Collection[str]
    ) -> Iterator[tuple]:
        """Route rows through a tree and yield the row indices that reach each of ``paths``.

        During traversal, rows are tracked as a boolean mask while a node holds a large fraction of the block.
        """
        layout = self.binning.layout
        path_prefixes = {
            path[: depth + 1] for path in paths for depth in range(len(path))
        }
        stack = [(ROOT, np.ones(codes.shape[1], bool))]
        while stack:
            path, rows = stack.pop()
            if rows.dtype == bool and (
                path in paths
                or np.count_nonzero(rows) < _LEAST_MASKED_SHARE * len(rows)
            ):
                rows = np.flatnonzero(rows)
            if len(rows) and path in paths:
                yield path, rows
            elif len(rows):
                feature, max_left_code = routes[tree_id, path]
                column = layout.column_of[feature]
                is_mask = rows.dtype == bool
                values = codes[column] if is_mask else codes[column].take(rows)
                right_mask = (
                    values > max_left_code
                    if column < layout.n_numbers
                    else values == feature + 1
                )
                for child_path, child_mask in (path + "R", right_mask), (
                    path + "L",
                    ~right_mask,
                ):
                    if child_path in path_prefixes:
                        stack.append(
                            (
                                child_path,
                                (
                                    rows & child_mask
                                    if is_mask
                                    else rows.compress(child_mask)
                                ),
                            )
                        )

    def _search_partitions(
        self,
        binned_df: DataFrame,
        routes: Routes,
        nodes: Nodes,
        mask: np.ndarray,
        n_tried: int,
    ):
        """Find the best splits for large nodes in one distributed pass over the rows."""
        node_names = nodes.take(mask).names
        keys = nodes.key[mask]
        n_codes = self.binning.n_codes
        codes_per_numeric_col = self.binning.codes_per_number

        def build_histograms(blocks: Iterator[_RowBlock]) -> Batches:
            candidate_features = self._tried(keys, n_tried)
            for block in blocks:
                histograms = []
                for node_idx, node in self._rows_of(block, routes, node_names):
                    cells, counts = LongNodeRows.of(node, codes_per_numeric_col).count(
                        candidate_features[:, [node_idx]], n_codes
                    )
                    histograms.append(
                        {
                            "node": node_idx,
                            "cells": cells.tobytes(),
                            "counts": counts.T.tobytes(),
                        }
                    )
                if histograms:
                    yield pa.RecordBatch.from_pylist(histograms)

        def select_best_split(histograms: pa.Table) -> pa.Table:
            node_idx = histograms["node"][0].as_py()
            cells, cell_indices = np.unique(
                _unpack_binary_array(histograms["cells"], np.int64), return_inverse=True
            )
            counts = [
                np.bincount(cell_indices, class_counts)
                for class_counts in _unpack_binary_array(histograms["counts"], float)
                .reshape(-1, N_CLASSES)
                .T
            ]
            split = self._best(
                cells, np.array(counts), self._tried(keys[[node_idx]], n_tried), n_codes
            )
            return pa.table({"node": [node_idx], "split": [split.tobytes()]})

        histograms_df = self._map_blocks(
            binned_df, build_histograms, "node bigint, cells binary, counts binary"
        )
        best_splits = (
            histograms_df.groupBy("node")
            .applyInArrow(select_best_split, "node bigint, split binary")
            .collect()
        )
        return np.frombuffer(
            b"".join(row.split for row in sorted(best_splits)), SPLIT
        ).copy()

    def _finish(self, rows: DataFrame, routes: Routes, nodes: Nodes) -> DataFrame:
        """Group task-sized nodes into parts of similar weight, shuffle their rows by part, and grow their subtrees."""
        n_cores, node_names = (
            rows.sparkSession.sparkContext.defaultParallelism,
            nodes.names,
        )
        nodes = nodes.take(
            np.array(
                sorted(range(len(node_names)), key=node_names.__getitem__), np.int64
            )
        )
        node_names, sizes = nodes.names, nodes.weights.sum(axis=1)
        part_ids = (
            (sizes.cumsum() - sizes)
            // min(subtrees.ROWS_PER_TASK, 1 + sizes.sum() / n_cores)
        ).astype(int)
        n_tasks = int(
            min(
                part_ids.max(initial=0) + 1,
                max(n_cores, part_ids.max(initial=0) // _PARTS_PER_TASK),
            )
        )

        def serialize_chunks(blocks: Iterator[_RowBlock]) -> Batches:
            for block in blocks:
                source = block.exact.columns() if self.to_the_end else block.codes
                for part_id, group in groupby(
                    self._rows_of(block, routes, node_names),
                    lambda item: part_ids[item[0]],
                ):
                    node_indices, node_rows = zip(*group)
                    row_indices = np.concatenate([node.rows for node in node_rows])
                    weight = np.concatenate([node.weight for node in node_rows])
                    columns = source.take(row_indices, axis=1)
                    chunk = {
                        "part": np.array([part_id], np.int32),
                        "nodes": [np.array(node_indices).tobytes()],
                        "sizes": [
                            np.concatenate([node.sizes for node in node_rows]).tobytes()
                        ],
                        "n_bytes": [columns.nbytes],
                        "labels": [
                            (weight * N_CLASSES + block.y.take(row_indices)).tobytes()
                        ],
                        "columns": [pa.compress(columns.ravel(), "zstd", asbytes=True)],
                    }
                    yield pa.record_batch(chunk)

        grouped_chunks = (
            self._map_blocks(rows, serialize_chunks, _PIECES)
            .repartitionById(n_tasks, "part")
            .groupBy("part")
        )
        return grouped_chunks.applyInArrow(
            lambda chunks: self._grow_part(nodes, chunks), NODES
        )

    def _grow_part(self, nodes: Nodes, chunks: pa.Table) -> pa.Table:
        dtype = float if self.to_the_end else self.binning.dtype
        binning = self.binning
        compressed = zip(chunks["columns"].to_pylist(), chunks["n_bytes"].to_pylist())
        codes = np.hstack(
            [
                np.frombuffer(pa.decompress(*chunk, "zstd"), dtype).reshape(
                    binning.n_columns, -1
                )
                for chunk in compressed
            ]
        )
        codes, distinct_values = (
            binning.ranks(codes) if self.to_the_end else (codes, None)
        )
        weight, y = np.divmod(
            _unpack_binary_array(chunks["labels"], np.uint8), N_CLASSES
        )
        node_indices = np.repeat(
            _unpack_binary_array(chunks["nodes"], np.int64),
            _unpack_binary_array(chunks["sizes"], np.int64),
        )
        sizes = np.bincount(node_indices)
        rows = node_indices.argsort(kind="stable")
        node_rows = NodeRows(
            binning.layout, codes, y, weight.take(rows), rows, sizes[sizes > 0]
        )
        return self._grow_nodes(
            nodes.take(np.flatnonzero(sizes)), node_rows, distinct_values
        )

    def _grow_nodes(
        self,
        nodes: Nodes,
        initial_rows: NodeRows,
        distinct_values: Sequence[np.ndarray] | None,
    ) -> pa.Table:
        """Grow full subtrees level by level: nodes with many rows first, then all remaining nodes in one batch."""
        binning = self.binning
        codes_per_numeric_col = (
            [len(values) for values in distinct_values]
            if self.to_the_end
            else binning.codes_per_number
        )
        node_rows, n_codes = LongNodeRows.of(initial_rows, codes_per_numeric_col), max(
            [2, *codes_per_numeric_col]
        )

        def search_splits(mask: np.ndarray, n_tried: int) -> np.ndarray:
            candidate_features = self._tried(nodes.key[mask], n_tried)
            return self._best(
                *node_rows.only(mask).count(candidate_features, n_codes),
                candidate_features,
                n_codes,
            )

        node_tables = []
        deferred_nodes = []
        deferred_rows = []
        while True:
            if isinstance(node_rows, LongNodeRows):
                is_small = node_rows.sizes < _ROWS_OF_LONG_NODE
                deferred_nodes.append(nodes.take(is_small))
                deferred_rows.append(node_rows.only(is_small).listed())
                nodes, node_rows = nodes.take(~is_small), node_rows.only(~is_small)
                if is_small.all():
                    weight, rows, sizes = map(np.concatenate, zip(*deferred_rows))
                    nodes, node_rows = Nodes.joined(deferred_nodes), replace(
                        initial_rows, weight=weight, rows=rows, sizes=sizes
                    )
            if not len(nodes.key):
                break
            splits = self._choose(nodes, search_splits)
            nodes, is_split = (
                nodes._replace(weights=splits["totals"]),
                splits["feature"] != LEAF,
            )
            node_tables.append(nodes.take(~is_split).table())
            nodes, splits, node_rows = (
                nodes.take(is_split),
                splits[is_split],
                node_rows.only(is_split),
            )
            if not is_split.any():
                continue
            features = splits["feature"]
            if self.to_the_end:
                low, high = (
                    binning.look_up(
                        distinct_values, features, splits[bound], splits[bound]
                    )
                    for bound in ("low", "high")
                )
                node_tables.append(nodes.table(features, midpoints(low, high)))
            else:
                node_tables.append(
                    nodes.table(features, binning.edges(features, splits["low"]))
                )
            children = nodes.children(splits)
            is_open = self._is_open(children)
            node_tables.append(children.take(~is_open).table())
            nodes, node_rows = children.take(is_open), node_rows.children(splits).only(
                is_open
            )
        return pa.concat_tables(node_tables).combine_chunks()


class ExactGrower(TreeGrower):
    """Grows the task-sized nodes of a single tree, with the same splits and tie-breaking as :class:`SubtreeGrower`."""

    @classmethod
    def after(cls, grower: TreeGrower) -> "ExactGrower":
        return cls(
            grower.binning,
            grower.binning.layout.width,
            grower.max_depth,
            grower.seed,
            to_the_end=True,
        )

    def finish(
        self, unbinned_df: DataFrame, routes: Routes, open_nodes: Sequence[Row]
    ) -> DataFrame:
        """Re-split the given ``NODES`` rows on exact values and return them with all their descendants."""
        tree_ids, paths, _, _, weights = zip(*open_nodes)
        nodes = Nodes(
            np.array(tree_ids),
            np.array(paths, object),
            np.zeros(len(paths), np.uint64),
            np.array(weights),
        )
        return self._finish(unbinned_df, routes, nodes)

    def _tried(self, keys: np.ndarray, n_tried: int) -> np.ndarray:
        layout = self.binning.layout
        numeric_first_order = np.argsort(
            layout.column_of >= layout.n_numbers, kind="stable"
        )
        return np.broadcast_to(numeric_first_order[:, None], (layout.width, len(keys)))

    def _best(
        self,
        cells: np.ndarray,
        counts: np.ndarray,
        candidate_features: np.ndarray,
        n_codes: int,
    ) -> np.ndarray:
        return find_best_splits(
            cells, counts, candidate_features, n_codes, self.min_leaf, -np.inf, purity
        )


def _unpack_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
