"""Fully grow subtrees on exact feature values for impure nodes whose classes binning cannot separate.

Rows are shuffled by tree and node, and each node that fits in a single task is grown to completion there. For a larger
node, only the top splits are fitted, using a class-balanced sample. All of its rows are then routed through those
splits, and the process repeats on the resulting nodes. This counts every row while bounding the rows held per task.

A node is keyed by ``tree_id`` and ``path``: ``T`` for the root, followed by ``L`` or ``R`` for each branch taken.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.models.compact import FeatureLayout
from netsift.models.forest import LEAF
from netsift.operators.batches import register_pickle_by_value, to_matrix
from netsift.operators.sampling import uniform_draw
from netsift.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    materialize_to_parquet,
    union_all,
)
from netsift.schema import CLASSES

ROOT = "T"
ROWS_PER_TASK = 200_000
MAX_BROADCAST_NODES = 200_000
NODES = "tree_id bigint, path string, feature_pos bigint, threshold double, class_weights array<double>"

_NODE = ["tree_id", "path"]
_CODES = range(len(CLASSES))
# When fitting on a sample, only split nodes that contain at least this fraction of the sampled rows.
_LEAST_SAMPLED_SHARE = 1 / 64


def route_rows(
    layout: FeatureLayout,
    splits: Mapping[str, tuple[int, float]],
    start: str,
    x: np.ndarray,
) -> np.ndarray:
    """Route each compact row through ``splits`` from ``start`` and return the path of the node where it ends up."""
    paths = np.empty(len(x), dtype=object)
    stack = [(start, np.arange(len(x)))]
    while stack:
        path, rows = stack.pop()
        if len(rows) and path in splits:
            feature, threshold = splits[path]
            right_mask = layout.values(x, feature)[rows] > threshold
            stack += (path + "L", rows[~right_mask]), (path + "R", rows[right_mask])
        else:
            paths[rows] = path
    return paths


@dataclass(frozen=True)
class SubtreeGrower:
    """Grow subtrees by splitting on Gini impurity at exact thresholds.

    Each split considers ``n_tried`` random features, or more if needed to find a non-constant one.
    """

    layout: FeatureLayout
    n_tried: int
    max_depth: float
    seed: int

    def finish(self, df: DataFrame) -> DataFrame:
        """Grow the given nodes to completion and return them and their descendants with the ``NODES`` schema.

        ``df`` has columns ``tree_id``, ``path``, ``weight``, ``y`` and ``x``. Each (``y``, ``x``) pair must be unique
        within a node.
        """
        register_pickle_by_value()
        is_splittable = (F.size(F.array_remove("n_rows", 0)) > 1) & (
            F.length("path") <= self.max_depth
        )
        is_large = is_splittable & (_total_row_count() > ROWS_PER_TASK)
        df = df.withColumn("first_depth", F.length("path"))
        result_dfs = []
        top_split_dfs = []
        frontier_dfs = []
        while True:
            nodes = materialize_to_parquet(
                df.groupBy(*_NODE, "first_depth").agg(*_class_totals())
            )
            splittable_nodes = broadcast_if_small(
                nodes.where(is_splittable).select(*_NODE, "n_rows"), MAX_BROADCAST_NODES
            )
            splittable_rows = df.join(splittable_nodes, _NODE)
            subtrees = materialize_to_parquet(self._grow_each(splittable_rows))
            leaves = nodes.where(~is_splittable).withColumns(
                {"feature_pos": F.lit(LEAF), "threshold": F.lit(0.0)}
            )
            result_dfs += [leaves, subtrees.where(F.isnull("top_of"))]
            frontier_dfs.append(nodes.where(~is_large))
            top_splits = subtrees.where(
                F.isnotnull("top_of") & (F.col("feature_pos") != LEAF)
            )
            if top_splits.isEmpty():
                break
            top_split_dfs.append(top_splits.drop("class_weights"))
            df = materialize_to_parquet(
                self._send_down(splittable_rows.where(is_large), top_splits, nodes)
            )
        if top_split_dfs:
            result_dfs.append(
                union_all(top_split_dfs).join(
                    _aggregate_ancestor_weights(union_all(frontier_dfs)), _NODE
                )
            )
        return union_all(result_dfs).select(
            *_NODE, "feature_pos", "threshold", "class_weights"
        )

    def _grow_each(self, df: DataFrame) -> DataFrame:
        is_sample = _total_row_count() > ROWS_PER_TASK
        class_fraction = F.least(
            F.lit(1.0), ROWS_PER_TASK / len(CLASSES) / F.get("n_rows", "y")
        )
        fraction = F.when(is_sample, class_fraction).otherwise(1.0)
        sampled = df.where(
            ~is_sample | (uniform_draw(F.struct(*_NODE, "x"), self.seed) < fraction)
        )
        weighted = sampled.select(
            *_NODE,
            "y",
            "x",
            (F.col("weight") / fraction).alias("weight"),
            is_sample.alias("is_sample"),
        )
        by_node = weighted.repartition(
            get_shuffle_partitions(df.sparkSession), *_NODE
        ).groupBy(*_NODE)
        return by_node.applyInArrow(
            lambda rows: self._grow(rows), f"{NODES}, top_of string"
        )

    def _grow(self, rows: pa.Table) -> pa.Table:
        tree_id, start, is_sample = (
            rows[name][0].as_py() for name in (*_NODE, "is_sample")
        )
        min_rows = is_sample * _LEAST_SAMPLED_SHARE * len(rows)
        x, y, weight = (
            to_matrix(rows["x"].combine_chunks()),
            rows["y"].to_numpy(),
            rows["weight"].to_numpy(),
        )
        nodes, stack = [], [(start, x, y, weight)]
        while stack:
            path, x, y, weight = stack.pop()
            class_weights = np.bincount(y, weight, len(CLASSES))
            can_split = (
                np.count_nonzero(class_weights) > 1
                and len(path) <= self.max_depth
                and len(x) >= min_rows
            )
            features = self._features_to_try(tree_id, path, x) if can_split else ()
            candidates = [
                (*_find_best_threshold(self.layout.values(x, pos), y, weight), pos)
                for pos in features
            ]
            _, threshold, feature = max(
                candidates, key=lambda candidate: candidate[0], default=(0, 0.0, LEAF)
            )
            nodes.append((tree_id, path, feature, threshold, class_weights))
            if candidates:
                right_mask = self.layout.values(x, feature) > threshold
                stack += [
                    (path + branch, x[mask], y[mask], weight[mask])
                    for branch, mask in (("L", ~right_mask), ("R", right_mask))
                ]
        top_of = pa.repeat(
            pa.scalar(start if is_sample else None, pa.string()), len(nodes)
        )
        return pa.table(
            [*zip(*nodes), top_of],
            [*_NODE, "feature_pos", "threshold", "class_weights", "top_of"],
        )

    def _features_to_try(self, tree_id: int, path: str, x: np.ndarray) -> np.ndarray:
        """Sample ``n_tried`` features and return the non-constant ones (at least one, if any exist).

        A hypergeometric draw avoids enumerating the constant features.
        """
        varying = self.layout.varying(x)
        if self.n_tried >= self.layout.width:
            return varying
        rng = np.random.default_rng([self.seed, tree_id, zlib.crc32(path.encode())])
        n_sampled = rng.hypergeometric(
            len(varying), self.layout.width - len(varying), self.n_tried
        )
        return rng.permutation(varying)[: max(1, n_sampled)]

    def _send_down(
        self, df: DataFrame, top_splits: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Route the rows of large nodes through their top splits, replicating the splits to each salted group."""

        def route_group(rows: pa.Table, group_splits: pa.Table) -> pa.Table:
            if not len(rows):
                return rows.drop_columns("part")
            splits = {
                split["below"]: (split["feature_pos"], split["threshold"])
                for split in group_splits.to_pylist()
            }
            paths = route_rows(
                self.layout,
                splits,
                rows["path"][0].as_py(),
                to_matrix(rows["x"].combine_chunks()),
            )
            return rows.drop_columns(["part", "path"]).append_column(
                "path", pa.array(paths)
            )

        n_salts = F.ceil(_total_row_count() / ROWS_PER_TASK)
        salted_rows = df.withColumn("part", F.pmod(F.xxhash64("x"), n_salts)).drop(
            "n_rows"
        )
        splits = top_splits.selectExpr(
            "tree_id", "top_of AS path", "path AS below", "feature_pos", "threshold"
        )
        node_salts = nodes.select(
            *_NODE, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("part")
        )
        cogrouped = salted_rows.groupBy(*_NODE, "part").cogroup(
            splits.join(node_salts, _NODE).groupBy(*_NODE, "part")
        )
        return cogrouped.applyInArrow(route_group, salted_rows.drop("part").schema)


def _total_row_count() -> Column:
    return sum(F.col("n_rows")[code] for code in _CODES)


def _class_totals() -> list[Column]:
    n_rows = F.array(*[F.expr(f"count_if(y = {code})") for code in _CODES]).alias(
        "n_rows"
    )
    return [
        n_rows,
        F.array(*[F.expr(f"sum(IF(y = {code}, weight, 0d))") for code in _CODES]).alias(
            "class_weights"
        ),
    ]


def _aggregate_ancestor_weights(ends: DataFrame) -> DataFrame:
    """Compute exact class weights for nodes split on a sample by summing over their descendants in ``ends``."""
    depth = F.explode(F.sequence("first_depth", F.length("path") - 1))
    ancestors = ends.where(F.length("path") > F.col("first_depth")).withColumn(
        "depth", depth
    )
    class_weights = F.array(
        *[F.sum(F.col("class_weights")[code]) for code in _CODES]
    ).alias("class_weights")
    return ancestors.groupBy("tree_id", F.left("path", "depth").alias("path")).agg(
        class_weights
    )


def _find_best_threshold(
    values: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float]:
    """Return ``(purity, threshold)`` for the split that maximizes the weighted purity of the two child nodes."""
    distinct, rank = np.unique(values, return_inverse=True)
    histogram = np.bincount(
        rank * len(CLASSES) + y, weight, len(distinct) * len(CLASSES)
    ).reshape(len(distinct), -1)
    histogram = histogram.cumsum(axis=0)
    purity = sum(
        (side**2).sum(axis=1) / side.sum(axis=1)
        for side in (histogram[:-1], histogram[-1] - histogram[:-1])
    )
    low, high = distinct[purity.argmax() :][:2]
    return purity.max(), min(low / 2 + high / 2, np.nextafter(high, 0))
