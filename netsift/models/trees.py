"""Gini decision trees and random forests: hyperparameters, fitting, and conversion to detectors and rules.

Splits depend only on the order of a feature's values, so :mod:`netsift.models.growth` grows trees on unscaled
features, and the thresholds are converted to standardized units afterwards.
"""

import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.classes import class_name, argmax_class, split_into_class_columns
from netsift.functions.numbers import constant_array
from netsift.models import subtrees
from netsift.models.bins import Binning
from netsift.models.detector import Detector
from netsift.models.forest import LEAF, TREES_SCHEMA, Subforest, Forest
from netsift.models.growth import ExactGrower, TreeGrower, fits_into_tasks
from netsift.models.preprocessor import Preprocessor
from netsift.models.subtrees import NODES, ROOT
from netsift.models.training_set import TrainingSet
from netsift.operators.batches import register_pickle_by_value
from netsift.operators.sampling import SEED
from netsift.runtime import (
    create_local_df,
    map_concurrently,
    run_concurrently,
    get_shuffle_partitions,
    materialize_to_parquet,
    union_all,
)

DEEPEST = 30
TREES_PER_BLOCK = 200

# The driver holds the splits of a fit's large nodes, so larger inputs get fewer trees per batch.
_DRAWS_PER_BLOCK = 200_000_000

# A fit alternates between Spark jobs and driver-side work, so running a few concurrently keeps the cores busy.
_FITS_AT_ONCE = threading.BoundedSemaphore(6)

# Number of bins used in a fully grown forest for nodes that are too large for a single task.
_FINE_BINS = 256

_FEATURES_PER_SPLIT = {
    "sqrt": math.isqrt,
    "log2": lambda n_features: max(1, n_features.bit_length() - 1),
}


def _grow(training: TrainingSet, grower: TreeGrower, n_trees: int) -> DataFrame:
    """Grow trees and return their materialized nodes, keyed by path. A tree depends on its ID but not on its batch."""
    blocks, n_rows = training.blocks, training.n_rows
    if fits_into_tasks(n_rows, n_trees):
        grow_fn = partial(grower.grow_in_tasks, blocks, n_rows)
        batch_size = TREES_PER_BLOCK
    else:
        rows_per_tree = n_rows * (grower.rate or 1)
        grow_fn = partial(
            grower.grow,
            grower.binned(blocks) if rows_per_tree > subtrees.ROWS_PER_TASK else blocks,
            blocks,
            n_rows,
        )
        batch_size = min(TREES_PER_BLOCK, math.ceil(_DRAWS_PER_BLOCK / rows_per_tree))
    return _grow_in_batches(training, grow_fn, n_trees, batch_size)


def _grow_forest(training: TrainingSet, grower: TreeGrower, n_trees: int) -> Forest:
    """Like :func:`_grow`, but return a forest. Nodes are shuffled only if a tree is grown across multiple tasks."""
    if not fits_into_tasks(training.n_rows, n_trees):
        return detector_of(
            _grow(training, grower, n_trees), training.preprocessor
        ).forest
    assemble = partial(_assemble_trees, training.preprocessor.statistics)
    grow_fn = partial(
        grower.grow_in_tasks,
        training.blocks,
        training.n_rows,
        convert=assemble,
        schema=TREES_SCHEMA,
    )
    return Forest.from_table(
        _grow_in_batches(training, grow_fn, n_trees, TREES_PER_BLOCK)
    )


def _grow_in_batches(
    training: TrainingSet,
    grow_fn: Callable[[range], DataFrame],
    n_trees: int,
    batch_size: int,
) -> DataFrame:
    def grow_batch(tree_ids: range) -> DataFrame:
        with _FITS_AT_ONCE:
            return materialize_to_parquet(grow_fn(tree_ids))

    jobs = [
        partial(grow_batch, range(n_trees)[offset : offset + batch_size])
        for offset in range(0, n_trees, batch_size)
    ]
    return union_all(run_concurrently(training.spark, jobs))


def _lookup_by_feature(values: Sequence, element_type: str) -> Column:
    """Look up the entry of ``values`` for a node's split feature; null for leaves."""
    return F.get(constant_array(values, element_type), F.col("feature_pos").cast("int"))


def _assemble_trees(statistics: np.ndarray, nodes: pa.Table) -> pa.Table:
    """Assemble the nodes of complete trees into one row per tree, standardizing the thresholds.

    Nodes are numbered in breadth-first order, so the children of a tree's k-th split are nodes 2k - 1 and 2k.
    """
    means, scales = statistics
    nodes = nodes.append_column("depth", pc.binary_length(nodes["path"]))
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("tree_id", "depth", "path")]
    )
    tree_ids, root_offsets, sizes = np.unique(
        nodes["tree_id"].to_numpy(), return_index=True, return_counts=True
    )
    feature = nodes["feature_pos"].to_numpy()
    is_split = feature != LEAF
    n_splits = is_split.cumsum(dtype=np.int32)
    right_child = 2 * (
        n_splits - np.repeat(n_splits[root_offsets] - is_split[root_offsets], sizes)
    )
    fields = {
        "feature_pos": feature,
        "threshold": np.where(
            is_split,
            (nodes["threshold"].to_numpy() - means[feature]) / scales[feature],
            0.0,
        ),
        "left_child": np.where(is_split, right_child - 1, LEAF),
        "right_child": np.where(is_split, right_child, LEAF),
        "class_weights": nodes["class_weights"].combine_chunks(),
    }
    node_structs = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.table(
        {
            "tree_id": tree_ids,
            "nodes": pa.ListArray.from_arrays(
                np.append(root_offsets, len(nodes)), node_structs
            ),
        }
    )


def nodes_to_trees(nodes: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Convert nodes keyed by path to a forest table with one row per tree."""
    register_pickle_by_value()
    statistics = preprocessor.statistics
    by_tree = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "tree_id"
    ).groupBy("tree_id")
    return by_tree.applyInArrow(
        lambda tree: _assemble_trees(statistics, tree), TREES_SCHEMA
    )


def detector_of(nodes: DataFrame, preprocessor: Preprocessor) -> Detector:
    """Build a detector from nodes keyed by path."""
    return Detector(
        preprocessor,
        Forest.from_table(materialize_to_parquet(nodes_to_trees(nodes, preprocessor))),
    )


def to_readable_rules(nodes: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return each node with its ``feature`` name, unscaled ``threshold``, class counts and ``majority_class``.

    ``path`` is ``T`` for the root; ``L`` is appended for rows at or below the threshold and ``R`` for the rest.
    """
    return nodes.withColumn(
        "counts", F.col("class_weights").cast("array<bigint>")
    ).select(
        "tree_id",
        "path",
        _lookup_by_feature(preprocessor.names, "string").alias("feature"),
        F.when(F.col("feature_pos") != LEAF, F.col("threshold")).alias("threshold"),
        *split_into_class_columns("counts", "n"),
        class_name(argmax_class("counts")).alias("majority_class"),
    )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for a single unpruned tree that trains on every row and considers every feature at each split.

    The tree is first grown on binned features. Impure branches whose leaves all predict the same class are then
    regrown on exact values.
    """

    max_depth: int = 15
    max_bins: int = 128
    seed: int = SEED

    def fit(self, training: TrainingSet) -> Detector:
        return detector_of(self._nodes(training), training.preprocessor)

    def rules(self, training: TrainingSet) -> DataFrame:
        """Fit the tree and return its rules, as formatted by :func:`to_readable_rules`."""
        return to_readable_rules(self._nodes(training), training.preprocessor).drop(
            "tree_id"
        )

    def _nodes(self, training: TrainingSet) -> DataFrame:
        binning = training.binning(self.max_bins)
        grower = TreeGrower(binning, binning.layout.width, self.max_depth, self.seed)
        nodes_by_path = {
            node.path: node for node in _grow(training, grower, 1).collect()
        }
        predicted_classes = {}
        for path in sorted(nodes_by_path, key=len, reverse=True):
            is_leaf = nodes_by_path[path].feature_pos == LEAF
            weights = nodes_by_path[path].class_weights
            predicted_classes[path] = (
                {np.argmax(weights)}
                if is_leaf
                else predicted_classes[path + "L"] | predicted_classes[path + "R"]
            )
        final_nodes = []
        routes = {}
        small_nodes = []
        large_nodes = []
        stack = [ROOT]
        while stack:
            tree_id, path, feature, threshold, weights = node = nodes_by_path[
                stack.pop()
            ]
            is_small = sum(weights) <= subtrees.ROWS_PER_TASK
            is_terminal = feature == LEAF or (
                len(predicted_classes[path]) == 1 and is_small
            )
            if (
                is_terminal
                and len(path) <= self.max_depth
                and np.count_nonzero(weights) > 1
            ):
                (small_nodes if is_small else large_nodes).append(node)
            else:
                final_nodes.append(node)
            if not is_terminal:
                routes[tree_id, path] = feature, binning.code_below(feature, threshold)
                stack += path + "L", path + "R"
        node_dfs = [create_local_df(training.spark, final_nodes, NODES)]
        if small_nodes:
            node_dfs.append(
                materialize_to_parquet(
                    ExactGrower.after(grower).finish(
                        training.blocks, routes, small_nodes
                    )
                )
            )
        if large_nodes:
            node_dfs.append(
                grower.finish_unbinned(
                    training.blocks, routes, [node[:2] for node in large_nodes]
                )
            )
        return union_all(node_dfs)


@dataclass(frozen=True)
class FullForestSettings:
    """Settings for a bootstrapped forest with no depth limit or pruning; only rows with equal features share an impure leaf.

    Rows are shuffled with their exact values, so this shuffles more data than :class:`ForestSettings`.
    """

    max_features: str = "sqrt"
    n_trees: int = 100
    seed: int = SEED

    def fit(self, training: TrainingSet) -> Detector:
        return detector_of(self.nodes(training), training.preprocessor)

    def nodes(self, training: TrainingSet) -> DataFrame:
        """Grow the forest and return its nodes keyed by path, for :func:`detector_of` and :func:`to_readable_rules`."""
        features_per_split = _FEATURES_PER_SPLIT[self.max_features](
            len(training.preprocessor.features)
        )
        needs_bins = not fits_into_tasks(training.n_rows, self.n_trees)
        binning = (
            training.binning(_FINE_BINS)
            if needs_bins
            else Binning(training.preprocessor.layout, ())
        )
        grower = TreeGrower(
            binning, features_per_split, math.inf, self.seed, rate=1.0, to_the_end=True
        )
        return _grow(training, grower, self.n_trees)


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a bootstrapped random forest.

    A ``max_depth`` of None means ``DEEPEST``. ``max_features`` is ``sqrt`` or ``log2`` of the number of
    features, rounded down. ``min_split`` is the minimum number of bootstrapped rows required to split a node.

    Two settings limit tree size on very large inputs, and both are off by default: ``min_leaf_share`` is the minimum
    fraction of rows per leaf, and ``max_rows_per_tree`` caps the size of each tree's bootstrap sample.
    """

    max_depth: int | None = None
    max_features: str = "sqrt"
    min_split: int = 2
    n_trees: int = 100
    min_leaf_share: float = 0.0
    max_rows_per_tree: int | None = None
    max_bins: int = 32
    seed: int = SEED

    def __post_init__(self):
        if self.max_features not in _FEATURES_PER_SPLIT:
            raise ValueError(
                f"max_features must be one of {', '.join(_FEATURES_PER_SPLIT)}"
            )
        if self.n_trees < 1 or not 0 <= self.depth <= DEEPEST:
            raise ValueError(
                f"a forest needs at least one tree and a depth from 0 to {DEEPEST}"
            )

    @property
    def depth(self) -> int:
        return DEEPEST if self.max_depth is None else self.max_depth

    def fit(self, training: TrainingSet) -> Detector:
        return fit_forests(training, [self])(self)


def _family_key(settings: ForestSettings) -> ForestSettings:
    """Return the key shared by forests that choose the same splits and differ only in stopping criteria and tree count."""
    return replace(settings, max_depth=None, min_split=2, n_trees=1)


def group_by_family(
    candidates: Iterable[ForestSettings],
) -> dict[ForestSettings, list[ForestSettings]]:
    """Deduplicate the candidates and group them into families that can share trees."""
    families: dict[ForestSettings, list[ForestSettings]] = {}
    for candidate in dict.fromkeys(candidates):
        families.setdefault(_family_key(candidate), []).append(candidate)
    return families


def _grow_family(training: TrainingSet, members: Sequence[ForestSettings]) -> Forest:
    """Grow one forest with the maximum tree count and depth across the family's members."""
    base_settings = members[0]
    rows_per_tree = min(
        training.n_rows, base_settings.max_rows_per_tree or training.n_rows
    )
    grower = TreeGrower(
        training.binning(base_settings.max_bins),
        _FEATURES_PER_SPLIT[base_settings.max_features](
            len(training.preprocessor.features)
        ),
        max(member.depth for member in members),
        base_settings.seed,
        rate=rows_per_tree / training.n_rows,
        min_leaf=base_settings.min_leaf_share * rows_per_tree,
    )
    return _grow_forest(training, grower, max(member.n_trees for member in members))


@dataclass(frozen=True)
class FittedForests:
    """The largest forest of each candidate family. Call with a candidate's settings to get its pruned detector."""

    preprocessor: Preprocessor
    families: Mapping[ForestSettings, Sequence[ForestSettings]]
    grown: Mapping[ForestSettings, Forest]

    def __call__(self, settings: ForestSettings) -> Detector:
        forest = self.grown[_family_key(settings)].first(settings.n_trees)
        members = self.families[_family_key(settings)]
        if settings.min_split > 2 or any(
            member.depth > settings.depth for member in members
        ):
            forest = forest.cut(settings.depth, settings.min_split)
        return Detector(self.preprocessor, forest)

    def score(
        self, family: ForestSettings, records: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Run :meth:`Detector.score_cuts` for all candidates in a family, indexed by their order in ``families``."""
        subforests = [
            Subforest(member.n_trees, member.depth, member.min_split)
            for member in self.families[family]
        ]
        return Detector(self.preprocessor, self.grown[family]).score_cuts(
            subforests, records, keep
        )


def fit_forests(
    training: TrainingSet, candidates: Sequence[ForestSettings]
) -> FittedForests:
    """Fit all candidates by growing only the largest forest in each family."""
    families = group_by_family(candidates)
    forests = map_concurrently(
        training.spark,
        lambda family: _grow_family(training, families[family]),
        families,
    )
    return FittedForests(training.preprocessor, families, forests)
