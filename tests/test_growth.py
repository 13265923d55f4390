"""Tests that trained trees do not depend on how work is partitioned across passes, tasks and blocks."""

import numpy as np
import pytest

from netsift.models import subtrees, trees
from netsift.models.draws import bootstrap_weights, sample_candidate_features
from netsift.models.growth import TreeGrower
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings, FullForestSettings, to_readable_rules
from netsift.operators.labelling import filter_usable_rows
from tests.made_up import make_connection, make_df, generate_traffic


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        filter_usable_rows(make_df(spark, generate_traffic(900, seed=1)))
    )


def test_forest_is_independent_of_task_and_block_sizes(training, monkeypatch):
    settings = ForestSettings(n_trees=4, max_depth=4)
    expected_trees = sorted(settings.fit(training).forest.trees.collect())
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(trees, "TREES_PER_BLOCK", 3)
    assert sorted(settings.fit(training).forest.trees.collect()) == expected_trees
    assert len({str(tree.nodes) for tree in expected_trees}) == 4


def test_bootstrap_and_feature_sampling_are_unbiased():
    keys = np.arange(100_000, dtype=np.uint64)
    weights_a = bootstrap_weights(keys, 2**40, 1.0)
    weights_b = bootstrap_weights(keys, 2**50, 1.0)
    np.testing.assert_allclose(
        [weights_a.mean(), weights_a.var(), np.corrcoef(weights_a, weights_b)[0, 1]],
        [1, 1, 0],
        atol=0.02,
    )
    candidate_features = sample_candidate_features(keys, 5, 20)
    assert np.diff(np.sort(candidate_features, axis=0), axis=0).all()
    np.testing.assert_allclose(
        np.bincount(candidate_features.ravel()), 25_000, rtol=0.03
    )


def test_full_forest_splits_large_nodes_using_all_rows(spark, monkeypatch):
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 20)
    rows = [
        make_connection(i, hot=i // 20, label="smurf" if i >= 1000 else "normal")
        for i in range(2000)
    ]
    training = TrainingSet.of(filter_usable_rows(make_df(spark, rows)))
    rules = to_readable_rules(
        FullForestSettings(n_trees=3).nodes(training), training.preprocessor
    ).collect()
    assert sorted(row[:4] for row in rules if row.feature) == [
        (tree_id, "T", "hot", 49.5) for tree_id in range(3)
    ]


def test_full_forest_separates_same_bin_values_in_large_node(spark, monkeypatch):
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 20)
    rows = [
        make_connection(i, duration=10**9 + i % 2, label=("normal", "smurf")[i % 2])
        for i in range(200)
    ]
    training = TrainingSet.of(filter_usable_rows(make_df(spark, rows)))
    rules = to_readable_rules(
        FullForestSettings(n_trees=1).nodes(training), training.preprocessor
    ).collect()
    assert sorted(row[1:4] for row in rules) == [
        ("T", "duration", 10**9 + 0.5),
        ("TL", None, None),
        ("TR", None, None),
    ]


def test_distributed_passes_find_same_splits_as_single_task(training, monkeypatch):
    binning = training.binning(128)
    grower = TreeGrower(binning, binning.layout.width, max_depth=3, seed=0)
    single_task_nodes = sorted(
        grower.grow(training.rows, training.rows, training.n_rows, [0]).collect()
    )
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 1)
    assert (
        sorted(
            grower.grow(
                grower.binned(training.rows), training.rows, training.n_rows, [0]
            ).collect()
        )
        == single_task_nodes
    )
    assert len(single_task_nodes) > 5
