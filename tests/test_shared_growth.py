"""Tests that sharing rows or histogram counts during training does not change the resulting trees."""

import pytest

from netsift.models import growth, splits, subtrees, trees, value_blocks
from netsift.models.growth import TreeGrower
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings, FullForestSettings
from netsift.operators.labelling import filter_usable_rows
from tests.made_up import make_connection, make_df, generate_traffic


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        filter_usable_rows(make_df(spark, generate_traffic(900, seed=2)))
    )


def test_forest_skips_distributed_split_search_when_binned_rows_fit_in_one_task(
    training, monkeypatch
):
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 300)
    distributed_trees = sorted(
        ForestSettings(n_trees=3, max_depth=3).fit(training).forest.trees.collect()
    )
    monkeypatch.setattr(TreeGrower, "_search_partitions", None)
    in_task_trees = sorted(
        ForestSettings(n_trees=12, max_depth=3).fit(training).forest.trees.collect()
    )
    assert [tree.tree_id for tree in in_task_trees] == list(
        range(12)
    ) and in_task_trees[:3] == distributed_trees


def test_full_forest_is_exact_without_distributed_split_search_when_binned_rows_fit_in_one_task(
    training, monkeypatch
):
    settings = FullForestSettings(n_trees=10)
    exact_nodes = sorted(settings.nodes(training).collect())
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(TreeGrower, "_search_partitions", None)
    assert sorted(settings.nodes(training).collect()) == exact_nodes


@pytest.mark.parametrize("to_the_end", [False, True])
def test_histogram_subtraction_gives_same_splits_as_recounting(
    training, monkeypatch, to_the_end
):
    grower = TreeGrower(
        training.binning(32),
        n_tried=7,
        max_depth=30,
        seed=0,
        rate=1.0,
        to_the_end=to_the_end,
    )
    expected_nodes = sorted(
        grower.grow(training.rows, training.rows, training.n_rows, range(3)).collect()
    )
    monkeypatch.setattr(growth, "_ROWS_OF_LONG_NODE", 10)
    monkeypatch.setattr(splits, "_FEW_CODES", 32)
    monkeypatch.setattr(value_blocks, "_ROWS_PER_BLOCK", 100)
    blocks = value_blocks.value_blocks(training.rows)
    assert (
        sorted(grower.grow_in_tasks(blocks, training.n_rows, range(3)).collect())
        == expected_nodes
    )
    assert len(expected_nodes) > 100


def test_trees_grown_in_one_task_are_assembled_without_shuffle(training, monkeypatch):
    grower = TreeGrower(training.binning(32), n_tried=7, max_depth=30, seed=0, rate=1.0)
    reference_detector = trees.detector_of(
        grower.grow_in_tasks(training.blocks, training.n_rows, range(5)),
        training.preprocessor,
    )
    monkeypatch.setattr(trees, "detector_of", None)
    assert sorted(trees._grow_forest(training, grower, 5).trees.collect()) == sorted(
        reference_detector.forest.trees.collect()
    )


def test_task_with_empty_bootstrap_samples_adds_no_trees(spark, monkeypatch):
    monkeypatch.setattr(trees, "TREES_PER_BLOCK", 1)
    [forest] = (
        ForestSettings(n_trees=10)
        .fit(TrainingSet.of(filter_usable_rows(make_df(spark, [make_connection(1)]))))
        .forest.blocks
    )
    assert 0 < len(forest.roots) == len(forest.feature) < 10
