"""Tests that growing a single tree's small subtrees from row blocks finds the same splits as the row-level path."""

import pytest

from netsift.models.growth import ExactGrower, TreeGrower
from netsift.models.subtrees import ROOT
from netsift.models.training_set import TrainingSet
from netsift.models.trees import TreeSettings
from netsift.operators.labelling import filter_usable_rows
from tests.made_up import make_connection, make_df, generate_traffic


@pytest.fixture(scope="module")
def training(spark):
    # The two durations fall in the same bin, so only an exact split can separate their classes.
    same_bin_rows = [
        make_connection(
            10_000 + i, duration=10**9 + i % 2, label=("normal", "smurf")[i % 2]
        )
        for i in range(20)
    ]
    return TrainingSet.of(
        filter_usable_rows(
            make_df(spark, generate_traffic(900, seed=3) + same_bin_rows)
        )
    )


def test_block_and_row_level_growers_produce_same_subtree(training):
    binning = training.binning(128)
    grower = TreeGrower(binning, binning.layout.width, max_depth=12, seed=0)
    row_level_nodes = sorted(
        grower.finish_unbinned(training.rows, {}, [(0, ROOT)]).collect()
    )
    assert (
        sorted(
            ExactGrower.after(grower)
            .finish(training.blocks, {}, row_level_nodes[:1])
            .collect()
        )
        == row_level_nodes
    )
    assert len(row_level_nodes) > 10


def test_small_subtrees_are_grown_without_row_level_shuffle(training, monkeypatch):
    monkeypatch.setattr(TreeGrower, "finish_unbinned", None)
    rules = TreeSettings(max_depth=30).rules(training).collect()
    assert ("duration", 10**9 + 0.5) in {(row.feature, row.threshold) for row in rules}
