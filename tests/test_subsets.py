"""Tests that fitting and scoring subsets of a training set reuses rows that were encoded only once."""

import pytest

from netsift.models import selection, training_set
from netsift.models.preprocessor import Preprocessor
from netsift.models.trees import ForestSettings
from netsift.operators.labelling import filter_usable_rows
from tests.made_up import make_connection, make_df, generate_traffic

SMALL_FOREST = ForestSettings(n_trees=3, max_depth=6)


@pytest.fixture(scope="module")
def usable(spark):
    return filter_usable_rows(
        make_df(
            spark,
            [*generate_traffic(500, seed=6), make_connection(10_000, service=None)],
        )
    )


def test_learning_curve_does_not_reencode_rows_per_fit(usable, monkeypatch):
    monkeypatch.setattr(training_set, "value_blocks", None)
    monkeypatch.setattr(Preprocessor, "vector", None)
    points = selection.learning_curve(
        usable, Preprocessor.fit(usable), SMALL_FOREST
    ).collect()
    assert len(points) == 14 and all(0 < point.mean <= 1 for point in points)
