"""Tests that jobs fitting several models or writing several outputs run their shared steps only once."""

from unittest.mock import Mock

import pytest

from netsift.models import selection, training_set, trees
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings
from netsift.operators.labelling import filter_usable_rows
from netsift.schema import FEATURES
from tests.made_up import make_df, generate_traffic

SMALL_FOREST = ForestSettings(n_trees=3, max_depth=6)


@pytest.fixture(scope="module")
def usable(spark):
    return filter_usable_rows(make_df(spark, generate_traffic(500, seed=7)))


@pytest.fixture
def watch(monkeypatch):
    def spy_on(module, name):
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
        return getattr(module, name)

    return spy_on


def _collect_trees(detector):
    return sorted(detector.forest.trees.collect())


def test_ablation_encodes_training_rows_once(usable, watch):
    fitting_order_spy = watch(training_set, "in_fitting_order")
    assert (
        selection.feature_ablation(usable, usable, {"forest": SMALL_FOREST}).count()
        == 2
    )
    assert fitting_order_spy.call_count == 1


def test_dropping_features_matches_encoding_from_scratch(usable):
    full_set = TrainingSet.of(usable)
    reencoded_set = TrainingSet.of(usable, full_set.preprocessor.only(FEATURES))
    assert full_set.only(FEATURES).rows.collect() == reencoded_set.rows.collect()
    with pytest.raises(ValueError, match="last numeric features"):
        full_set.only(FEATURES[1:])
