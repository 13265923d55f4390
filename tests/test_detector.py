"""Tests for saved detectors and their SHAP values, checked against brute-force enumeration of all feature subsets."""

import pickle
import random

import numpy as np
import pytest
from netsift.models.detector import Detector
from netsift.models.forest import Forest
from netsift.models.preprocessor import Preprocessor
from netsift.operators.quality import filter_valid_records
from netsift.queries import detection
from netsift.schema import CLASSES
from netsift.sources.tables import Tables
from tests import brute_force
from tests.made_up import SCHEMAS, make_detector_tables, make_df, make_tree

FEATURE_NAMES = [row["feature"] for row in make_detector_tables()["saved_features"]]
TREES = [row["nodes"] for row in make_detector_tables()["saved_forest"]]


def _make_trees_df(spark, trees):
    rows = [{"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)]
    return make_df(spark, rows, SCHEMAS["saved_forest"])


def _random_split(rng, depth):
    if depth == 0 or rng.random() < 0.2:
        return rng.sample([0, 0, 1, rng.randrange(5), rng.randrange(900)], 5)
    return (
        rng.randrange(5),
        rng.randrange(4),
        _random_split(rng, depth - 1),
        _random_split(rng, depth - 1),
    )


def _standardize_records(df, key_col):
    rows = filter_valid_records(df).toArrow().to_pylist()
    return {
        row[key_col]: x
        for row, x in zip(
            rows, (brute_force.feature_matrix(rows, FEATURE_NAMES) - 1) / 2
        )
    }


def test_forest_round_trips_from_table_to_arrow(spark):
    [block] = Forest.from_table(_make_trees_df(spark, TREES).repartition(3)).blocks
    assert block.to_arrow().to_pylist() == TREES


def test_pruning_turns_small_or_deep_splits_into_leaves(spark):
    small_split = (1, 0.5, [1, 0, 0, 0, 0], [0, 3, 0, 0, 0])
    large_split = (2, 0.5, [0, 0, 4, 0, 0], [0, 0, 0, 1, 0])
    forest = Forest.from_table(
        _make_trees_df(
            spark,
            [make_tree((0, 0.5, small_split, large_split)), make_tree([0, 0, 0, 0, 1])],
        )
    )
    matrix = np.array([[0.0, 0, 0], [1, 0, 0]])

    def predict_pruned(max_depth, min_split):
        return (
            forest.first(1)
            .cut(max_depth, min_split)
            .blocks[0]
            .probabilities(matrix)
            .tolist()
        )

    assert predict_pruned(30, 2) == [[1, 0, 0, 0, 0], [0, 0, 1, 0, 0]]
    assert predict_pruned(30, 5) == [[0.25, 0.75, 0, 0, 0], [0, 0, 1, 0, 0]]
    assert predict_pruned(1, 2) == [[0.25, 0.75, 0, 0, 0], [0, 0, 0.8, 0.2, 0]]


def test_incompatible_components_and_inputs_are_rejected(spark, odd_dir):
    detector = Detector.load(spark, odd_dir)
    tables = Tables(spark, odd_dir)
    with pytest.raises(ValueError, match="does not make"):
        Detector(detector.preprocessor.only(["duration"]), detector.forest)
    with pytest.raises(ValueError, match="srv_count, service"):
        detector.score(tables.live.drop("service", "srv_count"), [])
    with pytest.raises(ValueError, match="without gaps"):
        Preprocessor.from_table(tables.read("saved_features").where("feature_pos <> 3"))
    with pytest.raises(ValueError, match="cannot be made"):
        Preprocessor.from_table(
            tables.read("saved_features").replace("hot", "difficulty")
        )
    with pytest.raises(ValueError, match="at least one tree"):
        Forest.from_table(_make_trees_df(spark, []))


def test_shap_values_match_brute_force_for_every_valid_test_row(spark, odd_dir):
    inputs = _standardize_records(Tables(spark, odd_dir).test, "conn_id")
    actual = detection.shap_values(spark, odd_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (conn_id, name) for conn_id in sorted(inputs) for name in CLASSES
    ]
    for row in actual:
        expected = brute_force.shapley_values(TREES, inputs[row.conn_id])[
            CLASSES.index(row.attack_class)
        ]
        np.testing.assert_allclose(row.contributions, expected, atol=1e-12)
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.probability, abs=1e-9
        )


def test_shap_values_of_standard_detector_are_additive(spark, small_dir):
    max_error_df = detection.shap_values(spark, small_dir).selectExpr(
        "max(abs(aggregate(contributions, base_value, (total, x) -> total + x) - probability))"
    )
    assert max_error_df.first()[0] < 1e-9


def test_shap_importance_is_mean_absolute_shap_value(spark, odd_dir):
    inputs = _standardize_records(Tables(spark, odd_dir).test, "conn_id")
    expected = np.mean(
        [abs(brute_force.shapley_values(TREES, x)) for x in inputs.values()], axis=0
    )
    actual = detection.shap_importance(spark, odd_dir).orderBy("rank").collect()
    assert [row.feature for row in actual] == [
        name for _, name in sorted(zip(-expected.sum(axis=0), FEATURE_NAMES))
    ]
    for row in actual:
        expected_by_class = expected[:, FEATURE_NAMES.index(row.feature)]
        np.testing.assert_allclose(
            row[1:7], [*expected_by_class, expected_by_class.mean()], atol=1e-14
        )
    assert all(row.mean_abs_shap == 0 for row in actual[4:])


def test_alert_reasons_are_top_shap_contributions(spark, odd_dir):
    expected = []
    for record_id, x in _standardize_records(
        Tables(spark, odd_dir).live, "record_id"
    ).items():
        prediction = brute_force.forest_probabilities(TREES, x).round(9).argmax()
        contributions = brute_force.shapley_values(TREES, x)[prediction]
        top_positions = sorted(
            range(len(FEATURE_NAMES)),
            key=lambda position: -round(contributions[position], 10),
        )[:5]
        if CLASSES[prediction] != "Normal":
            expected += [
                (
                    record_id,
                    rank,
                    CLASSES[prediction],
                    FEATURE_NAMES[position],
                    pytest.approx(contributions[position], abs=1e-12),
                )
                for rank, position in enumerate(top_positions, start=1)
            ]
    assert expected
    assert sorted(
        map(tuple, detection.shap_alert_reasons(spark, odd_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query", [detection.shap_importance, detection.shap_importance_approx]
)
def test_shap_importance_is_zero_for_empty_input(spark, empty_dir, query):
    assert dict(
        query(spark, empty_dir).select("feature", "mean_abs_shap").collect()
    ) == dict.fromkeys(FEATURE_NAMES, 0)
