"""Tests of classifiers and model selection against exact solutions, recomputed counts, independent fits and held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.models import selection, trees
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings, TreeSettings
from netsift.queries import detection
from netsift.queries import training as queries
from netsift.schema import CLASSES
from netsift.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows

SMALL_FOREST = ForestSettings(n_trees=6, max_depth=5)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def training(tables):
    return TrainingSet.of(tables.usable_train)


def _collect_features_and_labels(usable_df, feature_names):
    rows = usable_df.orderBy("conn_id").toArrow().to_pylist()
    return brute_force.feature_matrix(rows, feature_names), np.array(
        [row["y"] for row in rows]
    )


def _filter_by_conn_ids(training, ids_df):
    return training.where(
        F.col("conn_id").isin([row.conn_id for row in ids_df.collect()])
    )


def _fit_and_evaluate(settings, training, held_out_df):
    return selection.evaluate(settings.fit(training), held_out_df)


def test_logistic_regression_converges_to_exact_solution(
    spark, odd_dir, tables, training
):
    feature_names = training.preprocessor.names
    (x_train, y), (x_test, _) = _collect_features_and_labels(
        tables.usable_train, feature_names
    ), _collect_features_and_labels(tables.usable_test, feature_names)
    x_scaled = brute_force.standardize(x_train, x_train)
    optimal_coefs = brute_force.fit_logistic_regression(x_scaled, y)

    coef_lookup = {
        row[:2]: row.coefficient
        for row in queries.logistic_coefficients(spark, odd_dir).collect()
    }
    actual_coefs = np.array(
        [
            [
                coef_lookup[class_name, feature]
                for feature in (*feature_names, "(intercept)")
            ]
            for class_name in CLASSES
        ]
    )
    assert brute_force.logistic_objective(
        x_scaled, y, actual_coefs
    ) <= 1.01 * brute_force.logistic_objective(x_scaled, y, optimal_coefs)
    assert actual_coefs[:, -1].sum() == pytest.approx(0, abs=1e-9)
    assert not actual_coefs[:, feature_names.index("same_srv_rate")].any()

    probabilities = [
        row[3:]
        for row in sorted(
            queries.logistic_regression_predictions(spark, odd_dir).collect()
        )
    ]
    errors = abs(
        probabilities
        - brute_force.softmax(brute_force.standardize(x_test, x_train), optimal_coefs)
    )
    assert (errors.max(axis=1) <= 0.05).mean() >= 0.98


def test_fit_raises_on_empty_training_set(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable training rows"):
        queries.decision_tree_predictions(spark, empty_dir)


def test_tree_rules_reproduce_node_counts_and_predictions(spark, small_dir):
    tables = Tables(spark, small_dir)
    nodes = {
        row.path: row for row in queries.decision_tree_rules(spark, small_dir).collect()
    }

    def find_leaf_path(row):
        values = brute_force.feature_values(row)
        path = "T"
        while nodes[path].feature:
            path += (
                "L"
                if values.get(nodes[path].feature, 0) <= nodes[path].threshold
                else "R"
            )
        return path

    counts = {path: [0] * 5 for path in nodes}
    for row in tables.usable_train.toArrow().to_pylist():
        leaf_path = find_leaf_path(row)
        for depth in range(len(leaf_path)):
            counts[leaf_path[: depth + 1]][row["y"]] += 1
    for path, node in nodes.items():
        assert (
            list(node[3:8]) == counts[path]
            and sum(counts[path]) > 0
            and len(path) <= 16
        )
        assert node.majority_class == CLASSES[np.argmax(counts[path])]
        assert node.feature is None or np.count_nonzero(counts[path]) > 1
    assert sum(
        max(counts[path]) for path in nodes if not nodes[path].feature
    ) >= 0.97 * sum(counts["T"])

    predictions = {
        row.conn_id: row
        for row in queries.decision_tree_predictions(spark, small_dir).collect()
    }
    for row in tables.usable_test.toArrow().to_pylist():
        leaf_counts = np.array(counts[find_leaf_path(row)])
        np.testing.assert_allclose(
            predictions[row["conn_id"]][3:], leaf_counts / leaf_counts.sum()
        )
    assert (
        np.mean([row.true_class == row.predicted_class for row in predictions.values()])
        >= 0.8
    )


def test_tree_stops_only_at_pure_nodes_or_max_depth(spark, small_dir):
    rules_df = TreeSettings(max_depth=6).rules(
        TrainingSet.of(Tables(spark, small_dir).usable_train)
    )
    impure_leaves = [
        row
        for row in rules_df.collect()
        if row.feature is None and np.count_nonzero(row[3:8]) > 1
    ]
    assert {len(row.path) - 1 for row in impure_leaves} == {6}


def test_forest_depends_on_seed_but_not_on_partitioning_or_difficulty_column(
    spark, tables, training
):
    baseline_forest = SMALL_FOREST.fit(training).forest
    repartitioned_df = tables.usable_train.withColumn(
        "difficulty", F.col("y")
    ).repartition(5)
    assert_same_rows(
        SMALL_FOREST.fit(TrainingSet.of(repartitioned_df)).forest.trees,
        baseline_forest.trees,
    )
    assert (
        replace(SMALL_FOREST, seed=1).fit(training).forest.blocks[0].feature.tolist()
        != baseline_forest.blocks[0].feature.tolist()
    )


def test_min_leaf_share_limits_tree_size(training):
    [forest] = ForestSettings(n_trees=3, min_leaf_share=0.1).fit(training).forest.blocks
    assert forest.class_weights.sum(axis=1).min() >= 0.1 * training.n_rows


def test_default_forest_is_accurate_on_held_out_rows(spark, small_dir):
    predictions = queries.random_forest_predictions(spark, small_dir).collect()
    assert len(predictions) == Tables(spark, small_dir).usable_test.count()
    for row in predictions:
        assert (
            sum(row[3:]) == pytest.approx(1)
            and row.predicted_class == CLASSES[np.argmax(row[3:])]
        )
    assert (
        np.mean([row.true_class == row.predicted_class for row in predictions]) >= 0.8
    )


def test_top_features_account_for_most_importance(spark, small_dir):
    top_features = sorted(queries.top_features(spark, small_dir).collect())
    assert [(row.rank, row.in_top_15) for row in top_features] == [
        (rank, rank <= 15) for rank in range(1, 21)
    ]
    assert [row.importance for row in top_features] == sorted(
        (row.importance for row in top_features), reverse=True
    )
    assert 0.6 <= sum(row.importance for row in top_features) <= 1


def test_detector_predictions_are_unchanged_after_save_and_load(spark, small_dir):
    deployed_predictions = dict(
        detection.score_new_connections(spark, small_dir)
        .select("record_id", "predicted_class")
        .collect()
    )
    predictions = queries.train_save_and_score(spark, small_dir).collect()
    assert sorted(row.record_id for row in predictions) == sorted(deployed_predictions)
    assert all(
        row.predicted_class == row.class_before_save and 0.2 <= row.confidence <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.predicted_class == deployed_predictions[row.record_id]
                for row in predictions
            ]
        )
        >= 0.93
    )


def test_parameter_grid_varies_last_parameter_fastest():
    grid = [
        tuple(selection.tuned_parameters(settings).values())
        for settings in selection.FOREST_GRID
    ]
    assert len(set(grid)) == 16
    assert grid[:3] == [
        (None, "sqrt", 2, 100),
        (None, "sqrt", 2, 200),
        (None, "sqrt", 5, 100),
    ]
    assert (grid[4], grid[8]) == ((None, "log2", 2, 100), (30, "sqrt", 2, 100))


def test_ablation_reports_f1_gain_from_predictive_engineered_feature(tables):
    ratio_label = ((F.col("count") + 1) / (F.col("srv_count") + 1) > 4).cast("int")
    train_df, test_df = (
        df.withColumn("y", ratio_label)
        for df in (tables.usable_train, tables.usable_test)
    )
    base, full = sorted(
        selection.feature_ablation(
            train_df, test_df, {"stump": TreeSettings(max_depth=1)}
        ).collect()
    )
    assert full.n_features == base.n_features + 6
    assert (
        base.f1_gain == 0
        and full.f1_gain == pytest.approx(full.f1 - base.f1)
        and full.f1_gain > 0.1
    )


def test_vector_cross_validation_probabilities_match_exact_solution(
    spark, odd_dir, tables
):
    predictions_df = queries.vector_cross_validation(spark, odd_dir).join(
        tables.read("embeddings").drop("label"), "vec_id"
    )
    pdf = predictions_df.toArrow().to_pandas()
    assert len(pdf) == 150
    for fold in range(3):
        train_pdf, held_out_pdf = pdf[pdf.fold != fold], pdf[pdf.fold == fold]
        x_train, x_held_out = (
            np.stack(split.embedding).astype(float)
            for split in (train_pdf, held_out_pdf)
        )
        labels, y = np.unique(train_pdf.label, return_inverse=True)
        optimal_coefs = brute_force.fit_logistic_regression(
            brute_force.standardize(x_train, x_train), y
        )
        expected = brute_force.softmax(
            brute_force.standardize(x_held_out, x_train), optimal_coefs
        )
        true_label_mask = held_out_pdf.label.to_numpy()[:, None] == labels
        np.testing.assert_allclose(
            held_out_pdf.p_true, (expected * true_label_mask).sum(axis=1), atol=0.01
        )
        assert (
            held_out_pdf.predicted_label.tolist()
            == labels[expected.argmax(axis=1)].tolist()
        )
