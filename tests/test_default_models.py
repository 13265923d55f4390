"""Tests that the training queries and the study meet minimum quality thresholds with their default settings."""

from collections import defaultdict

import numpy as np
import pytest

from netsift.models.selection import BASELINES, TUNED_FOREST
from netsift.operators.quality import filter_valid_records
from netsift.queries import detection, ingest, training
from netsift.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_baselines_meet_accuracy_threshold_on_over_10k_rows(spark, data_root):
    results = training.train_baseline_models(spark, str(data_root / "sf0.01")).collect()
    assert {row.model for row in results} == BASELINES.keys()
    assert all(row.n_train > 10_000 and row.accuracy >= 0.9 for row in results)


def test_all_grid_search_candidates_meet_f1_threshold(spark, small_dir):
    results = training.forest_grid_search(spark, small_dir).collect()
    assert (
        sorted(row.rank for row in results)
        == sorted(row.candidate + 1 for row in results)
        == list(range(1, 17))
    )
    assert min(row.mean_f1 for row in results) >= 0.9


def test_tuned_forest_meets_f1_and_accuracy_thresholds(spark, small_dir, tables):
    [result] = training.tune_and_refit_forest(spark, small_dir).collect()
    assert result.n_search == result.n_train == tables.usable_train.count()
    assert result.cv_f1 >= 0.9 and result.accuracy >= 0.8


def test_learning_curve_improves_with_more_data(spark, small_dir):
    means = {
        row[:2]: row.mean for row in training.learning_curve(spark, small_dir).collect()
    }
    assert all(
        means[step, "train"] >= 0.97 and means[step, "validation"] >= 0.8
        for step in range(7)
    )
    assert means[6, "validation"] >= max(0.9, means[0, "validation"])


def test_baselines_meet_accuracy_threshold_on_every_fold(spark, small_dir, tables):
    results = training.cross_validate_models(spark, small_dir).collect()
    n_rows = tables.usable_train.count()
    assert len(results) == 9
    assert all(
        row.n_held == n_rows - row.n_fit == -((row.fold - n_rows) // 3)
        and row.accuracy >= 0.88
        for row in results
    )


def test_both_ablation_feature_sets_meet_accuracy_threshold(spark, small_dir):
    results = training.engineered_feature_ablation(spark, small_dir).collect()
    assert len(results) == 4 and min(row.accuracy for row in results) >= 0.8


def test_all_four_trained_models_are_evaluated(spark, small_dir, tables):
    rows_by_model = defaultdict(list)
    for row in sorted(training.trained_models_evaluation(spark, small_dir).collect()):
        rows_by_model[row.model].append(row)
    assert rows_by_model.keys() == {*BASELINES, TUNED_FOREST}
    for model, rows in rows_by_model.items():
        confusion = np.array([row[3:8] for row in rows])
        assert (
            confusion.sum()
            == sum(row.support for row in rows)
            == tables.usable_test.count()
        )
        assert confusion.trace() >= 0.8 * confusion.sum()
        assert np.mean([row.auc for row in rows]) >= (0.75 if "Tree" in model else 0.9)


def test_retrained_model_is_compared_with_deployed_detector(spark, small_dir, tables):
    deployed_by_class = {
        row.attack_class: row
        for row in detection.saved_forest_evaluation(spark, small_dir).collect()
    }
    n_added = filter_valid_records(
        ingest.ingest_csv_captures(spark, small_dir).where("split = 'train'")
    ).count()
    results = training.retrain_on_new_captures(spark, small_dir).collect()
    assert {(row.n_train - row.n_added, row.n_added) for row in results} == {
        (tables.usable_train.count(), n_added)
    }
    assert (
        len(results) == 5
        and sum(row.n_retrained_right for row in results)
        >= 0.8 * tables.usable_test.count()
    )
    for row in results:
        deployed = deployed_by_class[row.attack_class]
        assert (row.support, row.n_deployed_right) == (
            deployed.support,
            deployed.n_correct,
        )
        assert row.n_retrained_right - row.n_deployed_right == row.n_gained - row.n_lost


def test_shap_and_gini_rankings_of_trained_forest_largely_agree(
    spark, small_dir, tables
):
    results = training.trained_forest_shap_importance(spark, small_dir).collect()
    assert {row.n_rows for row in results} == {
        filter_valid_records(tables.test).count()
    }
    assert 0.25 <= sum(row.mean_abs_shap for row in results) <= 0.42
    assert sum(row.shap_rank <= 20 and row.gini_rank <= 20 for row in results) >= 12
    assert all(
        (row.mean_abs_shap == 0) == (row.gini_importance == 0) for row in results
    )
