"""Queries that fit, tune and compare classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.classes import class_name, split_into_class_columns
from netsift.models import explanations, importance, selection
from netsift.models.detector import Detector
from netsift.models.logistic import LogisticSettings
from netsift.models.preprocessor import Preprocessor
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings, TreeSettings
from netsift.operators.folds import stratified_folds
from netsift.operators.quality import filter_valid_records
from netsift.plans.ingest import load_captures, read_loaded, separate_connections
from netsift.plans.scoring import score_beside_unsaved
from netsift.plans.training import (
    evaluate_all_models,
    grow_full_forest,
    retrain_detector,
    train_baselines,
    train_detector,
    tune_forest,
)
from netsift.runtime import new_scratch_path
from netsift.sources.outputs import OutputFolder
from netsift.sources.tables import EMBEDDING_DIM, Tables


def _fit_classifier(
    tables: Tables, settings: selection.ClassifierSettings
) -> selection.Classifier:
    if isinstance(settings, TreeSettings):
        return settings.fit(TrainingSet.unordered(tables.usable_train))
    with TrainingSet.of(tables.usable_train) as training_set:
        return settings.fit(training_set)


def _predict_test_split(
    tables: Tables, settings: selection.ClassifierSettings
) -> DataFrame:
    return selection.predict(
        _fit_classifier(tables, settings), tables.usable_test
    ).select(
        "conn_id",
        class_name("y").alias("true_class"),
        class_name("prediction").alias("predicted_class"),
        *split_into_class_columns("probability", "p"),
    )


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline and predict the class and class probabilities of each test connection."""
    return _predict_test_split(Tables(spark, data_dir), LogisticSettings())


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline and return the per-class coefficient of each standardized feature."""
    return _fit_classifier(Tables(spark, data_dir), LogisticSettings()).coefficients(
        spark
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-15 tree and predict the class and class probabilities of each test connection."""
    return _predict_test_split(Tables(spark, data_dir), TreeSettings())


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-15 tree and return its nodes as readable rules whose counts can be verified against the data."""
    return TreeSettings().rules(
        TrainingSet.unordered(Tables(spark, data_dir).usable_train)
    )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest and predict the class and class probabilities of each test connection."""
    return _predict_test_split(Tables(spark, data_dir), ForestSettings())


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest and return its top 20 features by Gini importance."""
    detector = _fit_classifier(Tables(spark, data_dir), ForestSettings())
    importances = importance.gini_importance(
        detector.preprocessor.to_table(spark), detector.forest.trees
    )
    return importance.top_features(importances)


def trained_forest_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest and rank its features by SHAP importance on the test split and by Gini importance."""
    tables = Tables(spark, data_dir)
    return explanations.compare_rankings(
        _fit_classifier(tables, ForestSettings()), filter_valid_records(tables.test)
    )


def fully_grown_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow 100 trees until no leaf can be split, save them as a detector, and return all their nodes."""
    return grow_full_forest(
        Tables(spark, data_dir).usable_train, new_scratch_path(spark, "detector")
    )


def trained_models_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the study's four classifiers and return the confusion matrix counts and ROC AUCs of each."""
    tables = Tables(spark, data_dir)
    return evaluate_all_models(
        tables.usable_train, tables.usable_test, new_scratch_path(spark, "evaluation")
    )


def retrain_on_new_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the detector with the new training captures and compare it with the deployed detector."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "retraining")
    load_captures(
        tables.read("capture_lines").where(F.col("split") == "train"),
        f"{scratch_dir}/lines",
        tables.taxonomy,
    )
    separate_connections(
        read_loaded(spark, f"{scratch_dir}/lines"),
        f"{scratch_dir}/rows",
        tables.taxonomy,
    )
    captured_df = OutputFolder(spark, f"{scratch_dir}/rows").current().read("clean")
    deployed = Detector.load(spark, data_dir)
    return retrain_detector(
        deployed,
        tables.usable_train,
        captured_df,
        tables.usable_test,
        f"{scratch_dir}/detector",
    )


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three baselines on the same features and compare them on the test split."""
    tables = Tables(spark, data_dir)
    return train_baselines(
        tables.usable_train, tables.usable_test, new_scratch_path(spark, "baselines")
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 16 forest hyperparameter combinations by 3-fold cross-validated weighted F1 on the full training split."""
    folds_df = stratified_folds(Tables(spark, data_dir).usable_train)
    return selection.grid_search(folds_df, Preprocessor.fit(folds_df))


def tune_and_refit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest on a fixed-size sample, refit the best model on all rows, then save and evaluate it."""
    tables = Tables(spark, data_dir)
    return tune_forest(
        tables.usable_train, tables.usable_test, new_scratch_path(spark, "tuned")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-tree forest's training and validation accuracy at different training set sizes."""
    train_df = Tables(spark, data_dir).usable_train
    return selection.learning_curve(train_df, Preprocessor.fit(train_df))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three baselines by stratified cross-validation, without using the test split."""
    return selection.cross_validate(Tables(spark, data_dir).usable_train)


def engineered_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic baseline and the forest with and without the engineered features."""
    tables = Tables(spark, data_dir)
    models = {
        name: selection.BASELINES[name]
        for name in (selection.LOGISTIC, selection.DEFAULT_FOREST)
    }
    return selection.feature_ablation(tables.usable_train, tables.usable_test, models)


def vector_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic baseline on a table of labelled embedding vectors."""
    labelled_df = Tables(spark, data_dir).finite_embeddings.where(F.isnotnull("label"))
    return selection.cross_validate_vectors(
        labelled_df, "vec_id", "embedding", EMBEDDING_DIM
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector, score live records with the reloaded model, and compare with the in-memory model."""
    tables = Tables(spark, data_dir)
    detector_dir = new_scratch_path(spark, "detector")
    in_memory_detector = train_detector(tables.usable_train, detector_dir)
    return score_beside_unsaved(
        detector_dir,
        in_memory_detector,
        tables.live,
        new_scratch_path(spark, "predictions"),
    )
