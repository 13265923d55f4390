"""Queries that evaluate logged model scores against the labelled test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.models.selection import TUNED_FOREST, tuned_parameters
from netsift.models.trees import ForestSettings
from netsift.operators import encoding, labelling, metrics, roc
from netsift.plans.evaluation import (
    headline_figures,
    publish_evaluation,
    publish_summary,
)
from netsift.runtime import materialize, new_scratch_path
from netsift.sources.tables import Tables


def _load_predicted_cases(tables: Tables) -> DataFrame:
    return metrics.join_predictions_with_truth(
        tables.read("model_scores"), tables.mapped_test
    )


def _load_scored_cases(tables: Tables) -> DataFrame:
    return metrics.join_scores_with_truth(
        tables.read("model_scores"), tables.mapped_test
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged class probabilities to class codes and class names."""
    return metrics.decode_predictions(Tables(spark, data_dir).read("model_scores"))


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the test labels into one-vs-rest indicators."""
    return labelling.one_vs_rest(Tables(spark, data_dir).mapped_test)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models by accuracy and weighted precision, recall and F1, flagging the tuned forest."""
    return metrics.model_comparison(
        _load_predicted_cases(Tables(spark, data_dir)), TUNED_FOREST
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each model."""
    return metrics.confusion_matrix(_load_predicted_cases(Tables(spark, data_dir)))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class."""
    return metrics.class_report(_load_predicted_cases(Tables(spark, data_dir)))


def attack_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's recall per raw attack type, including types unseen in training."""
    tables = Tables(spark, data_dir)
    return metrics.attack_type_detection(
        _load_predicted_cases(tables), tables.mapped_train
    )


def service_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false alarm and miss rates per model and service."""
    return metrics.error_rates(
        _load_predicted_cases(Tables(spark, data_dir)), ["model", "service"]
    )


def difficulty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy by difficulty, to check whether easy rows inflate its score."""
    return metrics.accuracy_by_difficulty(
        _load_predicted_cases(Tables(spark, data_dir))
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned forest with every other model, using McNemar's test to assess significance."""
    return metrics.mcnemar_comparison(
        _load_predicted_cases(Tables(spark, data_dir)), TUNED_FOREST
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC points for each model and class."""
    return roc.roc_points(roc.rank_scores(_load_scored_cases(Tables(spark, data_dir))))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and class, and each model's mean AUC."""
    return roc.roc_areas(roc.rank_scores(_load_scored_cases(Tables(spark, data_dir))))


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ROC curve with 101 points for plotting, regardless of input size."""
    return roc.approximate_points(_load_scored_cases(Tables(spark, data_dir)))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.001, without ranking the scores."""
    return roc.approximate_areas(_load_scored_cases(Tables(spark, data_dir)))


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold per model and attack class that maximizes recall at a false positive rate of at most 1%."""
    return roc.alert_thresholds(
        roc.rank_scores(
            _load_scored_cases(Tables(spark, data_dir)), only=roc.ATTACK_CLASSES
        )
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the evaluation tables and return the tuned forest's per-class metrics."""
    return publish_evaluation(
        _load_scored_cases(Tables(spark, data_dir)),
        new_scratch_path(spark, "evaluation"),
    )


def results_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model metrics to a single JSON summary and read it back."""
    cases_df = _load_scored_cases(Tables(spark, data_dir))
    return publish_summary(
        cases_df, new_scratch_path(spark, "summary"), tuned_parameters(ForestSettings())
    )


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's KPIs: the tuned forest's metrics, the feature count and the record counts."""
    tables = Tables(spark, data_dir)
    tuned_cases_df = materialize(
        _load_scored_cases(tables).where(F.col("model") == TUNED_FOREST)
    )
    return headline_figures(
        metrics.weighted_metrics(tuned_cases_df, by=()),
        roc.roc_areas(roc.rank_scores(tuned_cases_df)),
        encoding.feature_count(tables.usable_train),
        tables.mapped_train.agg(F.count("*").alias("n_train")),
        tables.mapped_test.agg(F.count("*").alias("n_test")),
    )
