"""Scoring and explainability queries for the saved detector, whose tables are stored in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from netsift.models import explanations
from netsift.models.detector import FEATURES_TABLE, FOREST_TABLE, Detector
from netsift.models.importance import gini_importance
from netsift.operators.copies import drop_copies
from netsift.operators.metrics import class_report
from netsift.operators.quality import filter_valid_records
from netsift.plans.latest_predictions import (
    upsert_deliveries,
    split_into_daily_deliveries,
    prediction_table,
)
from netsift.plans.scoring import score_records
from netsift.runtime import new_scratch_path
from netsift.sources.tables import Tables


def score_new_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the live records, quarantining those that cannot be scored."""
    live_df = Tables(spark, data_dir).live
    return score_records(
        data_dir, live_df, new_scratch_path(spark, "predictions")
    ).drop("confidence")


def upsert_connection_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily batch and upsert it into a table of the latest prediction per connection."""
    live_df = Tables(spark, data_dir).live
    table = prediction_table(spark, new_scratch_path(spark, "latest"))
    upsert_deliveries(
        Detector.load(spark, data_dir),
        split_into_daily_deliveries(live_df) or {"empty": live_df},
        table,
    )
    return table.read()


def saved_forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's per-class metrics on the labelled test split."""
    predictions_df = Detector.load(spark, data_dir).classify(
        Tables(spark, data_dir).usable_test, ["y"]
    )
    return class_report(predictions_df, by=())


def saved_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the detector's features by mean decrease in Gini impurity."""
    tables = Tables(spark, data_dir)
    return gini_importance(tables.read(FEATURES_TABLE), tables.read(FOREST_TABLE))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for each test connection's five class probabilities."""
    return explanations.shapley_values(
        Detector.load(spark, data_dir),
        filter_valid_records(Tables(spark, data_dir).test),
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the detector's features by mean absolute SHAP value on the test split."""
    return explanations.shapley_importance(
        Detector.load(spark, data_dir),
        filter_valid_records(Tables(spark, data_dir).test),
    )


def shap_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SHAP feature importance on the larger training split, to within 5% or 0.0003."""
    train_df = filter_valid_records(Tables(spark, data_dir).train)
    return explanations.estimate_shapley_importance(
        Detector.load(spark, data_dir), train_df
    )


def shap_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features by SHAP contribution to the predicted class for each live traffic alert."""
    live_df = drop_copies(filter_valid_records(Tables(spark, data_dir).live))
    return explanations.alert_reasons(Detector.load(spark, data_dir), live_df)
