"""Streaming jobs that process all available input files, then stop and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from netsift.models.detector import Detector, load_preprocessor
from netsift.operators.labelling import filter_usable_rows
from netsift.runtime import new_scratch_path
from netsift.schema import LABELLED_SCHEMA, LIVE_SCHEMA, SCORE_SCHEMA
from netsift.sources.tables import Tables
from netsift.streaming import detection, monitoring


def _read_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("live_connections", LIVE_SCHEMA)


def stream_score_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live records with the saved detector, writing each prediction exactly once."""
    detector = Detector.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "predictions")
    detection.start_scoring(
        detector, _read_live_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return detection.read_predictions(spark, output_dir)


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted attacks per hour, sensor and class."""
    detector = Detector.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "alerts")
    detection.start_alert_counts(
        detector, _read_live_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return detection.read_alert_counts(spark, output_dir)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's accuracy and weighted precision, recall and F1."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "metrics")
    scores_df = tables.stream("model_scores", SCORE_SCHEMA)
    monitoring.start_model_metrics(
        scores_df, tables.mapped_test, output_dir
    ).awaitTermination()
    return monitoring.read_model_metrics(spark, output_dir)


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vocabulary and scaler statistics without rereading earlier training rows."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "scaler")
    usable_df = filter_usable_rows(
        tables.stream("train_connections", LABELLED_SCHEMA), tables.taxonomy
    )
    monitoring.start_scaler_statistics(usable_df, output_dir).awaitTermination()
    return monitoring.read_scaler_statistics(spark, output_dir)


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily feature drift in live traffic against the saved detector's training statistics."""
    preprocessor = load_preprocessor(spark, data_dir)
    output_dir = new_scratch_path(spark, "drift")
    monitoring.start_feature_drift(
        preprocessor, _read_live_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return monitoring.read_feature_drift(spark, output_dir)


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track protocols, services and flags that the saved detector ignores because they are out of vocabulary."""
    preprocessor = load_preprocessor(spark, data_dir)
    output_dir = new_scratch_path(spark, "unseen")
    monitoring.start_unseen_categories(
        preprocessor, _read_live_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return monitoring.read_unseen_categories(spark, output_dir)
