"""Streaming model monitoring: metrics, scaler statistics, feature drift and unseen categories."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsift.functions.numbers import constant_array, snap_to_zero
from netsift.functions.utc import utc_date
from netsift.models.preprocessor import Preprocessor
from netsift.operators.copies import drop_copies
from netsift.operators.encoding import unpivot_categories
from netsift.operators.metrics import (
    METRICS,
    confusion_marginals,
    parse_logged_predictions,
    metrics_of_margins,
)
from netsift.operators.moments import scaler_table, slot_moments
from netsift.operators.quality import filter_valid_records
from netsift.runtime import materialize, get_shuffle_partitions
from netsift.sources.outputs import OutputFolder
from netsift.streaming.sinks import (
    read_upsert_table,
    start_snapshot_stream,
    start_upsert_stream,
)

_DRIFT_KEY = ("seen_date", "feature")
_UNSEEN_KEY = ("column_name", "category")


def start_model_metrics(
    scores_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain cumulative metrics per model, comparing deduplicated scores with static, class-mapped ``labels_df``."""
    partitioned_labels_df = materialize(
        labels_df.select("conn_id", "y").repartition(
            get_shuffle_partitions(labels_df.sparkSession), "conn_id"
        )
    )
    predictions_df = drop_copies(
        parse_logged_predictions(scores_df), ["model", "conn_id"]
    ).join(partitioned_labels_df, "conn_id")
    return start_snapshot_stream(
        confusion_marginals(predictions_df),
        output_dir,
        "metrics",
        metrics_of_margins,
        every,
    )


def read_model_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest snapshot written by :func:`start_model_metrics`."""
    return (
        OutputFolder(spark, output_dir)
        .current()
        .read("metrics")
        .select("model", "n", *METRICS)
    )


def start_scaler_statistics(
    training_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the vocabulary, means and scales of all training rows so far. State is one row per feature."""
    return start_snapshot_stream(
        slot_moments(training_df), output_dir, "scaler", scaler_table, every
    )


def read_scaler_statistics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest snapshot written by :func:`start_scaler_statistics`."""
    return OutputFolder(spark, output_dir).current().read("scaler")


def start_feature_drift(
    preprocessor: Preprocessor,
    records_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each feature's mean per UTC day and its ``shift`` from the training mean, in units of the fitted scale."""
    preprocessor.check_input(records_df)
    deduplicated_df = drop_copies(
        filter_valid_records(records_df).where(F.isnotnull("seen_at"))
    )
    features = array_to_vector(preprocessor.unscaled().vector()).alias("features")
    daily_means_df = (
        deduplicated_df.select(utc_date("seen_at").alias("seen_date"), features)
        .groupBy("seen_date")
        .agg(F.count("*").alias("n"), Summarizer.mean(F.col("features")).alias("means"))
        .select(
            "seen_date",
            "n",
            F.posexplode(vector_to_array("means")).alias("position", "day_mean"),
        )
    )
    training_stats = [
        {"name": feature.name, "mean": feature.mean, "scale": feature.scale}
        for feature in preprocessor.features
    ]
    baseline = F.get(
        constant_array(
            training_stats, "struct<name: string, mean: double, scale: double>"
        ),
        "position",
    )
    shift = snap_to_zero(
        (F.col("day_mean") - baseline["mean"]) / baseline["scale"]
    ).alias("shift")
    drift_df = daily_means_df.select(
        "seen_date", baseline["name"].alias("feature"), "n", "day_mean", shift
    )
    return start_upsert_stream(drift_df, output_dir, _DRIFT_KEY, every)


def read_feature_drift(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current rows of the table written by :func:`start_feature_drift`."""
    return read_upsert_table(spark, output_dir, _DRIFT_KEY)


def start_unseen_categories(
    preprocessor: Preprocessor,
    records_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track categorical values that have no one-hot indicator, with record counts and first and last seen times."""
    indicator = F.concat_ws("_", "column_name", "category")
    is_known = F.array_contains(constant_array(preprocessor.names, "string"), indicator)
    unseen_df = unpivot_categories(records_df, ["record_id", "seen_at"]).where(
        ~is_known
    )
    category_stats_df = (
        drop_copies(unseen_df, ["record_id", "column_name"])
        .groupBy(*_UNSEEN_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    return start_upsert_stream(category_stats_df, output_dir, _UNSEEN_KEY, every)


def read_unseen_categories(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current rows of the table written by :func:`start_unseen_categories`."""
    return read_upsert_table(spark, output_dir, _UNSEEN_KEY)
