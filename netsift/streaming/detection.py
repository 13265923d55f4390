"""Streaming classification and alert counts over deduplicated connection records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsift.functions.utc import utc_hour
from netsift.models.detector import Detector
from netsift.operators.copies import drop_copies
from netsift.operators.quality import filter_invalid_records, filter_valid_records
from netsift.schema import NORMAL_CODE
from netsift.sources.outputs import OutputFolder
from netsift.streaming.sinks import read_upsert_table, start_stream, start_upsert_stream

_ALERT_KEY = ("hour_start", "sensor", "predicted_class")


def start_scoring(
    detector: Detector, records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that scores valid records into ``predictions`` and appends invalid ones to ``quarantine``."""
    detector.preprocessor.check_input(records)

    def publish_batch(batch_df: DataFrame, tag: str) -> None:
        output = OutputFolder(batch_df.sparkSession, output_dir)
        batch_df.persist()
        try:
            scored_df = detector.classify(
                filter_valid_records(batch_df),
                ["record_id", "conn_id", "sensor", "seen_at"],
            )
            with output.publish(tag) as version:
                version.write(
                    "predictions", scored_df.drop("probability", "prediction")
                )
                version.write("quarantine", filter_invalid_records(batch_df))
        finally:
            batch_df.unpersist()
        output.compact()

    return start_stream(drop_copies(records), output_dir, publish_batch, every=every)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all predictions published by :func:`start_scoring`."""
    return OutputFolder(spark, output_dir).read_appended("predictions")


def start_alert_counts(
    detector: Detector, records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count predicted attacks per UTC hour, sensor and class. Late records update their event-time hour.

    Records are scored before deduplication, so only alerts are shuffled and kept in the state store.
    """
    timestamped_df = filter_valid_records(records).where(F.isnotnull("seen_at"))
    scored_df = detector.classify(timestamped_df, ["record_id", "sensor", "seen_at"])
    alerts_df = scored_df.where(F.col("prediction") != NORMAL_CODE).withColumn(
        "hour_start", utc_hour("seen_at")
    )
    counts_df = (
        drop_copies(alerts_df.select("record_id", *_ALERT_KEY, "confidence"))
        .groupBy(*_ALERT_KEY)
        .agg(
            F.count("*").alias("n_alerts"), F.max("confidence").alias("max_confidence")
        )
    )
    return start_upsert_stream(counts_df, output_dir, _ALERT_KEY, every)


def read_alert_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest alert counts published by :func:`start_alert_counts`."""
    return read_upsert_table(spark, output_dir, _ALERT_KEY)
