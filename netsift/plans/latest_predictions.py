"""Maintain a table of the latest prediction per connection by upserting each delivery (a batch of records)."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.utc import utc_date
from netsift.models.detector import Detector
from netsift.operators.quality import filter_invalid_records, filter_valid_records
from netsift.runtime import collect_bounded, run_concurrently, new_scratch_path
from netsift.sources.outputs import OutputFolder, TableFolder
from netsift.sources.upserts import UpsertTable

MAX_BACKFILL_DAYS = 100_000


def prediction_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the table that keeps each connection's latest record by ``seen_at``, then highest ``record_id``."""
    return UpsertTable(
        OutputFolder(spark, table_dir),
        key=["conn_id"],
        newest_by=["seen_at", "record_id"],
    )


def upsert_deliveries(
    detector: Detector, deliveries: Mapping[str, DataFrame], table: UpsertTable
) -> None:
    """Score each named delivery separately and upsert it into the table, writing invalid records to ``quarantine``.

    Each merge is atomic and idempotent: names that were already applied are skipped. Delivery order does not
    matter, so all deliveries can safely be replayed after an interruption.
    """

    def upsert_delivery(name: str, records: DataFrame) -> None:
        classified = detector.classify(
            filter_valid_records(records), ["conn_id", "record_id", "seen_at"]
        )
        table.merge(
            name,
            classified.drop("probability", "prediction"),
            quarantine=filter_invalid_records(records),
        )

    run_concurrently(
        table.output.spark,
        [partial(upsert_delivery, *delivery) for delivery in deliveries.items()],
    )
    table.compact()


def read_quarantine(table: UpsertTable) -> DataFrame:
    """Read the deduplicated invalid records from all deliveries."""
    return table.output.read_appended("quarantine").distinct()


def split_into_daily_deliveries(records: DataFrame) -> dict[str, DataFrame]:
    """Split a backlog into one delivery per UTC date of ``received_at``.

    Each delivery is named by its date and a checksum of its record IDs, so a replayed day is reapplied only if its
    IDs changed. The backlog is first staged partitioned by day, so it is scanned once however many days it spans.
    """
    staging = TableFolder(
        records.sparkSession, new_scratch_path(records.sparkSession, "backlog")
    )
    by_day = staging.write(
        "records", records.withColumn("day", utc_date("received_at")), "day"
    )
    checksums = by_day.groupBy("day").agg(
        F.sum(F.xxhash64("record_id").cast("decimal(20)"))
    )
    return {
        f"{day}-{int(checksum) % 2**64:016x}": by_day.where(F.col("day") == day).drop(
            "day"
        )
        for day, checksum in sorted(
            collect_bounded(checksums, MAX_BACKFILL_DAYS, "days of deliveries")
        )
    }
