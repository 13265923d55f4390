"""Exactly-once sinks for Structured Streaming.

Each query stores its checkpoint and state under ``progress`` in its output directory, and publishes each micro-batch
as one version tagged with the batch ID. The tag keeps writes idempotent when Spark replays a batch after a restart.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsift.runtime import MAX_CODEGEN_METHOD_BYTES, HUGE_METHOD_LIMIT_KEY
from netsift.sources.outputs import OutputFolder
from netsift.sources.upserts import UpsertTable

# State holds every record's key, so store it in RocksDB rather than on the heap, and checkpoint only the changelog.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    HUGE_METHOD_LIMIT_KEY: MAX_CODEGEN_METHOD_BYTES,
}


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the session config when it starts."""
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, tag)`` for each batch not yet committed to ``output_dir``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all available data
    and stops.
    """
    spark = stream_df.sparkSession
    output = OutputFolder(spark, output_dir)

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:012d}"
        if output.has_tag(tag):
            # Evaluate the replayed batch anyway: stateful operators commit their state only if it is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, tag)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_idempotently)
        .trigger(**trigger)
    )
    with _apply_stream_defaults(spark):
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()


def start_snapshot_stream(
    aggregate_df: DataFrame,
    output_dir: str,
    table_name: str,
    finalize: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """After each batch, overwrite ``table_name`` with ``finalize`` applied to the full streaming aggregate.

    The query runs in complete output mode, so the aggregate should be small.
    """

    def write_snapshot(batch_df: DataFrame, tag: str) -> None:
        with OutputFolder(batch_df.sparkSession, output_dir).publish(tag) as version:
            version.write(table_name, finalize(batch_df))

    return start_stream(aggregate_df, output_dir, write_snapshot, "complete", every)


def _open_upsert_table(
    spark: SparkSession, output_dir: str, key_columns: Sequence[str]
) -> UpsertTable:
    return UpsertTable(
        OutputFolder(spark, output_dir), key_columns, newest_by=["batch"]
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    output_dir: str,
    key_columns: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a growing streaming aggregate into a table, writing only the rows that each batch changed."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        table = _open_upsert_table(batch_df.sparkSession, output_dir, key_columns)
        table.merge(tag, batch_df.withColumn("batch", F.lit(tag)))
        table.compact()

    return start_stream(aggregate_df, output_dir, upsert_batch, "update", every)


def read_upsert_table(
    spark: SparkSession, output_dir: str, key_columns: Sequence[str]
) -> DataFrame:
    """Read the current rows of a table written by :func:`start_upsert_stream`."""
    return _open_upsert_table(spark, output_dir, key_columns).read().drop("batch")
