"""Stream CSV capture files from a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netsift.functions.classes import DEFAULT_TAXONOMY, Taxonomy
from netsift.plans.ingest import load_captures
from netsift.sources.csv_files import capture_blocks, number_lines
from netsift.streaming.sinks import start_stream


def start_capture_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    files_per_batch: int = 10_000,
    every: str | None = None,
    file_id: Column | None = None,
) -> StreamingQuery:
    """Start a stream that ingests each file under ``landing_dir/split=NAME/`` exactly once.

    Files must be complete when they appear in the directory.
    The output is the table written by :func:`load_captures`; read it with ``read_loaded`` and ``read_rejected``.
    Files are identified by their path, unless ``file_id`` derives another ID from that column.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        load_captures(number_lines(batch_df), output_dir, taxonomy, tag)

    blocks_df = capture_blocks(
        spark, landing_dir, {"maxFilesPerTrigger": files_per_batch}
    )
    if file_id is not None:
        blocks_df = blocks_df.withColumn("file_id", file_id)
    return start_stream(blocks_df, output_dir, write_batch, every=every)
