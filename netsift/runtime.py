"""Cluster-safe helpers for scratch paths, checkpointing, bounded collects and broadcasts, and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
MAX_CODEGEN_METHOD_BYTES = 2750
_MIN_BYTES_PER_TASK = 100 * 2**10
_MAX_REPARTITION_BYTES_PER_CORE = 4 * 2**20
_MAX_SALTS = 256


def tune_session(spark: SparkSession) -> SparkSession:
    """Limit the method size for whole-stage codegen, unless the session already sets a limit.

    By default Spark fuses a scan of all features into one method that is JIT-compiled late or never, which is
    several times slower. The session's owner should call this; library jobs never change the session config.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, MAX_CODEGEN_METHOD_BYTES)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be accessible to every executor.

    It is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="netsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, so that its partitioning and row order survive executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpointed_df._own_files = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of :func:`materialize` results no longer in use. Raise for any other DataFrame."""
    for df in dfs:
        spark = df.sparkSession
        checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
            vars(df).pop("_own_files")
        )
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, this loses the partitioning, but it is compact, cheap to count and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_salt(df: DataFrame) -> Column:
    """Return a ``salt`` column, constant within each partition, for spreading large partial aggregates across tasks.

    When grouping by it, each task still builds one sketch per group, but the merge runs on many tasks even if
    there are few groups.
    """
    return (
        F.spark_partition_id()
        % min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    ).alias("salt")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise return it unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across cores before expensive per-row work. Other inputs are unchanged."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_partitions = min(cores, estimated_bytes // _MIN_BYTES_PER_TASK)
    if (
        estimated_bytes > cores * _MAX_REPARTITION_BYTES_PER_CORE
        or not 0 < len(df.inputFiles()) < n_partitions
    ):
        return df
    return df.repartition(n_partitions)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Apply ``func`` to each distinct item concurrently and return the results keyed by item."""
    unique_items = list(dict.fromkeys(items))
    return dict(
        zip(
            unique_items,
            run_concurrently(
                spark, [partial(func, item) for item in unique_items], max_workers
            ),
        )
    )
