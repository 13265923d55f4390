"""Exact deduplication against a persistent index of text digests, using only built-in Spark expressions.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct digests and
sort-merge anti-joined with the index, so the index is never shuffled and only new digests are appended.
"""

import hashlib
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.skew import salted_join
from netsift.llm.text import collapse_whitespace
from netsift.runtime import (
    get_shuffle_partitions,
    repartition_small_input,
    materialize_to_parquet,
)
from netsift.sources import files


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of the text with whitespace runs collapsed to one space. Null is treated as empty."""
    return F.unhex(F.sha2(collapse_whitespace(text), 256))


class DigestIndex:
    """An index mapping the ``digest`` of every text seen so far to ``keep_id``, the id of its canonical document.

    The index is stored under ``path`` and needs no persistent catalog. ``n_buckets`` applies only on creation and
    defaults to the session's number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        existing_dir = next(files.names_descending(spark, f"{path}/buckets-*"), None)
        self.n_buckets = (
            int(existing_dir.split("-")[1])
            if existing_dir
            else n_buckets or get_shuffle_partitions(spark)
        )
        location = f"{path}/buckets-{self.n_buckets}"
        if not existing_dir:
            files.create_text(spark, f"{location}/_CREATED", "")
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self.table)

    @property
    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the distinct digests not yet in the index, each with its smallest ``doc_id`` as ``keep_id``."""
        distinct_digests = digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        # Spark pushes an anti-join below a repartition, which would shuffle the index, but never below an aggregate
        # referenced in the join condition. This second aggregate blocks the pushdown without adding a shuffle.
        candidates = (
            self._in_buckets(distinct_digests)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"))
        )
        index = self.entries.hint("merge")
        return candidates.join(
            index,
            (candidates.digest == index.digest) & candidates.keep_id.isNotNull(),
            "left_anti",
        )

    def deduplicate(
        self, docs: DataFrame, increments: int = 1, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Index a batch and return ``doc_id``, the ``keep`` columns, ``digest``, ``keep_id``, ``group_size``, ``kept``.

        The canonical document for a text is the one with the smallest id in the first batch that contained it.
        ``group_size`` counts the rows with that text in this batch. Null texts are treated as empty, rows with a null
        id are dropped, and duplicate rows are counted and returned once per occurrence.

        This is idempotent: resubmitting a batch returns the same result and adds nothing, so a failed job can be
        rerun. A large backfill can be committed in several ``increments`` of ascending id, with the same result.
        """
        docs_with_id = repartition_small_input(docs.where(F.isnotnull("doc_id")))
        digests = materialize_to_parquet(
            docs_with_id.select("doc_id", *keep, text_digest("text").alias("digest"))
        )
        for increment in _split_by_id_range(digests, increments):
            self.unseen(increment).write.insertInto(self.table)
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = self._in_buckets(group_sizes).join(
            self.entries.hint("merge"), "digest"
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return salted_join(digests, groups, "digest", "doc_id").select(
            *digests.columns, "keep_id", "group_size", is_kept
        )

    def compact_into(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Compact the index into the new directory ``path``, with one sorted file per bucket, and return the copy.

        Every batch adds a file to each bucket, so compact periodically, and increase ``n_buckets`` once a bucket is
        too large for one task. The source index is not modified. Rerun to complete an interrupted compaction.
        """
        compacted = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        compacted.unseen(
            self.entries.withColumnRenamed("keep_id", "doc_id")
        ).write.insertInto(compacted.table)
        return compacted

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition to match the index bucketing, so joins run per bucket and appends write one file per bucket."""
        return df.repartition(self.n_buckets, "digest")


def _split_by_id_range(df: DataFrame, n_parts: int) -> list[DataFrame]:
    """Split the rows into consecutive ``doc_id`` ranges of roughly equal size."""
    if n_parts == 1:
        return [df]
    split_points = (
        df.select(
            F.percentile_approx("doc_id", [i / n_parts for i in range(1, n_parts)])
        ).first()[0]
        or []
    )
    bound_filters = [
        F.lit(False),
        *[F.col("doc_id") <= point for point in split_points],
        F.lit(True),
    ]
    return [df.where(upper & ~lower) for lower, upper in pairwise(bound_filters)]
