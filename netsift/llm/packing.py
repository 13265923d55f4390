"""Pack documents by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder into power-of-two chunks, longest first. Every
chunk is its own training sequence, so no sequence crosses a document boundary or needs padding. Chunks are bucketed by
length, and each bucket is split into batches with the same number of tokens.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.arrays import to_binary_array, lengths_to_offsets, slice_texts_by_size
from netsift.llm.skew import with_cumulative_offsets
from netsift.llm.tokenizer import BatchEncoder, read_vocabulary
from netsift.operators.batches import Batches, map_batches
from netsift.runtime import repartition_small_input, materialize_to_parquet

_TEXT_BYTES_PER_BATCH = 4 * 2**20


def decompose_documents(
    docs: DataFrame,
    max_length: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 bytes).

    ``end_id`` is appended to each document's tokens, so a null or empty text produces one chunk of length 1. Duplicate
    rows and rows with a null id are packed like any other row. Chunking requires no shuffle.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("the longest sequence must be a power of two")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def tokenize_and_chunk(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(vocabulary.value)
            for row_slice in slice_texts_by_size(batch["text"], _TEXT_BYTES_PER_BATCH):
                token_ids, token_counts = encoder.encode(batch["text"][row_slice])
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    np.insert(token_ids, np.cumsum(token_counts), end_id),
                    token_counts + 1,
                    max_length,
                )

    texts = repartition_small_input(docs).select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    chunks_per_size = token_counts[:, None] // chunk_sizes
    chunks_per_size[:, 1:] &= 1
    lengths = np.repeat(
        np.tile(chunk_sizes, len(token_counts)), chunks_per_size.ravel()
    )
    doc_idx = np.repeat(np.arange(len(token_counts)), chunks_per_size.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_idx],
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "ids": to_binary_array(token_ids.astype("<u4").view(np.uint8), 4 * offsets),
        }
    )


def bucket_by_length(
    chunks: DataFrame, batch_tokens: int = 2**19, seed: int = 42
) -> DataFrame:
    """Add ``bucket`` (log2 of the length), ``sequence_id`` and the per-bucket ``batch`` number to each chunk.

    Sequence ids are contiguous from 0, ordered by bucket (shortest first) and in seeded random order within a bucket.
    Every batch except the last in each bucket contains ``batch_tokens`` tokens. All input columns are carried through
    the shuffle, so drop ``ids`` first if it is not needed.
    """
    bucketed = materialize_to_parquet(
        chunks.withColumn("bucket", F.bit_count(F.col("length") - 1))
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    bucket_offsets = lengths_to_offsets(
        [bucket_sizes.get(bucket, 0) for bucket in range(max(bucket_sizes, default=0))]
    )
    ranked = with_cumulative_offsets(
        bucketed, "rank", F.lit(1), "bucket", ["doc_id", "start", "doc_tokens"], seed
    )
    return ranked.select(
        *bucketed.columns,
        (F.get(F.lit(bucket_offsets.tolist()), "bucket") + F.col("rank")).alias(
            "sequence_id"
        ),
        F.expr(f"rank * length div {batch_tokens}").alias("batch"),
    )
