"""Deduplicate substrings across documents with a suffix array, keeping the earliest document's occurrences.

The corpus is sharded by content (:mod:`netsift.llm.anchors`), and each shard is indexed column by column
(:mod:`netsift.llm.bwt`). Adjacent suffixes whose common prefix is at least one window long start the same window,
which is kept in the document with the smallest id. Very frequent text is first deduplicated in salted partitions;
only the windows that survive are indexed again in a second, unsalted pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.anchors import Chunk, WindowRouter
from netsift.llm.arrays import (
    copy_byte_slices,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_boundaries,
    to_list_array,
    rebatch_by_group,
)
from netsift.llm.bwt import MAX_STRING_BYTES, build_collection_index
from netsift.llm.text import null_to_empty
from netsift.operators.batches import Batches, map_batches
from netsift.runtime import new_scratch_path

_SHARD_BYTES = 2**20
_WINDOWS_PER_STRING = 64

# Rows with null ``bytes`` are resolved: remove ``length`` bytes at each position + ``shift``. Other rows are pending.
_REMOVAL_SCHEMA = "chunk bigint, doc_id bigint, positions array<bigint>, shift bigint, length bigint, bytes binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint, end:bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = 50,
    chunk_bytes: int = 4 * 2**20,
    hot_count: int = 1024,
    work_dir: str | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window_bytes`` bytes that also occurs in a
    document with a smaller id. Matching uses the original input, so repeats within a document are kept, and a removed
    span may split a character. Null text is treated as empty. Rows with a null id are dropped; rows with the same id
    are not deduplicated against each other.

    Tasks process texts in chunks of about ``chunk_bytes`` and salt passages seen more than ``hot_count`` times; neither
    affects the result. Sequential scratch files go under ``work_dir``, by default in the shared checkpoint directory.
    """
    if not 1 <= window_bytes <= MAX_STRING_BYTES - _WINDOWS_PER_STRING + 1:
        raise ValueError(
            f"a window has 1 to {MAX_STRING_BYTES - _WINDOWS_PER_STRING + 1} bytes"
        )
    spark = docs.sparkSession
    text_bytes = null_to_empty("text").cast("binary").alias("bytes")
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), text_bytes
    )
    n_bytes = texts.select(F.sum(F.length("bytes"))).first()[0] or 0
    n_chunks = max(n_bytes // chunk_bytes, 2 * spark.sparkContext.defaultParallelism)
    # Shuffle the texts once; all three steps that need them reuse the shuffle output.
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks))
    ).groupBy("chunk")

    detector = _RepeatDetector(
        window_bytes, work_dir or new_scratch_path(spark, "transforms")
    )
    first_pass = detector.apply(
        WindowRouter(window_bytes, n_chunks, hot_count).pieces(chunks)
    )
    partition_key = F.when(
        F.isnull("bytes"), F.xxhash64("chunk", "positions")
    ).otherwise(F.xxhash64("bytes"))
    resolved = detector.apply(
        first_pass.withColumns({"route": partition_key, "is_salted": F.lit(False)})
    )
    removals = resolved.select("chunk", "positions", "shift", "length").groupBy("chunk")
    return chunks.cogroup(removals).applyInArrow(
        lambda rows, spans: _remove_spans(Chunk.of(rows), spans), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _RepeatDetector:
    window: int
    work_folder: str

    def apply(self, segments: DataFrame) -> DataFrame:
        """Detect repeats shard by shard, keeping each ``route`` within one shard. Resolved rows pass through."""

        def detect_repeats(batches: Batches) -> Batches:
            for batch in rebatch_by_group(batches, ["route"], _SHARD_BYTES):
                if batch["bytes"].null_count:
                    yield batch.filter(batch["bytes"].is_null()).drop_columns(
                        ["route", "is_salted"]
                    )
                    batch = batch.filter(batch["bytes"].is_valid())
                bounds = find_run_boundaries(np.asarray(batch["route"]))
                for route_slice in slice_by_size(
                    np.diff(flatten_bytes(batch["bytes"])[1][bounds]), _SHARD_BYTES
                ):
                    yield from self._verdicts(
                        batch[bounds[route_slice.start] : bounds[route_slice.stop]]
                    )

        return map_batches(
            segments.repartition("route").sortWithinPartitions("route"),
            detect_repeats,
            _REMOVAL_SCHEMA,
        )

    def _verdicts(self, shard: pa.RecordBatch) -> Batches:
        encoded = shard["bytes"].dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        segment_idx = np.asarray(encoded.indices)
        n_windows = np.diff(offsets)[segment_idx] - self.window + 1
        row_idx = np.repeat(np.arange(len(shard)), n_windows)
        shift = concat_ranges(0, n_windows)
        window_starts = offsets[segment_idx][row_idx] + shift
        interval_id = self._intervals(data, offsets)[window_starts]
        doc_id = np.asarray(shard["doc_id"])[row_idx]
        min_doc_id = np.full(interval_id.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, interval_id, doc_id)
        is_repeat = min_doc_id[interval_id] < doc_id

        bounds = find_run_boundaries(row_idx, is_repeat)
        run_starts, n_repeats = (
            bounds[:-1][is_repeat[bounds[:-1]]],
            np.diff(bounds)[is_repeat[bounds[:-1]]],
        )
        resolved = {
            name: shard[name].take(row_idx[run_starts])
            for name in ("chunk", "doc_id", "positions")
        }
        extents = {"shift": shift[run_starts], "length": n_repeats + self.window - 1}
        yield pa.record_batch(
            resolved | extents | {"bytes": pa.nulls(len(run_starts), pa.binary())}
        )

        # Forward each distinct surviving window of a salted partition once per chunk, with all its positions there.
        survivors = np.flatnonzero(~is_repeat & np.asarray(shard["is_salted"])[row_idx])
        if len(survivors):
            chunk_id = np.asarray(shard["chunk"])
            survivors = survivors[
                np.lexsort([chunk_id[row_idx[survivors]], interval_id[survivors]])
            ]
            bounds = find_run_boundaries(
                interval_id[survivors], chunk_id[row_idx[survivors]]
            )
            run_starts = survivors[bounds[:-1]]
            positions = to_list_array(
                flatten_lists(shard["positions"])[0][row_idx[survivors]]
                + shift[survivors],
                bounds,
            )
            yield pa.record_batch(
                {
                    "chunk": chunk_id[row_idx[run_starts]],
                    "doc_id": doc_id[run_starts],
                    "positions": positions,
                }
                | dict.fromkeys(extents, pa.nulls(len(run_starts), pa.int64()))
                | {
                    "bytes": copy_byte_slices(
                        data, window_starts[run_starts], self.window
                    )
                }
            )

    def _intervals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the suffix-array interval id of the window at each window start position.

        Index construction makes one pass per column, so long segments are split into short strings that overlap enough
        to cover every window.
        """
        n_strings = (np.diff(offsets) - self.window) // _WINDOWS_PER_STRING + 1
        starts = (
            np.repeat(offsets[:-1], n_strings)
            + concat_ranges(0, n_strings) * _WINDOWS_PER_STRING
        )
        lengths = np.minimum(
            np.repeat(offsets[1:], n_strings) - starts,
            _WINDOWS_PER_STRING + self.window - 1,
        )
        index = build_collection_index(data, starts, lengths, self.work_folder)
        has_full_window = index.lengths >= self.window
        interval_ids = np.empty(len(data), np.int32)
        interval_ids[index.positions[has_full_window]] = np.cumsum(
            index.lcp[has_full_window] < self.window
        )
        return interval_ids


def _remove_spans(chunk: Chunk, removals: pa.Table) -> pa.Table:
    positions, position_counts = flatten_lists(removals["positions"])
    starts = positions + np.repeat(removals["shift"].to_numpy(), position_counts)
    coverage_delta = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(coverage_delta, starts, np.int32(1))
    np.add.at(
        coverage_delta,
        starts + np.repeat(removals["length"].to_numpy(), position_counts),
        np.int32(-1),
    )
    is_removed = np.cumsum(coverage_delta[:-1], dtype=np.int32) > 0
    bounds = np.union1d(find_run_boundaries(is_removed), chunk.offsets)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    doc_start = chunk.offsets[chunk.doc_at(starts)]
    span_offsets = np.searchsorted(starts, chunk.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - doc_start, ends - doc_start], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_bytes": np.diff(chunk.offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                chunk.data[~is_removed],
                chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
