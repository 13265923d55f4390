"""Shard a corpus by content, so that identical byte windows are co-located in the same small collection.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing; Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor, and adjacent windows usually do too. A window whose anchor occurs in
only one document has no duplicate in another and is not shuffled. The rest are routed by the first text segment that
contains their anchor (its home segment), so a duplicated passage stays contiguous. Hash collisions only cause some
extra text to be shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from netsift.llm.arrays import (
    copy_byte_slices,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    find_run_boundaries,
    splitmix64_hash,
    to_list_array,
)
from netsift.operators.batches import register_pickle_by_value

_SEGMENT_BYTES = 512
_WINDOWS_PER_BATCH = 64 * _SEGMENT_BYTES
_SECTION_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15

_ANCHOR_REPORT_SCHEMA = "chunk bigint, bucket bigint, tags array<int>, stretches array<short>, n array<short>, shared array<boolean>"
_ROUTE_ASSIGNMENT_SCHEMA = "chunk bigint, bucket bigint, tags array<int>, homes array<int>, salt_bits array<byte>"
_FRAGMENT_SCHEMA = "route bigint, chunk bigint, doc_id bigint, positions array<bigint>, is_salted boolean, bytes binary"


@dataclass(frozen=True)
class Chunk:
    """Whole documents concatenated in a deterministic order."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Chunk":
        docs = docs.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
        return cls(
            docs["chunk"][0].as_py(),
            np.asarray(docs["doc_id"]),
            *flatten_bytes(docs["bytes"]),
        )

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class WindowRouter:
    """Route windows of ``window`` bytes, salting anchors seen more than ``hot_count`` times across several routes.

    An anchor consists of one of ``n_buckets`` buckets plus a 32-bit tag, so collisions stay rare at any corpus size.
    """

    window: int
    n_buckets: int
    hot_count: int

    def pieces(self, chunks: GroupedData) -> DataFrame:
        """Return candidate duplicate fragments with ``route``, ``chunk``, ``doc_id``, ``positions`` and ``bytes``.

        Identical windows have the same route unless their fragments are marked ``is_salted``. Each chunk reports an
        anchor once, regardless of how often it occurs there, and receives at most one route assignment for it.
        """
        register_pickle_by_value()
        reports = chunks.applyInArrow(
            lambda docs: self._report(Chunk.of(docs)), _ANCHOR_REPORT_SCHEMA
        )
        assignments = reports.groupBy("bucket").applyInArrow(
            lambda rows: self._answer(rows), _ROUTE_ASSIGNMENT_SCHEMA
        )
        cogrouped = chunks.cogroup(assignments.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda docs, rows: self._cut(Chunk.of(docs), rows), _FRAGMENT_SCHEMA
        )

    def _runs(
        self, chunk: Chunk
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return start, length, anchor and document index of each same-anchor run within a document and segment."""
        n_windows = max(0, len(chunk.data) - self.window + 1)
        is_start = np.zeros(len(chunk.data) + 1, dtype=bool)
        is_start[::_SEGMENT_BYTES] = is_start[chunk.offsets] = True
        is_start[np.maximum(chunk.offsets - self.window + 1, 0)] = True
        powers, inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_BATCH + self.window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        run_hashes = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
            min_hashes = self._least_hashes(
                chunk.data[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + self.window - 1
                ],
                powers,
                inverse_powers,
            )
            batch_is_start = is_start[batch_start : batch_start + len(min_hashes)]
            batch_is_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            run_hashes.append(min_hashes.compress(batch_is_start))
        starts = np.flatnonzero(is_start[:n_windows])
        anchors = (
            splitmix64_hash(np.concatenate(run_hashes)) % (self.n_buckets << 32)
        ).astype(np.int64)
        doc_idx = chunk.doc_at(starts)
        within_doc = starts + self.window <= chunk.offsets[doc_idx + 1]
        return (
            starts[within_doc],
            np.diff(starts, append=n_windows)[within_doc],
            anchors[within_doc],
            doc_idx[within_doc],
        )

    def _least_hashes(
        self, data: np.ndarray, powers: np.ndarray, inverse_powers: np.ndarray
    ) -> np.ndarray:
        """Return each window's minimum polynomial hash over its k-grams, where k is just over half the window size."""
        kgram_length = self.window * 9 // 16 or 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
        min_hashes = prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]
        min_hashes *= inverse_powers[: len(min_hashes)]
        span = 1
        kgrams_per_window = self.window - kgram_length + 1
        while step := min(span, kgrams_per_window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _report(self, chunk: Chunk) -> pa.Table:
        """List the chunk's distinct anchors by bucket, with first segment, run count and a multi-document flag."""
        starts, _, anchors, doc_idx = self._runs(chunk)
        order = np.argsort(anchors)
        bounds = find_run_boundaries(anchors[order])
        first_run = np.minimum.reduceat(order, bounds[:-1])
        last_run = np.maximum.reduceat(order, bounds[:-1])
        buckets = anchors[first_run] >> 32
        row_offsets = find_run_boundaries(buckets)
        list_columns = {
            "tags": anchors[first_run].astype(np.int32),
            "stretches": (starts[first_run] // _SEGMENT_BYTES).astype(np.int16),
            "n": np.minimum(np.diff(bounds), 2**15 - 1).astype(np.int16),
            "shared": doc_idx[first_run] != doc_idx[last_run],
        }
        key_columns = {
            "chunk": np.full(len(row_offsets) - 1, chunk.number),
            "bucket": buckets[row_offsets[:-1]],
        }
        return pa.table(
            key_columns
            | {
                name: to_list_array(values, row_offsets)
                for name, values in list_columns.items()
            }
        )

    def _answer(self, reports: pa.Table) -> pa.Table:
        """Assign routes to one bucket's anchors that occur in multiple documents, grouped by reporting chunk."""
        tags, tags_per_report = flatten_lists(reports["tags"])
        segments, counts, is_shared = (
            flatten_lists(reports[name])[0] for name in ("stretches", "n", "shared")
        )
        segment_ids = (
            np.repeat(reports["chunk"].to_numpy(), tags_per_report) << 16
        ) + segments
        order = np.argsort(tags)
        bounds = find_run_boundaries(tags[order])
        group_starts = bounds[:-1]
        n_chunks = np.diff(bounds)
        anchor_idx = np.empty(len(tags), np.intp)
        anchor_idx[order] = np.repeat(np.arange(len(group_starts)), n_chunks)
        candidate_idx = np.flatnonzero(is_shared | (n_chunks > 1)[anchor_idx])
        home_segments = np.minimum.reduceat(segment_ids[order], group_starts)[
            anchor_idx[candidate_idx]
        ]
        total_counts = np.add.reduceat(counts[order], group_starts, dtype=np.int64)[
            anchor_idx[candidate_idx]
        ]
        salt_bits = np.where(
            total_counts > self.hot_count,
            np.ceil(np.log2(total_counts / self.hot_count)) + 1,
            0,
        )
        list_columns = {
            "tags": tags[candidate_idx],
            "homes": splitmix64_hash(home_segments).astype(np.int32),
            "salt_bits": salt_bits.astype(np.int8),
        }
        row_offsets = np.searchsorted(
            candidate_idx, lengths_to_offsets(tags_per_report)
        )
        key_columns = {"chunk": reports["chunk"], "bucket": reports["bucket"]}
        return pa.table(
            key_columns
            | {
                name: to_list_array(values, row_offsets)
                for name, values in list_columns.items()
            }
        ).filter(np.diff(row_offsets) > 0)

    def _cut(self, chunk: Chunk, assignments: pa.Table) -> pa.Table:
        """Extract fragments for the runs that have a route assignment, merging adjacent runs with the same route."""
        runs = self._runs(chunk)
        tags, tags_per_assignment = flatten_lists(assignments["tags"])
        assigned_anchors = (
            np.repeat(assignments["bucket"].to_numpy(), tags_per_assignment) << 32
        ) + tags.astype(np.uint32)
        assignment_idx = np.asarray(
            pc.index_in(runs[2], pa.array(assigned_anchors)).fill_null(-1)
        )
        starts, lengths, _, doc_idx, assignment_idx = (
            column[assignment_idx >= 0] for column in (*runs, assignment_idx)
        )
        home_hashes, salt_bits = (
            flatten_lists(assignments[name])[0].astype(np.int64)[assignment_idx]
            for name in ("homes", "salt_bits")
        )
        section_ids = (
            (chunk.number << 32)
            + chunk.offsets[doc_idx]
            + (starts - chunk.offsets[doc_idx]) // _SECTION_BYTES
        )
        routes = (home_hashes << 32) + (
            splitmix64_hash(section_ids).astype(np.int64) & ((1 << salt_bits) - 1)
        )
        window_offsets = lengths_to_offsets(lengths)
        bounds = find_run_boundaries(
            routes, salt_bits > 0, starts - window_offsets[:-1]
        )
        first_run = bounds[:-1]
        sizes = np.diff(window_offsets[bounds]) + self.window - 1
        return pa.table(
            {
                "route": routes[first_run],
                "chunk": np.full(len(first_run), chunk.number),
                "doc_id": chunk.doc_ids[doc_idx[first_run]],
                "positions": to_list_array(starts[first_run], np.arange(len(bounds))),
                "is_salted": salt_bits[first_run] > 0,
                "bytes": copy_byte_slices(chunk.data, starts[first_run], sizes),
            }
        )
