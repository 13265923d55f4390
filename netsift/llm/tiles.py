"""Exact pairwise comparison within hash buckets of any size, without emitting the pairs.

Each bucket is split into blocks, and each pair of blocks forms a tile that any task can process. Tasks compare pairs
in memory and return one row per member: its local match count and the smallest member of its local component.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.arrays import (
    slice_by_size,
    concat_ranges,
    find_run_boundaries,
    rebatch_by_group,
)
from netsift.llm.skew import salted_join
from netsift.operators.batches import Batches, map_batches

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TILE_KEYS = ("bucket", "low_block", "high_block")
_PAIRS_PER_BATCH = 2**15
_BATCH_BYTES = 2**20


def assign_to_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry to the tiles in which it must be compared.

    Entries have integer ``bucket`` and ``member`` columns and an ``is_stored`` flag. A stored entry is compared with
    all others in its bucket, and a probe entry only with the stored ones. Entries with no comparisons are dropped.
    """
    n_stored = F.count_if("is_stored")
    n_entries = F.count("*")
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(n_stored / block_size).alias("stored_blocks"),
        F.ceil((n_entries - n_stored) / block_size).alias("probe_blocks"),
        ((n_stored > 0) & (n_entries > 1)).alias("has_pairs"),
    )
    joined = salted_join(
        entries,
        block_counts.where("has_pairs").drop("has_pairs"),
        "bucket",
        "member",
        "inner",
    )
    stored_blocks = F.col("stored_blocks")
    probe_blocks = F.col("probe_blocks")
    entry_hash = F.xxhash64("member", "bucket")
    is_stored = F.col("is_stored")
    block = F.when(is_stored, F.pmod(entry_hash, stored_blocks)).otherwise(
        stored_blocks + F.pmod(entry_hash, probe_blocks)
    )
    max_partner_block = (
        F.when(is_stored, stored_blocks + probe_blocks).otherwise(stored_blocks) - 1
    )
    replicated = joined.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), max_partner_block)).alias("partner"),
    )
    return replicated.select(
        *entries.drop("is_stored").columns,
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
        (F.col("block") > F.col("partner")).alias("in_high_block"),
    )


def compare_tiles(
    tiles: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Compare all pairs in each tile; return ``member``, ``root`` and ``n_links``, possibly several rows per member.

    ``make_predicate(batch)`` returns a function that maps two arrays of row indices to a mask of matching pairs. Each
    match adds the other row's ``weight`` to ``n_links``, or 1 if that column is absent. The ``(member, root)`` edges
    form the same connected components as the matching pairs.
    """

    def compare_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, _TILE_KEYS, _BATCH_BYTES):
            yield _summarize_links(batch, make_predicate(batch))

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "in_high_block"
    )
    return map_batches(
        sorted_tiles, compare_batches, "member bigint, root bigint, n_links bigint"
    )


def _generate_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs: low block against high block, or each row against the later rows of a diagonal tile."""
    bucket, low_block, high_block = (np.asarray(batch[name]) for name in _TILE_KEYS)
    in_high_block = np.asarray(batch["in_high_block"])
    bounds = find_run_boundaries(bucket, low_block, high_block)
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    high_block_size = np.repeat(
        np.add.reduceat(in_high_block, bounds[:-1], dtype=np.int64), np.diff(bounds)
    )
    row_idx = np.arange(len(batch))
    n_pairs = np.where(
        low_block == high_block,
        tile_end - row_idx - 1,
        high_block_size * ~in_high_block,
    )
    for row_slice in slice_by_size(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[row_slice], n_pairs[row_slice]), concat_ranges(
            tile_end[row_slice] - n_pairs[row_slice], n_pairs[row_slice]
        )


def _summarize_links(batch: pa.RecordBatch, predicate: PairPredicate) -> pa.RecordBatch:
    members, node_idx = np.unique(
        np.asarray(batch["member"]).astype(np.int64), return_inverse=True
    )
    weight = (
        np.asarray(batch["weight"])
        if "weight" in batch.schema.names
        else np.ones(len(batch), np.int64)
    )
    root = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for left, right in _generate_pairs(batch):
        is_match = predicate(left, right)
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, node_idx[left], weight[right])
        np.add.at(n_links, node_idx[right], weight[left])
        root = _merge_components(root, node_idx[left], node_idx[right])
    has_links = n_links > 0
    return pa.record_batch(
        {
            "member": members[has_links],
            "root": members[root[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root, the smallest node in its component."""
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
