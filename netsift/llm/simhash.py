"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within distance ``d`` differ by at most ``d // m`` bits in one of their ``m`` segments. Each segment has
a hash table; a fingerprint probes the Hamming ball of that radius in each, and matches are verified on all 64 bits.
The search is exact.
"""

import string
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsift.functions.numbers import constant_array
from netsift.llm.arrays import flatten_lists, slice_by_size
from netsift.llm.components import connected_components
from netsift.llm.skew import salted_join
from netsift.llm.text import split_words
from netsift.llm.tiles import PairPredicate, compare_tiles, assign_to_tiles
from netsift.operators.batches import Batches, map_batches
from netsift.runtime import repartition_small_input, materialize_to_parquet

_HASHES_PER_BATCH = 2**18


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    The fingerprint is a signed integer. Only A to Z are lowercased. A text with too few words forms a single shingle;
    a null text or one without words gets fingerprint 0.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(tokens, start, shingle_words))
            ),
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "fingerprint", _majority_bits(batch["hashes"])
            ).drop_columns("hashes")

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # Passing the words through a one-element array binds them to a variable, so the text is split only once.
    hashed = repartition_small_input(docs).select(
        *keep,
        F.transform(F.array(split_words(lowercased)), hash_shingles)[0].alias("hashes")
    )
    return map_batches(
        hashed,
        add_fingerprints,
        StructType(hashed.schema.fields[:-1]).add("fingerprint", "long"),
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for row_slice in slice_by_size(
        np.asarray(hash_lists.value_lengths()) + 256, _HASHES_PER_BATCH
    ):
        hashes, lengths = flatten_lists(hash_lists[row_slice])
        bin_offsets = np.repeat(256 * np.arange(len(lengths)), lengths)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(lengths)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        fingerprints[row_slice] = np.packbits(
            2 * np.hstack(bit_counts) > lengths[:, None]
        ).view(np.int64)
    return pa.array(fingerprints)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_segments: int = 2,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document: ``doc_id``, the ``keep`` columns, ``fingerprint`` and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``; ``component_id`` is the smallest id in
    the connected component. Null texts and texts without words have fingerprint 0 and match like any other. Rows with
    a null id are dropped, and duplicate input rows are preserved in the output.
    """
    fingerprints = materialize_to_parquet(
        compute_fingerprints(
            docs.where(F.isnotnull("doc_id")), shingle_words, ["doc_id", *keep]
        )
    )
    return group_fingerprints(fingerprints, max_distance, n_segments)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    block_size: int = 128,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. Segments work best with about log2(rows) bits; fewer segments
    mean more probes, and more segments mean larger buckets.
    """
    representatives = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("member"))
    )
    tiles = assign_to_tiles(
        _build_index_entries(representatives, max_distance, n_segments), block_size
    )

    def make_distance_predicate(batch: pa.RecordBatch) -> PairPredicate:
        bits = np.asarray(batch["fingerprint"]).view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left] ^ bits[right])
            <= max_distance
        )

    roots = connected_components(
        compare_tiles(tiles, make_distance_predicate).select("member", "root")
    )
    # Force a sort-merge join: ids compress so well on disk that Spark would try to broadcast millions of them.
    with_roots = representatives.join(
        roots.withColumnRenamed("node", "member").hint("merge"), "member", "left"
    )
    components = with_roots.select(
        "fingerprint", F.coalesce("root", "member").alias("component_id")
    )
    return salted_join(fingerprints, components, "fingerprint", "doc_id").select(
        *fingerprints.columns, "component_id"
    )


def _build_index_entries(
    representatives: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Emit a stored entry for each fingerprint segment, and probe entries for the Hamming ball around it."""
    if n_segments < 2 or 64 % n_segments:
        raise ValueError("the number of segments must be at least 2 and divide 64")
    segment_bits = 64 // n_segments
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for radius in range(max_distance // n_segments + 1)
        for flipped_bits in combinations(range(segment_bits), radius)
    ]
    segments = [
        F.shiftright("fingerprint", segment_bits * i).bitwiseAND(2**segment_bits - 1)
        for i in range(n_segments)
    ]
    segment_rows = representatives.select(
        "*", F.posexplode(F.array(*segments)).alias("table_no", "segment")
    )
    probes = segment_rows.withColumn(
        "flip", F.explode(constant_array(flip_masks, "bigint"))
    )
    probe_key = F.col("segment").bitwiseXOR(F.col("flip"))
    # Matching is symmetric, so only the larger of two different segments needs to probe for the other.
    return probes.where(probe_key <= F.col("segment")).select(
        (F.col("table_no").cast("bigint") * 2**segment_bits + probe_key).alias(
            "bucket"
        ),
        (F.col("flip") == 0).alias("is_stored"),
        "member",
        "fingerprint",
    )
