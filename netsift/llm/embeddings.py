"""Near-duplicate detection for embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with cosine similarity of at least ``c`` lie within ``sqrt(2 - 2c)`` of each other. Each hash table
quantizes several Gaussian projections; vectors that match on all of them share a bucket and get an exact cosine check.
There are therefore no false positives, and the number of tables controls the false negative rate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.arrays import flatten_lists, concat_ranges
from netsift.llm.components import connected_components
from netsift.llm.skew import salted_join
from netsift.llm.tiles import PairPredicate, compare_tiles, assign_to_tiles
from netsift.operators.batches import make_arrow_udf
from netsift.runtime import materialize_to_parquet

_BUCKET_WIDTH_IN_RADII = 5
_MIN_RADIUS = 0.01
_MIN_PROJECTIONS = 8
_VALUES_PER_BATCH = 2**18


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at the given distance collide under a single projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class HashTables:
    """``n_tables`` LSH tables, each keyed by ``n_projections`` projections quantized into bins of size ``width``."""

    n_tables: int
    n_projections: int
    width: float
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to make random collisions rare, and enough tables to meet ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS)
        width = _BUCKET_WIDTH_IN_RADII * radius
        random_collision_prob = collision_probability(math.sqrt(2), width)
        n_projections = max(
            _MIN_PROJECTIONS,
            math.ceil(math.log(n_vectors + 1) / -math.log(random_collision_prob)),
        )
        recall_per_table = collision_probability(radius, width) ** n_projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-recall_per_table)),
            n_projections,
            width,
            seed,
        )

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's hash key for every table."""
        matrix, norms = _to_scaled_matrix(vectors)
        n_hashes = self.n_tables * self.n_projections
        rng = np.random.default_rng(self.seed)
        offsets = rng.random(n_hashes)
        multipliers = rng.integers(2**63, size=self.n_projections) | 1
        projections = rng.standard_normal((matrix.shape[1], n_hashes)) / self.width
        keys = np.empty((len(matrix), self.n_tables), np.int64)
        for chunk in _batch_slices(len(matrix), n_hashes):
            bins = np.floor(
                matrix[chunk] / norms[chunk, None] @ projections + offsets
            ).astype(np.int64)
            keys[chunk] = (
                bins.reshape(-1, self.n_tables, self.n_projections) @ multipliers
            )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), self.n_tables).cast(
            pa.list_(pa.int64())
        )


def _batch_slices(n_rows: int, width: int) -> list[slice]:
    step = max(1, _VALUES_PER_BATCH // width)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded float64 matrix and its row norms. Power-of-two scaling avoids overflow and preserves cosines."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-4,
    block_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Two vectors are linked if they have the same label
    and dimension and a cosine similarity of at least ``min_cosine``. A pair exactly at the threshold is missed with
    probability ``miss_rate``, closer pairs far less often, and identical vectors never. Rows with a null label, and
    vectors that are null, empty, zero or contain a null or non-finite value, are never linked. Duplicate rows count
    once, and rows with a null id are dropped.
    """
    vector = F.col("embedding")
    is_valid = (
        F.isnotnull("label")
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.when(
        is_valid,
        F.struct(
            *[F.xxhash64(F.lit(i), "label", vector).alias(f"hash_{i}") for i in (0, 1)]
        ),
    )
    hashed = embeddings.where(F.isnotnull("vec_id")).select(
        "vec_id", "label", vector, content_hash.alias("content")
    )
    id_hashes = materialize_to_parquet(hashed.select("vec_id", "content").distinct())
    tables = HashTables.plan(id_hashes.count(), min_cosine, miss_rate, seed)

    # Deduplicate before searching: identical vectors are represented by their smallest id and weighted by their count.
    distinct_vectors = (
        hashed.where(F.isnotnull("content")).drop("vec_id").dropDuplicates(["content"])
    )
    duplicate_counts = id_hashes.groupBy("content").agg(
        F.min("vec_id").alias("member"), F.count("*").alias("weight")
    )
    keys = make_arrow_udf(tables.keys, "array<bigint>")(vector)
    representatives = materialize_to_parquet(
        distinct_vectors.join(duplicate_counts, "content").withColumn("keys", keys)
    )
    links = materialize_to_parquet(
        _find_lsh_links(representatives, min_cosine, block_size)
    )

    degrees = links.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("member", "root")).withColumnRenamed(
        "node", "member"
    )
    clusters = (
        representatives.select("content", "member", "weight")
        .join(degrees, "member", "left")
        .join(roots, "member", "left")
    )
    component_id = F.coalesce("root", "member", "vec_id")
    return salted_join(id_hashes, clusters, "content", "vec_id").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_lsh_links(
    representatives: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Find similar pairs by bucketing ids only, then joining vectors back for the ids that share a bucket."""
    exploded_keys = representatives.select(
        "member", "label", F.size("embedding").alias("length"), F.posexplode("keys")
    )
    bucket = F.xxhash64("label", "length", "pos", "col").alias("bucket")
    entries = exploded_keys.select(
        bucket, "member", F.col("pos").alias("table_no"), F.lit(True).alias("is_stored")
    )
    tiles = assign_to_tiles(entries, block_size).join(
        representatives.select("member", "weight", "embedding", "keys"), "member"
    )

    def make_similarity_predicate(batch: pa.RecordBatch) -> PairPredicate:
        matrix, norms = _to_scaled_matrix(batch["embedding"])
        row_table_idx = np.asarray(batch["table_no"])
        keys = flatten_lists(batch["keys"])[0].reshape(len(batch), -1).T.copy()

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            # Count each pair only in the first table where it collides.
            is_linked = np.zeros(len(left), dtype=bool)
            remaining = np.arange(len(left))
            for table_idx, table_keys in enumerate(keys):
                collides = table_keys[left[remaining]] == table_keys[right[remaining]]
                is_linked[remaining[collides]] = (
                    row_table_idx[left[remaining[collides]]] == table_idx
                )
                remaining = remaining[~collides]
            pairs = np.flatnonzero(is_linked)
            for chunk in _batch_slices(len(pairs), matrix.shape[1]):
                a, b = left[pairs[chunk]], right[pairs[chunk]]
                is_linked[pairs[chunk]] = (
                    np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
                    >= min_cosine
                )
            return is_linked

        return is_similar

    return compare_tiles(tiles, make_similarity_predicate)
