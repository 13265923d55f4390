"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from netsift.llm.embeddings import collision_probability, find_near_duplicate_vectors
from netsift.llm.queries import embedding_duplicates
from netsift.runtime import create_local_df
from tests.llm.corpus import read_table, smallest_reachable, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()]


def search(spark, rows, **kwargs) -> list[tuple]:
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA)),
        **kwargs,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.fixture(scope="module")
def clustered():
    """Return clustered vectors, including exact duplicates, and their expected results.

    A third of the vectors form one cluster whose similarities straddle the threshold. The other clusters are small.
    """
    rng = np.random.default_rng(0)
    cluster_ids = np.where(rng.random(1200) < 1 / 3, 0, rng.integers(200, size=1200))
    vectors = (
        rng.normal(size=(200, 32))[cluster_ids]
        + rng.normal(scale=0.14, size=(1200, 32))
    ) * rng.uniform(1, 9, (1200, 1))
    vectors[::7] = vectors[0]
    labels = rng.integers(2, size=1200)
    return list(
        zip(range(1200), vectors.tolist(), labels.tolist())
    ), brute_force_duplicates(vectors, labels)


def test_split_buckets_count_each_pair_once(spark, clustered):
    rows, expected = clustered
    assert search(spark, rows, miss_rate=1e-9, block_size=16) == expected


def test_default_settings_have_high_recall_and_no_false_positives(spark, clustered):
    rows, expected = clustered
    actual_counts, expected_counts = (
        np.array([row[1] for row in result])
        for result in (search(spark, rows), expected)
    )
    assert (
        expected_counts.sum() > 10_000
        and (actual_counts <= expected_counts).all()
        and actual_counts.sum() >= 0.999 * expected_counts.sum()
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        *[(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)],
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
    ]
    unmatched_rows += [(32, [1.0, 1.0, 0.0], 1), (33, [1.0, 1.0], 2)]
    matched_rows = [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    assert search(spark, [*unmatched_rows, *matched_rows, (None, [1.0, 1.0], 1)]) == [
        *[(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)],
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows],
    ]


def test_empty_input_returns_no_groups(spark):
    assert search(spark, []) == []


def test_collision_probability_matches_simulation():
    rng = np.random.default_rng(0)
    same_bucket = np.floor(rng.random(200_000) + 0.4 * rng.normal(size=200_000)) == 0
    assert collision_probability(0.4, 1.0) == pytest.approx(
        same_bucket.mean(), abs=0.005
    )


def test_report_matches_brute_force(spark, small_dir):
    rows = sorted(read_table(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_duplicates(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    assert sorted(map(tuple, embedding_duplicates(spark, small_dir).collect())) == [
        (rows[i]["vec_id"], n_links, rows[root]["vec_id"], is_kept)
        for i, n_links, root, is_kept in expected
    ]
