"""Test SimHash fingerprints and near-duplicate grouping against an all-pairs Python reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from netsift.llm.queries import simhash_duplicates
from netsift.llm.simhash import group_fingerprints
from netsift.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table,
    smallest_reachable,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def assert_report_matches_reference(spark, data_dir: str) -> None:
    rows = [
        row for row in read_table(data_dir, "documents") if row["doc_id"] is not None
    ]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = reference_groups(fingerprints, 3)
    expected = sorted(
        (doc_id := row["doc_id"], f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for row in rows
    )
    assert sorted(map(tuple, simhash_duplicates(spark, data_dir).collect())) == expected


def test_report_matches_brute_force(spark, small_dir):
    assert_report_matches_reference(spark, small_dir)


@pytest.mark.parametrize("empty", [False, True])
def test_edge_case_and_empty_inputs_match_brute_force(spark, tmp_path, empty):
    texts = [
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "Two\nwords",
        "a b c d",
        *[f"{random_text(1, 900)} {i}" for i in range(30)],
    ]
    rows = [] if empty else [*enumerate(texts), (3, "x"), (None, "x")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_report_matches_reference(spark, str(tmp_path))


@pytest.mark.parametrize(("max_distance", "n_segments"), [(3, 2), (5, 4), (4, 2)])
def test_finds_all_pairs_at_max_distance_and_in_skewed_buckets(
    spark, max_distance, n_segments
):
    rng = random.Random(0)

    def flip_bits(bits: int, n_flips: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), n_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = [
        flip_bits(centre, max_distance + i % 2) for i, centre in enumerate(centres)
    ]
    skewed_bucket = [
        flip_bits(centres[0], rng.randint(3, 9), width=34) for _ in range(400)
    ]
    fingerprints = {
        doc_id: bits - 2**63
        for doc_id, bits in enumerate(
            rng.sample(centres + boundary_cases + skewed_bucket, 1000)
        )
    }
    fingerprints_df = create_local_df(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    results = group_fingerprints(
        fingerprints_df, max_distance, n_segments, block_size=8
    ).collect()
    assert {row.doc_id: row.component_id for row in results} == reference_groups(
        fingerprints, max_distance
    )


def test_component_roots_are_not_broadcast(spark):
    fingerprints_df = create_local_df(
        spark, [(1, 0), (2, 1), (3, -1)], "doc_id bigint, fingerprint bigint"
    )
    result_df = group_fingerprints(fingerprints_df)
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }
    joins = [
        line
        for line in result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Join [member" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)
