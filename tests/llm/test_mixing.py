"""Test target sizes, shard apportionment and block selection for source mixing."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from netsift.llm.mixing import (
    MixSettings,
    compute_document_sizes,
    mix_sources,
    assign_cyclic_weights,
)
from netsift.llm.queries import source_mix
from netsift.runtime import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table,
    split_words,
)


def reference_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while weights:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }
    return capped


def assert_report_matches_reference(spark, data_dir: str) -> None:
    rows = read_table(data_dir, "documents")
    source_sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(source_sizes)
    results = source_mix(spark, data_dir).collect()
    assert Counter((row.doc_id, row.size) for row in results) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    for row in results:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 3 * row.size
            and abs(row.taken - row.copies * row.size) <= row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source])
        <= max(1, source_sizes.total() / len(source_sizes) / 1024)
        for source in source_sizes
    )


def test_report_meets_source_targets(spark, small_dir):
    assert_report_matches_reference(spark, small_dir)


EDGE_CASE_ROWS = [
    *[(doc_id, text, None, "large") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(100 + i, random_text(i, 100), None, None) for i in range(90)],
    *[(20, random_text(1, 900), None, "Repeated")] * 4,
    (None, "no id", None, "é"),
    (21, None, None, ""),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_small_sources_are_capped_and_excess_is_redistributed(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_report_matches_reference(spark, str(tmp_path))


@pytest.fixture(scope="module")
def sizes(spark):
    return compute_document_sizes(
        documents(
            spark,
            [
                (doc_id, random_text(doc_id, doc_id % 40), None, "aabcd"[doc_id % 5])
                for doc_id in range(300)
            ],
        )
    )


def test_shard_quotas_follow_sainte_lague_and_are_filled_exactly(spark, sizes):
    weights = {"a": 1.1, "b": 4.3, "c": 2.9}
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    mix = mix_sources(
        sizes, weights_df, MixSettings(block_words=50, blocks_per_shard=7)
    )
    quotas = {(row.shard, row.source): row.n_blocks for row in mix.quotas.collect()}
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(sum(quotas.values())):
        next_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected[block_index // 7, next_source] += 1
    assert quotas == expected and allocated_blocks.total() == pytest.approx(
        sum(doc_id % 40 for doc_id in range(300)) / 50, abs=1.5
    )
    word_counts = defaultdict(int)
    for row in mix.documents.collect():
        for span in row.spans:
            assert 0 <= span.first_word < span.first_word + span.n_words <= row.size
            word_counts[span.shard, row.source] += span.n_words
    assert word_counts == {key: 50 * n_blocks for key, n_blocks in quotas.items()}


def test_mix_depends_on_seed_but_not_on_partitioning(sizes):
    weights_df = assign_cyclic_weights(sizes, (1, 3))
    mixed_df = mix_sources(sizes, weights_df).documents.drop("spans")
    assert_same_rows(
        mixed_df, mix_sources(sizes.repartition(7), weights_df).documents.drop("spans")
    )
    assert not mixed_df.subtract(
        mix_sources(sizes, weights_df, MixSettings(seed=1)).documents.drop("spans")
    ).isEmpty()
