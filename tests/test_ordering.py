"""Tests for row numbering, running totals and sampling across partitions and under data skew."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from netsift.operators.ordering import SortedGroups, with_row_number
from netsift.operators.sampling import sample_exact_size
from netsift.queries import features
from netsift.runtime import create_local_df
from netsift.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("many_slices")


def test_row_numbers_follow_composite_sort_key(spark):
    keys = [(i % 7, f"name {i}") for i in range(500)]
    numbered_df = with_row_number(
        create_local_df(spark, keys, "n int, name string"),
        [F.desc("n"), "name"],
        "place",
    )
    expected = [
        (*key, row_number)
        for row_number, key in enumerate(
            sorted(keys, key=lambda key: (-key[0], key[1]))
        )
    ]
    assert sorted(map(tuple, numbered_df.collect())) == sorted(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_carry_across_partitions(spark, descending):
    rng = random.Random(1)
    group_sizes = {
        "hot": 600,
        None: 250,
        "single": 1,
        **{f"small {i}": 3 for i in range(30)},
    }
    groups = {
        name: [(key, rng.randrange(4)) for key in range(size)]
        for name, size in group_sizes.items()
    }
    df = create_local_df(
        spark,
        [(name, *row) for name in groups for row in groups[name]],
        "name string, key int, x int",
    )
    sorted_groups = SortedGroups.of(df, ["name"], "key", descending)

    expected = {}
    for name, group_rows in groups.items():
        keys, amounts = zip(*sorted(group_rows, reverse=descending))
        for key, running_total, next_amount in zip(
            keys, accumulate(amounts), [*amounts[1:], None]
        ):
            expected[name, key] = running_total, sum(amounts), next_amount
    totals = sorted_groups.running_totals("x").collect()
    assert {
        (row.name, row.key): (row.x_through, row.x_total, row.x_next) for row in totals
    } == expected
    assert (
        max(
            row["count"]
            for row in sorted_groups.rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 250
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(5000).toDF("conn_id")

    def sample_ids(source_df, size, **options):
        return sorted(
            row.conn_id
            for row in sample_exact_size(source_df, size, **options).collect()
        )

    sample = sample_ids(df, 400)
    assert len(set(sample)) == 400
    assert (
        sample_ids(df.repartition(7).sortWithinPartitions(F.desc("conn_id")), 400)
        == sample
    )
    assert sample_ids(df, 400, seed=1) != sample
    assert sample_ids(df, 6000) == list(range(5000))
    assert sample_ids(df, 0) == []


def test_training_samples_have_exact_size_and_are_representative(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    population = sorted(
        Tables(spark, data_dir).mapped_train.select("conn_id", "attack_class").collect()
    )
    decile_by_id = {
        row.conn_id: 10 * rank // len(population) for rank, row in enumerate(population)
    }
    samples = features.exact_sample(spark, data_dir).collect()
    for size in (5000, 15000):
        sample = [row for row in samples if row.sample_size == size]
        assert len({row.conn_id for row in sample}) == len(sample) == size
        for get_stratum in (
            lambda row: row.attack_class,
            lambda row: decile_by_id[row.conn_id],
        ):
            sample_counts = Counter(map(get_stratum, sample))
            for stratum, n in Counter(map(get_stratum, population)).items():
                assert sample_counts[stratum] / size == pytest.approx(
                    n / len(population), abs=0.035
                )
