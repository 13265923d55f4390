"""Tests for salted joins, partitioned cumulative offsets and connected components."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.llm.skew import salted_join, with_cumulative_offsets
from netsift.runtime import create_local_df, materialize_to_parquet
from tests.comparison import assert_same_rows
from tests.llm.corpus import smallest_reachable


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, many_slices, hot_key
):
    skewed_df = spark.range(20_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 999) AS k"
    )
    lookup_df = spark.range(500).selectExpr("id AS k", "id * 7 AS v").hint("merge")
    joined_df = salted_join(skewed_df, lookup_df, "k", "id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 7_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_does_not_broadcast_rows_exploded_from_small_file(spark, how):
    exploded_df = materialize_to_parquet(spark.range(2000)).selectExpr(
        "id", "explode(sequence(id * 30, id * 30 + 29)) AS k"
    )
    joined_df = salted_join(
        exploded_df, exploded_df.groupBy("k").count(), "k", "id", how
    )
    assert len(joined_df.collect()) == 60_000
    final_plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    salted_joins = [
        line for line in final_plan.splitlines() if "Join" in line and "_salt" in line
    ]
    assert salted_joins and not any("Broadcast" in line for line in salted_joins)


def test_cumulative_offsets_are_contiguous_per_group_and_independent_of_partitioning(
    spark, many_slices
):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 7, 2), 0) AS g", "id % 5 AS n"
    )
    offsets_df = with_cumulative_offsets(df, "at", F.col("n"), "g", ["id"], seed=1)
    rows = offsets_df.collect()
    for group in None, 1, 2:
        starts, sizes = zip(*sorted((row.at, row.n) for row in rows if row.g == group))
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    assert_same_rows(
        offsets_df,
        with_cumulative_offsets(
            df.repartition(5), "at", F.col("n"), "g", ["id"], seed=1
        ),
    )


@pytest.mark.parametrize("max_broadcast", [0, 100_000])
def test_connected_components_handles_chains_stars_and_redundant_edges(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr("netsift.llm.components.MAX_BROADCAST_PARENTS", max_broadcast)
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(-5, 30)),
        *pairwise(shuffled),
        *[(999, leaf) for leaf in range(200, 300)],
        (7, 7),
        (1, 2),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
