"""Tests that trees split on rare values, are not pruned, and can be fully grown regardless of node size."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from netsift.models.bins import ValueCounts
from netsift.models.training_set import TrainingSet
from netsift.models.trees import ForestSettings, TreeSettings
from netsift.operators.labelling import filter_usable_rows
from netsift.queries import training as queries
from netsift.sources.tables import Tables
from tests import brute_force
from tests.made_up import make_connection, make_df

RARE_FEATURES = (
    "land",
    "urgent",
    "root_shell",
    "su_attempted",
    "num_shells",
    "is_guest_login",
)


def test_splits_on_features_present_in_only_three_of_400_000_rows(spark):
    group = F.floor(F.col("conn_id") / 3)
    default_cols = {
        name: F.lit(value)
        for name, value in make_connection(0).items()
        if name != "conn_id"
    }
    rare_cols = {
        name: (group == i).cast("bigint") for i, name in enumerate(RARE_FEATURES)
    }
    string_cols = {
        "service": F.when(group == 6, "odd").otherwise("http"),
        "label": F.when(group <= 6, "perl").otherwise("normal"),
    }
    with TrainingSet.of(
        filter_usable_rows(
            spark.range(400_000)
            .toDF("conn_id")
            .withColumns(default_cols | rare_cols | string_cols)
        )
    ) as training:
        rules = TreeSettings().rules(training).collect()
        [forest] = ForestSettings(n_trees=40).fit(training).forest.blocks
    expected = {*RARE_FEATURES, "service_odd"}
    assert {
        row.feature.replace("http", "odd") for row in rules if row.feature
    } == expected
    assert not any(row.n_u2r and row.n_normal for row in rules if not row.feature)
    assert {
        training.preprocessor.names[feature_index]
        for feature_index in forest.feature
        if feature_index >= 0
    } >= expected


def test_frequent_values_do_not_exhaust_bins_needed_for_rare_values():
    values = np.arange(1000.0)
    counts = np.where((values == 0) | (values == 500), 10**9, 1)
    [edges] = ValueCounts((np.array([values, values, counts]),)).thresholds(32)
    assert len(edges) == 31 and {0.5, 500.5} & set(edges) and np.diff(edges).max() <= 34


def test_split_is_not_pruned_when_children_share_majority_class(spark):
    rows = [
        make_connection(i, hot=int(i >= 100), label="smurf" if i >= 160 else "normal")
        for i in range(200)
    ]
    usable_df = filter_usable_rows(make_df(spark, rows))
    training = TrainingSet.of(usable_df)
    assert [row[:5] for row in sorted(TreeSettings().rules(training).collect())] == [
        ("T", "hot", 0.5, 40, 160),
        ("TL", None, None, 0, 100),
        ("TR", None, None, 40, 60),
    ]
    scored_rows = TreeSettings().fit(training).score(usable_df, ["hot"]).collect()
    assert {(row.hot, row.probability[0]) for row in scored_rows} == {(0, 0), (1, 0.4)}


def test_max_rows_per_tree_limits_bootstrap_sample_size(spark, small_dir):
    training = TrainingSet.of(Tables(spark, small_dir).usable_train)
    [forest] = (
        ForestSettings(n_trees=10, max_depth=2, max_rows_per_tree=300)
        .fit(training)
        .forest.blocks
    )
    assert forest.class_weights[forest.roots].sum(axis=1).mean() == pytest.approx(
        300, rel=0.1
    )


def _assert_fully_grown(rules, usable_df) -> float:
    """Assert that node counts add up and impure leaves arise only from identical features; return the training accuracy."""
    rows = usable_df.toArrow().to_pylist()
    trees = defaultdict(dict)
    features = list(map(brute_force.feature_values, rows))
    for tree_id, path, feature, threshold, *counts in rules:
        trees[tree_id][path] = feature, threshold, np.array(counts)
    assert sum(map(len, trees.values())) == len(rules)
    votes = np.zeros((len(rows), 5))
    for nodes in trees.values():
        assert abs(nodes["T"][2].sum() - len(rows)) <= 6 * math.sqrt(len(rows))
        row_indices_by_leaf = defaultdict(list)
        for row_index, values in enumerate(features):
            path = "T"
            while nodes[path][0]:
                path += "LR"[values.get(nodes[path][0], 0) > nodes[path][1]]
            row_indices_by_leaf[path].append(row_index)
        for path, (feature, _, counts) in nodes.items():
            classes = set(np.flatnonzero(counts))
            if feature:
                assert (
                    len(classes) > 1
                    and (counts == nodes[path + "L"][2] + nodes[path + "R"][2]).all()
                )
            else:
                row_indices = row_indices_by_leaf[path]
                duplicate_label_sets = (
                    {rows[j]["y"] for j in row_indices if features[j] == features[i]}
                    for i in row_indices
                )
                assert classes and any(
                    classes <= labels for labels in duplicate_label_sets
                )
                votes[row_indices] += counts / counts.sum()
    return np.mean(votes.argmax(axis=1) == [row["y"] for row in rows])


def test_fully_grown_forest_separates_all_separable_rows(spark, small_dir):
    rules = queries.fully_grown_forest(spark, small_dir).collect()
    assert {row.tree_id for row in rules} == set(range(100))
    assert _assert_fully_grown(rules, Tables(spark, small_dir).usable_train) >= 0.998
