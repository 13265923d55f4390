"""Tests that vectorized evaluation of a forest's most-visited splits reaches the same leaves as per-row traversal."""

import numpy as np
import pyarrow as pa
import pytest

from netsift.models import busy_splits
from netsift.models.forest import LEAF, TreeBlock


def _random_tree(rng, n_splits):
    leaf = {
        "feature_pos": LEAF,
        "threshold": 0.0,
        "left_child": LEAF,
        "right_child": LEAF,
    }
    nodes = [leaf | {"class_weights": [1e6] * 5}]
    leaves = [0]
    for _ in range(n_splits):
        node, left_fraction = nodes[leaves.pop(rng.integers(len(leaves)))], rng.uniform(
            0.05, 0.95, 5
        )
        node |= {
            "feature_pos": int(rng.integers(6)),
            "threshold": float(rng.integers(20)),
        }
        node |= {"left_child": len(nodes), "right_child": len(nodes) + 1}
        leaves += len(nodes), len(nodes) + 1
        nodes += [
            leaf | {"class_weights": (fraction * node["class_weights"]).tolist()}
            for fraction in (left_fraction, 1 - left_fraction)
        ]
    return nodes


def _leaf_probabilities(nodes, row):
    node = nodes[0]
    while node["feature_pos"] != LEAF:
        node = nodes[
            node[
                (
                    "right_child"
                    if row[node["feature_pos"]] > node["threshold"]
                    else "left_child"
                )
            ]
        ]
    return np.array(node["class_weights"]) / sum(node["class_weights"])


@pytest.mark.parametrize("most_tests", [7, 4096])
@pytest.mark.parametrize("sizes", [[0], [600, 0, 1, 40]], ids=str)
def test_large_batch_probabilities_match_per_row_traversal(
    monkeypatch, most_tests, sizes
):
    monkeypatch.setattr(busy_splits, "_MOST_TESTS", most_tests)
    rng = np.random.default_rng(0)
    trees = [_random_tree(rng, size) for size in sizes]
    matrix = rng.integers(21, size=(1001, 6)).astype(float)
    block = TreeBlock.from_arrow(pa.array(trees))
    per_row_probabilities = block.probabilities(matrix)
    np.testing.assert_allclose(
        per_row_probabilities,
        [
            np.mean([_leaf_probabilities(tree, row) for tree in trees], axis=0)
            for row in matrix
        ],
    )
    np.testing.assert_array_equal(
        block.probabilities(np.tile(matrix, (70, 1))),
        np.tile(per_row_probabilities, (70, 1)),
    )


def test_busy_splits_need_no_per_row_traversal():
    rng = np.random.default_rng(1)
    block = TreeBlock.from_arrow(pa.array([_random_tree(rng, 3) for _ in range(4)]))
    assert (
        block.feature[block._busy_splits.exits(rng.uniform(0, 20, (6, 100)))] == LEAF
    ).all()
