"""Route rows through the frequently visited ("busy") splits of trees using bitsets, 64 rows per word.

Most splits are highly unbalanced, so a few hundred nodes account for nearly all of a typical row's path. The rows at
such a node are stored as a bitset, and one AND with the bitset of rows above its threshold gives the right child's rows.
"""

from dataclasses import dataclass

import numpy as np

# Below this fraction of its tree's training weight, a split is cheaper to evaluate row by row.
_LEAST_SHARE = 1 / 256
_MOST_TESTS = 4096


@dataclass(frozen=True, eq=False)
class BusySplits:
    """The distinct split tests of busy nodes, stored as pairs of ``features`` and ``thresholds``.

    ``test_of`` maps each node to the index of its test, or to -1 if the node is not busy.
    """

    roots: np.ndarray
    children: np.ndarray
    test_of: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        children: np.ndarray,
        weight: np.ndarray,
    ) -> "BusySplits":
        """Select the busy splits from flat node arrays. The training ``weight`` affects only performance."""
        root_weight = np.repeat(weight[roots], np.diff(roots, append=len(weight)))
        busy_nodes = np.flatnonzero(
            (feature >= 0) & (weight >= _LEAST_SHARE * root_weight)
        )
        thresholds, threshold_idx = np.unique(
            threshold[busy_nodes], return_inverse=True
        )
        test_keys, test_idx = np.unique(
            feature[busy_nodes] * len(thresholds) + threshold_idx, return_inverse=True
        )
        top_tests = np.sort(
            np.argsort(-np.bincount(test_idx, weight[busy_nodes]))[:_MOST_TESTS]
        )
        new_test_idx = np.full(len(test_keys), -1)
        test_of = np.full(len(feature), -1)
        new_test_idx[top_tests] = np.arange(len(top_tests))
        test_of[busy_nodes] = new_test_idx[test_idx]
        features, threshold_idx = np.divmod(test_keys[top_tests], len(thresholds))
        return cls(roots, children, test_of, features, thresholds[threshold_idx])

    def exits(self, columns: np.ndarray) -> np.ndarray:
        """Return the first non-busy node on each path, by tree and row. ``columns`` has shape (n_features, n_rows)."""
        n_rows = columns.shape[1]
        right_masks = np.zeros((len(self.features), -(-n_rows // 64)), np.uint64)
        for bits, feature, threshold in zip(
            right_masks.view(np.uint8), self.features, self.thresholds
        ):
            bits[: -(-n_rows // 8)] = np.packbits(columns[feature] > threshold)
        max_sets = 1 + np.add.reduceat(self.test_of >= 0, self.roots).max()
        bitsets = np.empty((max_sets, right_masks.shape[1]), np.uint64)
        nodes = np.empty(max_sets, np.int64)
        exit_nodes = np.empty((len(self.roots), n_rows), np.int64)
        for tree, root in enumerate(self.roots):
            bitsets[0], nodes[0], n_sets = ~np.uint64(0), root, 1
            while len(
                busy_slots := np.flatnonzero(self.test_of.take(nodes[:n_sets]) >= 0)
            ):
                split_nodes, new_slots = nodes.take(busy_slots), slice(
                    n_sets, n_sets := n_sets + len(busy_slots)
                )
                left = bitsets.take(busy_slots, axis=0)
                right = right_masks.take(
                    self.test_of.take(split_nodes), 0, bitsets[new_slots], mode="wrap"
                )
                right &= left
                left ^= right
                bitsets[busy_slots] = left
                nodes[busy_slots], nodes[new_slots] = self.children.take(
                    split_nodes, axis=0
                ).T
            exit_nodes[tree] = nodes.take(
                _decode_set_membership(bitsets[:n_sets], n_rows)
            )
        return exit_nodes


def _decode_set_membership(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the index of the single bitset containing each row, decoded bit by bit. Overwrites ``bitsets``."""
    set_idx = np.zeros(n_rows, np.min_scalar_type(len(bitsets)))
    for bit in range((len(bitsets) - 1).bit_length()):
        bitsets, odd_sets = bitsets[::2], bitsets[1::2]
        is_odd = np.unpackbits(
            np.bitwise_or.reduce(odd_sets).view(np.uint8), count=n_rows
        )
        set_idx |= is_odd.astype(set_idx.dtype) * set_idx.dtype.type(1 << bit)
        bitsets[: len(odd_sets)] |= odd_sets
    return set_idx
