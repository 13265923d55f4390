"""Vectorized Gini split search over many nodes, using class counts that can be summed across row partitions.

Features are passed as ``codes``, a matrix with one row per entry of the compact row. A numeric column's code is its bin
or rank; a categorical column's code is its one-hot index plus one. A histogram cell is one code of one of a node's
candidate features. Most values are 0, so zeros are not counted but derived from the node's totals, which are stored in
its first cell.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import NamedTuple

import numpy as np

from netsift.models.compact import FeatureLayout
from netsift.models.forest import LEAF
from netsift.schema import CLASSES

N_CLASSES = len(CLASSES)

# Codes <= ``low`` go left; ``high`` is the next code present in the node. ``totals`` and ``right`` are class weights.
SPLIT = np.dtype(
    [
        ("feature", "i8"),
        ("low", "i8"),
        ("high", "i8"),
        ("totals", "f8", N_CLASSES),
        ("right", "f8", N_CLASSES),
    ]
)

# For small inputs, count several features per batch to amortize the per-call overhead.
_FEW_ROWS = 2**14
_VALUES_AT_ONCE = 2**17

# Up to this many codes, build a dense histogram instead of searching for the codes present in the node.
_FEW_CODES = 1024
_TOTALS = -1


@dataclass(frozen=True, eq=False)
class NodeRows:
    """Row indices into ``codes`` and ``y`` for a batch of nodes, stored contiguously by node with a ``weight`` per row."""

    layout: FeatureLayout
    codes: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    def only(self, node_mask: np.ndarray) -> "NodeRows":
        if node_mask.all():
            return self
        return self._at(
            np.flatnonzero(np.repeat(node_mask, self.sizes)), self.sizes[node_mask]
        )

    def _at(self, places: np.ndarray, sizes: np.ndarray) -> "NodeRows":
        return replace(
            self,
            weight=self.weight.take(places),
            rows=self.rows.take(places),
            sizes=sizes,
        )

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the rows' codes for each row of ``features`` (one feature per node); one-hot features yield 0 or 1."""
        columns = self.layout.column_of[features]
        if features.size == 1:
            codes = self.codes[columns.item()].take(self.rows)[None]
            return (
                codes
                if columns.item() < self.layout.n_numbers
                else (codes == features.item() + 1).view(np.uint8)
            )
        one_hot_code = np.where(
            columns < self.layout.n_numbers, 0, features + 1
        ).astype(self.codes.dtype)
        if (features == features[:, :1]).all():
            codes_by_column = {
                column: self.codes[column].take(self.rows)
                for column in set(columns[:, 0])
            }
            codes = np.stack([codes_by_column[column] for column in columns[:, 0]])
            one_hot_code = one_hot_code[:, :1]
        else:
            flat_indices = np.repeat(columns * self.codes.shape[1], self.sizes, axis=1)
            flat_indices += self.rows
            codes = self.codes.take(flat_indices)
            one_hot_code = np.repeat(one_hot_code, self.sizes, axis=1)
        return codes * (one_hot_code == 0) + ((codes == one_hot_code) & (codes != 0))

    def count(
        self, candidates: np.ndarray, n_codes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty histogram cells in ascending order and their weights, one row per class."""
        n_nodes, n_rows = len(self.sizes), len(self.rows)
        y = self.y.take(self.rows)
        weight = self.weight
        node = np.repeat(np.arange(n_nodes), self.sizes)
        occupied, totals = _build_class_histogram(node, y, weight, n_nodes)
        cells, counts = [occupied * n_codes], [totals]
        cells_per_slot = n_nodes * n_codes
        batch_size = 1 if n_rows > _FEW_ROWS else _VALUES_AT_ONCE // n_rows
        for offset in range(0, len(candidates), batch_size):
            values = self.values(candidates[offset : offset + batch_size])
            nonzero_indices = np.flatnonzero(values != 0)
            if not len(nonzero_indices):
                continue
            cell = values.take(nonzero_indices).astype(np.int64)
            row = nonzero_indices
            if len(values) > 1:
                slot = nonzero_indices // n_rows
                cell = cell + slot * cells_per_slot
                row = nonzero_indices - slot * n_rows
            if n_nodes > 1:
                cell += node.take(row) * n_codes
            occupied, weights = _build_class_histogram(
                cell, y.take(row), weight.take(row), len(values) * cells_per_slot
            )
            cells.append(occupied + offset * cells_per_slot)
            counts.append(weights)
        return np.concatenate(cells), np.hstack(counts)

    def children(self, splits: np.ndarray) -> "NodeRows":
        """Apply the splits and return all left children followed by all right children."""
        goes_right = self.values(splits["feature"][None])[0] > np.repeat(
            splits["low"].astype(self.codes.dtype), self.sizes
        )
        right_indices = np.flatnonzero(goes_right)
        n_right = np.diff(right_indices.searchsorted(self.sizes.cumsum()), prepend=0)
        return self._at(
            np.append(np.flatnonzero(~goes_right), right_indices),
            np.append(self.sizes - n_right, n_right),
        )


class _NodeRowRange(NamedTuple):
    """A node's row range. ``known`` caches, per column, the ``stop`` and histogram of the last node that evaluated it."""

    start: int
    stop: int
    known: dict[int, tuple[int, np.ndarray]]


@dataclass(frozen=True, eq=False)
class LongNodeRows:
    """:class:`NodeRows` for nodes large enough to process individually. ``y`` and ``weight`` are aligned with ``rows``.

    All one-hot features of a categorical column share one histogram. Most splits are unbalanced, so the smaller child's
    rows are swapped to the end of the node's range, and the larger child's histogram is computed by subtracting them
    from an ancestor's.
    """

    layout: FeatureLayout
    codes: np.ndarray
    codes_per_column: Sequence[int]
    rows: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    runs: Sequence[_NodeRowRange]

    @classmethod
    def of(
        cls, nodes: NodeRows, codes_per_numeric_column: Sequence[int]
    ) -> "LongNodeRows":
        layout = nodes.layout
        stops = nodes.sizes.cumsum().tolist()
        codes_per_column = [
            *codes_per_numeric_column,
            *[layout.width + 1] * (len(nodes.codes) - layout.n_numbers),
        ]
        y = nodes.y.take(nodes.rows)
        weight = nodes.weight.astype(float)
        row_ranges = [
            _NodeRowRange(start, stop, {}) for start, stop in zip([0, *stops], stops)
        ]
        return cls(
            layout,
            nodes.codes,
            codes_per_column,
            nodes.rows.copy(),
            y,
            weight,
            row_ranges,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.array(
            [row_range.stop - row_range.start for row_range in self.runs], np.int64
        )

    def only(self, node_mask: np.ndarray) -> "LongNodeRows":
        return replace(self, runs=list(compress(self.runs, node_mask.tolist())))

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``weight``, ``rows`` and ``sizes`` of these nodes in the :class:`NodeRows` format."""
        sizes = self.sizes
        stops = np.array([row_range.stop for row_range in self.runs], np.int64)
        indices = np.repeat(stops - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        return self.weight.take(indices), self.rows.take(indices), sizes

    def count(
        self, candidates: np.ndarray, n_codes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`NodeRows.count`, except that the cells after the totals are sorted only within each node."""
        n_nodes = len(self.runs)
        n_numeric = self.layout.n_numbers
        all_codes = np.arange(n_codes)
        histograms = [
            (node, all_codes[:1], self._dense(row_range, _TOTALS))
            for node, row_range in enumerate(self.runs)
        ]
        by_node = zip(
            self.runs,
            candidates.T.tolist(),
            self.layout.column_of[candidates.T].tolist(),
        )
        for node, (row_range, features, columns) in enumerate(by_node):
            for group, feature, column in zip(
                range(node, candidates.size, n_nodes), features, columns
            ):
                cardinality = self.codes_per_column[column]
                if column >= n_numeric:
                    histograms.append(
                        (
                            group,
                            all_codes[1:2],
                            self._dense(row_range, column)[feature + 1 : feature + 2],
                        )
                    )
                elif cardinality <= max(
                    _FEW_CODES, (row_range.stop - row_range.start) // N_CLASSES
                ):
                    histograms.append(
                        (
                            group,
                            all_codes[1:cardinality],
                            self._dense(row_range, column)[1:],
                        )
                    )
                else:
                    code, y, weight = self._cases(
                        column, row_range.start, row_range.stop, most_set=1
                    )
                    occupied, counts = _build_class_histogram(
                        code.astype(np.int64), y, weight, cardinality
                    )
                    histograms.append((group, occupied, counts.T))
        groups, codes, counts = zip(*histograms)
        cells = np.repeat(
            np.array(groups) * n_codes, list(map(len, codes))
        ) + np.concatenate(codes)
        counts = np.concatenate(counts).T
        occupied = np.flatnonzero(sum(counts) != 0)
        return cells.take(occupied), counts[:, occupied]

    def _dense(self, row_range: _NodeRowRange, column: int) -> np.ndarray:
        """Return a node's class weights for every code of a column. The weights for code 0 are undefined."""
        start, stop, cache = row_range
        cached_stop, counts = cache.get(column, (2 * stop, None))
        if cached_stop == stop:
            return counts
        if cached_stop - stop < stop - start:
            counts = counts - self._histogram(column, stop, cached_stop)
        else:
            counts = self._histogram(column, start, stop)
        cache[column] = stop, counts
        return counts

    def _histogram(self, column: int, start: int, stop: int) -> np.ndarray:
        if column == _TOTALS:
            return np.bincount(self.y[start:stop], self.weight[start:stop], N_CLASSES)[
                None
            ]
        code, y, weight = self._cases(column, start, stop, most_set=0.3)
        n_cells = self.codes_per_column[column] * N_CLASSES
        cell = code.astype(np.min_scalar_type(n_cells), copy=False) * N_CLASSES + y
        return np.bincount(cell, weight, n_cells).reshape(-1, N_CLASSES)

    def _codes(self, column: int, start: int, stop: int) -> np.ndarray:
        # Indices are always in bounds; "wrap" is used only because it is the fastest mode.
        return self.codes[column].take(self.rows[start:stop], mode="wrap")

    def _cases(
        self, column: int, start: int, stop: int, most_set: float
    ) -> tuple[np.ndarray, ...]:
        """Return a range's codes, labels and weights, dropping code 0 if the non-zero fraction is at most ``most_set``."""
        code = self._codes(column, start, stop)
        y = self.y[start:stop]
        weight = self.weight[start:stop]
        if np.count_nonzero(code) > most_set * len(code):
            return code, y, weight
        [nonzero_indices] = (code != 0).nonzero()
        return (
            code.take(nonzero_indices),
            y.take(nonzero_indices),
            weight.take(nonzero_indices),
        )

    def children(self, splits: np.ndarray) -> "LongNodeRows":
        """Return all left children, then all right children. Partitions rows in place, invalidating the parent nodes."""
        left_ranges, right_ranges = [], []
        for (start, stop, cache), (feature, low) in zip(
            self.runs, splits[["feature", "low"]].tolist()
        ):
            column = self.layout.column_of[feature]
            code = self._codes(column, start, stop)
            goes_right = (
                code > low if column < self.layout.n_numbers else code == feature + 1
            )
            n_right = np.count_nonzero(goes_right)
            n_larger = max(n_right, stop - start - n_right)
            in_smaller = ~goes_right if n_larger == n_right else goes_right
            front_swaps = in_smaller[:n_larger].nonzero()[0]
            back_swaps = (~in_smaller[n_larger:]).nonzero()[0]
            boundary = start + n_larger
            for array in self.rows, self.y, self.weight:
                front = array[start:boundary]
                back = array[boundary:stop]
                front[front_swaps], back[back_swaps] = back.take(
                    back_swaps
                ), front.take(front_swaps)
            larger = _NodeRowRange(start, boundary, cache)
            smaller = _NodeRowRange(boundary, stop, {})
            left_ranges.append(smaller if n_larger == n_right else larger)
            right_ranges.append(larger if n_larger == n_right else smaller)
        return replace(self, runs=left_ranges + right_ranges)


def _build_class_histogram(
    cell: np.ndarray, y: np.ndarray, weight: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    if n_cells > 16 * len(cell):
        occupied, cell = np.unique(cell, return_inverse=True)
    elif 16 * n_cells < len(cell):
        weights = np.bincount(
            cell * N_CLASSES + y, weight, n_cells * N_CLASSES
        ).reshape(-1, N_CLASSES)
        occupied = np.flatnonzero(weights.any(axis=1))
        return occupied, weights[occupied].T
    else:
        is_occupied = np.zeros(n_cells, bool)
        rank = np.empty(n_cells, np.int64)
        is_occupied[cell] = True
        occupied = np.flatnonzero(is_occupied)
        rank[occupied] = np.arange(len(occupied))
        cell = rank.take(cell)
    return (
        occupied,
        np.bincount(cell * N_CLASSES + y, weight, len(occupied) * N_CLASSES)
        .reshape(-1, N_CLASSES)
        .T,
    )


def gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Gini impurity decrease of each split. ``left`` and ``right`` have one row of weights per class."""
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    gain = _gini(left + right, n_left + n_right)
    for side, n in (left, n_left), (right, n_right):
        gain -= n / (n_left + n_right) * _gini(side, np.maximum(n, 1))
    return gain


def purity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a proxy score that ranks a node's splits like :func:`gini_gain`, up to rounding error."""
    return sum(
        (side**2).sum(axis=0) / np.maximum(side.sum(axis=0), 1)
        for side in (left, right)
    )


def find_best_splits(
    cells: np.ndarray,
    counts: np.ndarray,
    candidates: np.ndarray,
    n_codes: int,
    min_leaf: float,
    min_gain: float,
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = gini_gain,
) -> np.ndarray:
    """Return each node's ``SPLIT`` with the highest gain above ``min_gain``. Ties go to earlier features and lower codes."""
    n_nodes = candidates.shape[1]
    group, code = np.divmod(cells, n_codes)
    splits = np.zeros(n_nodes, SPLIT)
    splits["feature"], splits["totals"] = LEAF, counts[:, :n_nodes].T
    node = group % n_nodes
    cumulative = np.ascontiguousarray(counts).cumsum(axis=1)
    group_ends = np.flatnonzero(np.diff(group, append=-1))
    right = (
        cumulative.take(np.repeat(group_ends, np.diff(group_ends, prepend=-1)), axis=1)
        - cumulative
        + counts
    )
    left = counts[:, :n_nodes].take(node, axis=1) - right
    gain = gain_fn(left, right)
    gain[np.minimum(left.sum(axis=0), right.sum(axis=0)) < max(min_leaf, 1)] = -np.inf
    max_gain = np.full(n_nodes, -np.inf)
    np.maximum.at(max_gain, node, gain)
    max_gain_indices = np.flatnonzero((gain == max_gain.take(node)) & (gain > min_gain))
    split_nodes, first_indices = np.unique(node[max_gain_indices], return_index=True)
    best = max_gain_indices[first_indices]
    splits["feature"][split_nodes] = candidates[group[best] // n_nodes, split_nodes]
    splits["low"][split_nodes] = np.where(
        group[best - 1] == group[best], code[best - 1], 0
    )
    splits["high"][split_nodes], splits["right"][split_nodes] = (
        code[best],
        right[:, best].T,
    )
    return splits


def _gini(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    impurity = np.ones(len(total))
    for class_counts in counts:
        impurity -= (class_counts / total) ** 2
    return impurity
