"""Candidate split thresholds for trees, computed from all training rows so that rare values are not missed."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.models.compact import FeatureLayout
from netsift.models.value_blocks import ValueBlock, read_blocks, value_blocks
from netsift.operators.batches import Batches, map_batches

# Values are counted in log-scale histogram cells of 0.07% relative width. This bounds the histogram size while
# keeping integers up to 1,477 in separate cells.
_CELLS_PER_DOUBLING = 1024


@dataclass(frozen=True, eq=False)
class ValueCounts:
    """A histogram per numeric feature: the minimum, maximum and row count of each cell, in ascending order."""

    cells: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, encoded: DataFrame, n_numbers: int) -> "ValueCounts":
        """Build the histograms from encoded rows or their :func:`value_blocks`."""

        def count_values(batches: Batches) -> Batches:
            for block in read_blocks(batches):
                columns = {
                    "number": np.repeat(
                        np.arange(len(block.values)),
                        [len(values) for values in block.values],
                    ),
                    "value": np.concatenate(block.values),
                    "n": np.concatenate(
                        [np.bincount(indices) for indices in block.places]
                    ),
                }
                yield pa.record_batch(columns)

        value_counts = map_batches(
            value_blocks(encoded), count_values, "number bigint, value double, n bigint"
        )
        numeric_counts = value_counts.where(F.col("number") < n_numbers)
        cell = F.coalesce(
            F.floor(F.log2("value") * _CELLS_PER_DOUBLING), F.lit(-(2**31))
        ).alias("cell")
        aggregations = (
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
        )
        table = (
            numeric_counts.groupBy("number", cell)
            .agg(*aggregations)
            .toArrow()
            .sort_by("cell")
        )
        histograms = (
            table.filter(pc.field("number") == column) for column in range(n_numbers)
        )
        return cls(
            tuple(
                np.array([hist[name].to_numpy() for name in ("low", "high", "n")])
                for hist in histograms
            )
        )

    def thresholds(self, max_bins: int) -> list[np.ndarray]:
        """Return up to ``max_bins - 1`` ascending thresholds per numeric feature, each midway between adjacent values."""
        return [_compute_bin_thresholds(*cells, max_bins) for cells in self.cells]


@dataclass(frozen=True, eq=False)
class Binning:
    """Encodes compact rows as bin codes for :mod:`netsift.models.splits`, using each numeric feature's ``thresholds``."""

    layout: FeatureLayout
    thresholds: Sequence[np.ndarray]

    @property
    def n_columns(self) -> int:
        return self.layout.column_of.max() + 1

    @property
    def codes_per_number(self) -> list[int]:
        return [len(edges) + 1 for edges in self.thresholds]

    @property
    def n_codes(self) -> int:
        """The maximum number of bin codes for any model feature."""
        return max([1, *map(len, self.thresholds)]) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.n_codes - 1, self.layout.width))

    def encode(self, block: ValueBlock) -> np.ndarray:
        """Encode a block as bin codes. A numeric value's code is the number of thresholds it exceeds."""
        codes = np.empty(block.places.shape, self.dtype)
        for column, (values, indices) in enumerate(zip(block.values, block.places)):
            value_codes = (
                self.thresholds[column].searchsorted(values)
                if column < self.layout.n_numbers
                else values + 1
            )
            codes[column] = value_codes.astype(codes.dtype).take(indices)
        return codes

    def exact(self, blocks: Iterable[ValueBlock]) -> "Binning":
        """Return a binning with one bin per distinct value in the blocks, so ``thresholds`` maps codes to values."""
        values_by_column = zip(
            *(block.values[: self.layout.n_numbers] for block in blocks)
        )
        return Binning(
            self.layout,
            [np.unique(np.concatenate(values)) for values in values_by_column],
        )

    def ranks(self, columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Dense-rank transposed compact rows, returning the codes and each numeric feature's sorted distinct values."""
        codes = np.empty(columns.shape, np.uint32)
        distinct_values = []
        codes[self.layout.n_numbers :] = columns[self.layout.n_numbers :] + 1
        for column in range(self.layout.n_numbers):
            dict_encoded = pa.array(columns[column]).dictionary_encode()
            values, rank = np.unique(
                dict_encoded.dictionary.to_numpy(), return_inverse=True
            )
            codes[column] = rank.take(dict_encoded.indices.to_numpy())
            distinct_values.append(values)
        return codes, distinct_values

    def edges(self, features: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the unscaled upper bin edge for each feature and code."""
        return self.look_up(self.thresholds, features, codes, 0.5)

    def code_below(self, feature: int, edge: float) -> int:
        """Return the code of the bin with this upper edge; the inverse of :meth:`edges`."""
        column = self.layout.column_of[feature]
        return (
            int(np.searchsorted(self.thresholds[column], edge))
            if column < self.layout.n_numbers
            else 0
        )

    def look_up(
        self,
        tables: Sequence[np.ndarray],
        features: np.ndarray,
        codes: np.ndarray,
        default: np.ndarray | float,
    ) -> np.ndarray:
        """Look up each code in its feature's table, using ``default`` for non-numeric features."""
        columns = self.layout.column_of[features]
        result = np.full(len(features), default, float)
        for column in np.unique(columns[columns < self.layout.n_numbers]):
            result[columns == column] = tables[column][codes[columns == column]]
        return result


def midpoints(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoints, kept below ``high`` even when the bounds are adjacent doubles."""
    return np.minimum(low / 2 + high / 2, np.nextafter(high, 0))


def _compute_bin_thresholds(
    low: np.ndarray, high: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute equal-frequency bin thresholds.

    A value frequent enough to fill a bin gets only one; the other values, however rare, share the remaining bins evenly.
    """
    candidates = midpoints(high[:-1], low[1:])
    if len(counts) <= max_bins:
        return candidates
    top_k_totals = np.append(0, np.sort(counts)[::-1][: max_bins - 1].cumsum())
    bin_size = ((counts.sum() - top_k_totals) / np.arange(max_bins, 0, -1)).min()
    bin_fractions = np.minimum(counts / bin_size, 1)
    return candidates[np.diff(np.floor(bin_fractions.cumsum() - bin_fractions / 2)) > 0]
