"""A compact representation of feature rows whose size is independent of the vocabulary size.

A compact row is a single array ``x``: the unscaled numeric features, followed by the index of the active one-hot
indicator for each categorical column, or -1 if none is active.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NO_INDICATOR = -1


@dataclass(frozen=True, eq=False)
class FeatureLayout:
    """Maps each model feature to its column of ``x`` via ``column_of``. The first ``n_numbers`` columns are numeric."""

    column_of: np.ndarray
    n_numbers: int

    @property
    def width(self) -> int:
        return len(self.column_of)

    @property
    def numbers(self) -> np.ndarray:
        """The indices of the numeric model features."""
        return np.flatnonzero(self.column_of < self.n_numbers)

    def values(self, x: np.ndarray, feature: int) -> np.ndarray:
        """Extract one model feature from compact rows."""
        column = self.column_of[feature]
        return (
            x[:, column]
            if column < self.n_numbers
            else (x[:, column] == feature).astype(float)
        )

    def varying(self, x: np.ndarray) -> np.ndarray:
        """Return the indices of the model features that are not constant across the compact rows."""
        is_varying = (x != x[0]).any(axis=0)
        indicators = np.unique(
            x[:, self.n_numbers :][:, is_varying[self.n_numbers :]]
        ).astype(np.int64)
        return np.append(
            self.numbers[is_varying[: self.n_numbers]],
            indicators[indicators != NO_INDICATOR],
        )

    def weighted_sums(self, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with the model features of each compact row."""
        indicators = x[:, self.n_numbers :].astype(np.intp)
        indicator_sums = np.where(
            indicators != NO_INDICATOR, weights[:, indicators], 0.0
        ).sum(axis=2)
        return weights[:, self.numbers] @ x[:, : self.n_numbers].T + indicator_sums

    def sparse_vectors(self, x: np.ndarray) -> pa.Array:
        """Convert compact rows to MLlib sparse vectors."""
        numeric_values = x[:, : self.n_numbers]
        indicators = x[:, self.n_numbers :]
        indices = np.hstack(
            [np.broadcast_to(self.numbers, numeric_values.shape), indicators]
        ).astype(np.int32)
        order = indices.argsort(axis=1)
        values = np.take_along_axis(
            np.hstack([numeric_values, indicators != NO_INDICATOR]), order, axis=1
        )
        is_nonzero = values != 0
        offsets = np.append(0, is_nonzero.sum(axis=1).cumsum()).astype(np.int32)
        fields = {
            "type": np.zeros(len(x), np.int8),
            "size": np.full(len(x), self.width, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, np.take_along_axis(indices, order, axis=1)[is_nonzero]
            ),
            "values": pa.ListArray.from_arrays(offsets, values[is_nonzero]),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
