"""Training rows packed into dictionary-encoded columnar blocks.

Serializing rows for Python costs more than any of the tree computations that follow. It is therefore done once, and
bins, bin thresholds and exact values are all read from these blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netsift.operators.batches import Batches, coalesce_batches, map_batches, to_matrix

_BATCH_BYTES = 20 * 2**20
_ROWS_PER_BLOCK = 2**16
_TYPES = {
    "row_keys": np.uint64,
    "y": np.uint8,
    "places": np.uint16,
    "values": np.float64,
    "ends": np.int64,
}


class ValueBlock(NamedTuple):
    """A dictionary-encoded block. For each entry of the compact row, ``places`` has a row of indices into its ``values``."""

    row_keys: np.ndarray
    y: np.ndarray
    places: np.ndarray
    values: list[np.ndarray]

    def columns(self) -> np.ndarray:
        """Decode the compact rows and return them transposed."""
        return np.stack(
            [
                dictionary.take(indices)
                for dictionary, indices in zip(self.values, self.places)
            ]
        )

    def take(self, rows: np.ndarray) -> "ValueBlock":
        """Select rows by index. The ``values`` dictionaries are unchanged, so they may contain unused entries."""
        return ValueBlock(
            self.row_keys.take(rows),
            self.y.take(rows),
            self.places.take(rows, axis=1),
            self.values,
        )

    def fields(self) -> dict[str, bytes]:
        """Serialize the block as one row of :func:`value_blocks`."""
        return {
            "row_keys": self.row_keys.tobytes(),
            "y": self.y.tobytes(),
            "places": pa.compress(self.places.ravel(), "zstd", asbytes=True),
            "values": np.concatenate(self.values).tobytes(),
            "ends": np.cumsum(
                [len(dictionary) for dictionary in self.values], dtype=np.int64
            ).tobytes(),
        }


def value_blocks(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pack ``row_no``, ``label`` and ``x`` into one row per block. Input that is already packed is returned unchanged.

    The ``keep`` columns must be numeric and non-null, and are passed through as raw arrays.
    """

    def pack_blocks(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _BATCH_BYTES):
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                chunk = batch.slice(start, _ROWS_PER_BLOCK)
                passthrough = {name: chunk[name].to_numpy().tobytes() for name in keep}
                yield pa.RecordBatch.from_pylist(
                    [_build_value_block(chunk).fields() | passthrough]
                )

    if "x" not in rows.columns:
        return rows
    schema = ", ".join(f"{name} binary" for name in (*_TYPES, *keep))
    return map_batches(rows.select("row_no", "label", "x", *keep), pack_blocks, schema)


def _build_value_block(rows: pa.RecordBatch) -> ValueBlock:
    encoded_columns = [
        pa.array(column).dictionary_encode()
        for column in np.ascontiguousarray(to_matrix(rows["x"]).T)
    ]
    indices = np.array(
        [column.indices.to_numpy() for column in encoded_columns], np.uint16
    )
    values = [column.dictionary.to_numpy() for column in encoded_columns]
    return ValueBlock(
        rows["row_no"].to_numpy().view(np.uint64),
        rows["label"].to_numpy().astype(np.uint8),
        indices,
        values,
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ValueBlock]:
    """Deserialize blocks one at a time from record batches of :func:`value_blocks`."""
    for batch in batches:
        for fields in zip(*batch.select(list(_TYPES)).columns):
            row_keys, y, indices, values, ends = (field.as_buffer() for field in fields)
            indices = pa.decompress(indices, 2 * len(y) * (len(ends) // 8), "zstd")
            row_keys, y, indices, values, ends = map(
                np.frombuffer, (row_keys, y, indices, values, ends), _TYPES.values()
            )
            yield ValueBlock(
                row_keys, y, indices.reshape(len(ends), -1), np.split(values, ends[:-1])
            )
