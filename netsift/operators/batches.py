"""Run NumPy code on Arrow batches, for the few steps that are too expensive with built-in expressions."""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

Batches = Iterator[pa.RecordBatch]


def register_pickle_by_value() -> None:
    """Serialize this package's code by value with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["netsift"])


def make_arrow_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF."""
    register_pickle_by_value()
    return F.arrow_udf(lambda *columns: func(*columns), result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with a function from this package, pickled by value."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Combine batches to at least ``min_bytes`` each, except the last, to amortize high per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield from combined.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def map_vectors(
    df: DataFrame,
    funcs_by_column: Mapping[str, Callable[[np.ndarray], pa.Array]],
    result_type: DataType,
    batch_bytes: int = 0,
) -> DataFrame:
    """Replace each named array column with the result of its function, which receives each batch as a matrix."""

    def transform_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, batch_bytes):
            results = {
                name: func(to_matrix(batch[name]))
                for name, func in funcs_by_column.items()
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | results
            )

    fields = [
        StructField(field.name, result_type) if field.name in funcs_by_column else field
        for field in df.schema
    ]
    return map_batches(df, transform_batches, StructType(fields))
