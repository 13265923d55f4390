"""NumPy and Arrow helpers for vectorized processing of texts and groups within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def copy_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    """Copy the given slices of ``data`` into a binary array. Slices may overlap."""
    content = data.tobytes()
    return pa.array(
        [
            content[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ],
        pa.binary(),
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of an array of non-null numeric lists, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists)
    ).astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to about ``target_size``. Items are never split."""
    return (
        slice(int(start), int(end))
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // target_size)
        )
    )


def slice_texts_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of ``texts``."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), target_bytes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches, buffering at least ``min_bytes``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= min_bytes:
            combined = pa.concat_batches(buffered)
            last_group_start = int(
                find_run_boundaries(*(np.asarray(combined[key]) for key in keys))[-2]
            )
            if last_group_start:
                yield combined[:last_group_start]
            buffered = [combined[last_group_start:]]
    if buffered:
        yield pa.concat_batches(buffered)
