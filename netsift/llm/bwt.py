"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Columns are processed from last to first, and
each pass inserts one more suffix of every string. Suffixes are never compared: the rank of a suffix is derived from
that of the suffix it extends. Between passes, the partial BWT and LCP array are spilled to a file, which is read
once sequentially and replaced by a new one.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem, SubTreeFileSystem

from netsift.sources.task_files import resolve_path

MAX_STRING_BYTES = 255
END_MARKER = 256


@dataclass(frozen=True)
class CollectionIndex:
    """A suffix index with one entry per non-empty suffix, in sorted order.

    ``positions`` and ``lengths`` locate the suffix in the data, ``bwt`` is the preceding byte (``END_MARKER`` for a
    whole string), and ``lcp`` is the length of its longest common prefix with the previous entry.
    """

    positions: np.ndarray
    lengths: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


def build_collection_index(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, work_dir: str
) -> CollectionIndex:
    """Index the strings at offsets ``starts`` in ``data``. Strings must be 1 to 255 bytes long and may overlap."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    last_bytes = data[starts + lengths - 1]
    # Row indices of the most recently inserted suffixes, in ascending order, and the ids of their strings.
    rows = string_ids = np.empty(0, np.intp)
    with _temp_directory(work_dir) as spill_fs:
        _write_spill_file(spill_fs, lengths[0], np.empty((2, 0), np.uint8))
        for column in reversed(range(lengths[0])):
            # A string becomes active at its last column. Its empty suffix sorts before all non-empty suffixes.
            n_active = np.count_nonzero(lengths > column)
            new_ids = np.arange(len(string_ids), n_active)
            rows, string_ids = np.concatenate(
                [new_ids, rows + n_active]
            ), np.concatenate([new_ids, string_ids])
            empty_suffixes = np.stack(
                [last_bytes[:n_active], np.zeros(n_active, np.uint8)]
            )
            bwt, lcp = np.hstack(
                [empty_suffixes, _consume_spill_file(spill_fs, column + 1)]
            )
            string_ids = string_ids[np.argsort(bwt[rows], kind="stable")]
            rows, bwt_and_lcp = _insert_suffixes(
                bwt, lcp, rows, data[starts[string_ids] + column - 1]
            )
            _write_spill_file(spill_fs, column, bwt_and_lcp)
        bwt, lcp = _consume_spill_file(spill_fs, 0)
    bwt = bwt.astype(np.uint16)
    bwt[rows] = END_MARKER
    psi = np.argsort(np.concatenate([last_bytes, bwt]), kind="stable") - len(last_bytes)
    return CollectionIndex(
        *_build_suffix_array(psi, rows[np.argsort(string_ids)], starts, lengths),
        bwt,
        lcp,
    )


def _insert_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, latest_rows: np.ndarray, next_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the suffixes at ``latest_rows`` by one byte. Return their new rows and the updated BWT and LCP array."""
    # A stable sort of the BWT gives psi, the inverse LF mapping: row t continues with the suffix in row psi[t].
    psi = np.argsort(bwt, kind="stable")
    is_latest = np.zeros(len(bwt), dtype=bool)
    is_latest[latest_rows] = True
    is_new = is_latest.take(psi)
    new_rows, is_old = np.flatnonzero(is_new), ~is_new
    bwt_and_lcp = np.zeros((2, len(bwt)), np.uint8)
    bwt_and_lcp[0][is_old], bwt_and_lcp[1][is_old] = (
        bwt[len(latest_rows) :],
        lcp[len(latest_rows) :],
    )
    bwt_and_lcp[0][new_rows] = next_bytes
    changed_rows = np.flatnonzero(is_new[1:] | is_new[:-1]) + 1
    bwt_and_lcp[1][changed_rows] = _compute_lcp(
        bwt, lcp, psi[changed_rows - 1], psi[changed_rows]
    )
    return new_rows, bwt_and_lcp


def _compute_lcp(
    bwt: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of extended suffix pairs: 1 + the minimum LCP between their rows, or 0 if the new bytes differ."""
    same_byte = bwt[start_rows] == bwt[end_rows]
    min_lcp = lcp[end_rows]
    non_adjacent = np.flatnonzero(same_byte & (end_rows - start_rows > 1))
    if len(non_adjacent):
        # reduceat also reduces the gaps between the requested ranges. Descending order makes those gaps empty.
        non_adjacent = non_adjacent[np.argsort(-start_rows[non_adjacent])]
        range_min = np.minimum.reduceat(
            lcp,
            np.column_stack(
                [start_rows[non_adjacent] + 1, end_rows[non_adjacent]]
            ).ravel(),
        )[::2]
        min_lcp[non_adjacent] = np.minimum(min_lcp[non_adjacent], range_min)
    return (min_lcp + 1) * same_byte


def _build_suffix_array(
    psi: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's suffix position and length by following ``psi`` from ``rows`` for all strings at once."""
    positions = np.empty(lengths.sum(), np.int64)
    suffix_lengths = np.empty(lengths.sum(), np.uint8)
    for column in range(lengths[0]):
        rows = rows[: np.count_nonzero(lengths > column)]
        positions[rows], suffix_lengths[rows] = (
            starts[: len(rows)] + column,
            lengths[: len(rows)] - column,
        )
        rows = psi[rows]
    return positions, suffix_lengths


@contextmanager
def _temp_directory(parent: str) -> Iterator[FileSystem]:
    """Create a unique directory for one index build, so task attempts never collide, and delete it on exit."""
    file_system, path = resolve_path(f"{parent}/{uuid.uuid4().hex}")
    file_system.create_dir(path)
    try:
        yield SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)


def _write_spill_file(
    spill_fs: FileSystem, column: int, bwt_and_lcp: np.ndarray
) -> None:
    with spill_fs.open_output_stream(f"from-column-{column}") as stream:
        stream.write(bwt_and_lcp.ravel())


def _consume_spill_file(spill_fs: FileSystem, column: int) -> np.ndarray:
    with spill_fs.open_input_stream(f"from-column-{column}") as stream:
        content = stream.read()
    spill_fs.delete_file(f"from-column-{column}")
    return np.frombuffer(content, np.uint8).reshape(2, len(content) // 2)
