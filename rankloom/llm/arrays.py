"""NumPy and Arrow helpers for ragged arrays: many short runs stored contiguously in a flat array."""

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixer in which every output bit depends on all input bits."""
    # Constants from the SplitMix64 generator.
    bits = values.astype(np.int64, copy=False).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of a table with shape (n_columns, n_rows)."""
    hashes = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        hashes = mix_hash64(hashes ^ column)
    return hashes


def factorize_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of an (n_columns, n_rows) table in first-seen order, and each input row's code."""
    codes, unique_hashes = pd.factorize(hash_rows(columns))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return columns.take(unique_indices, axis=1), codes


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(
    values, offsets: np.ndarray, mask: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets, with nulls where ``mask`` is true."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
