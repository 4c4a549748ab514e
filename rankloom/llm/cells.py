"""Pack many small integer rows into one binary cell per target partition to reduce shuffle overhead.

Shuffling a Spark row costs more than ten bytes and about a microsecond, which is too expensive for every word of a
corpus. Tables here are NumPy arrays of shape (n_columns, n_rows), and values are varint-encoded (7 bits per byte).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rankloom.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    find_run_offsets,
)

CELL_SCHEMA = "part int, cell binary"

_CONTINUATION_BIT = 0x80


def choose_partition_count(
    spark: SparkSession, num_rows: int, rows_per_partition: int
) -> int:
    """Return a partition count large enough that each partition fits in a task and no core is idle."""
    return max(
        ceil(num_rows / rows_per_partition), spark.sparkContext.defaultParallelism
    )


def pack_cells(columns: np.ndarray, row_offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode rows into one cell per run in ``row_offsets``, or into a single cell if it is omitted."""
    values = np.ascontiguousarray(columns.T, np.int64).ravel().view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return to_binary_array(
        data, offsets[[0, -1] if row_offsets is None else row_offsets * len(columns)]
    )


def unpack_cells(cells: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Decode cells into a single table, with rows in cell order."""
    data, _ = get_binary_buffers(
        cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    )
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        positions -= 1
        prev_bytes = data[positions]
        remaining = np.flatnonzero(prev_bytes >= _CONTINUATION_BIT)
        positions = positions[remaining]
        pending = pending[remaining]
        values[pending] = (
            values[pending] << 7 | prev_bytes[remaining] - _CONTINUATION_BIT
        )
    return np.ascontiguousarray(values.reshape(-1, num_columns).T)


def get_cell_offsets(cells: pa.Array, num_columns: int) -> np.ndarray:
    """Return each cell's row offsets in the output of ``unpack_cells``."""
    data, byte_offsets = get_binary_buffers(cells)
    return (
        np.searchsorted(np.flatnonzero(data < _CONTINUATION_BIT), byte_offsets)
        // num_columns
    )


def get_partition_order(
    hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order that ``partition_into_cells`` uses for ``hashes``, and the partition ids in that order."""
    partition_ids = (hashes.view(np.uint64) % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    return order, partition_ids[order]


def partition_into_cells(
    columns: np.ndarray, hashes: np.ndarray, num_partitions: int, **tags: int
) -> pa.RecordBatch:
    """Partition rows by ``hashes`` and pack them into a ``CELL_SCHEMA`` batch. ``tags`` add constant columns."""
    order, partition_ids = get_partition_order(hashes, num_partitions)
    offsets = find_run_offsets(partition_ids)
    fields = {
        "part": partition_ids[offsets[:-1]].astype(np.int32),
        "cell": pack_cells(columns.take(order, axis=1), offsets),
    }
    return pa.record_batch(
        fields | {name: np.full(len(offsets) - 1, tag) for name, tag in tags.items()}
    )
