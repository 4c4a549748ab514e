"""Helpers for converting Arrow columns to numpy and aggregating per-task results."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import RDD

# A tuple of numbers, arrays or nested tuples, summed element-wise.
Sums = tuple

# Maximum number of partial results that a single process has to merge.
FAN_IN = 64

# Up to this many partial results are collected directly on the driver, which saves a stage.
_MAX_COLLECTED_PARTITIONS = 16

# Buffered task output stays in memory up to this many bytes, then spills to a temporary file.
_HELD_BYTES = 64_000_000


def to_feature_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of feature vectors to a (rows, features) matrix, with NaN for null values."""
    if vectors.null_count or np.any(vectors.value_lengths().to_numpy() != width):
        raise ValueError(f"every row needs a vector of {width} features")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def with_buffered_output(
    partition_fn: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap a partition function so that its output is buffered until it has read all its input.

    A worker uses one connection for both input and output. If it writes while unread input accumulates, the buffers
    fill in both directions, and a dropped packet can then deadlock the two sides until the connection times out.
    """

    def run_buffered(partition: Iterator) -> Iterator:
        with SpooledTemporaryFile(_HELD_BYTES) as buffer:
            for result in partition_fn(partition):
                pickle.dump(result, buffer, pickle.HIGHEST_PROTOCOL)
            end = buffer.tell()
            buffer.seek(0)
            while buffer.tell() < end:
                yield pickle.load(buffer)

    return run_buffered


def _add_sums(left, right):
    if left is None or right is None:
        return right if left is None else left
    return (
        tuple(map(_add_sums, left, right)) if isinstance(left, tuple) else left + right
    )


def tree_sum(sums: RDD[Sums]) -> Sums | None:
    """Sum all elements, or return None for an empty RDD. Uses tree aggregation when there are many partitions."""
    fan_in = FAN_IN

    def sum_partition(index: int, partition: Iterator[Sums]) -> list[tuple]:
        return [(index // fan_in, reduce(_add_sums, partition, None))]

    if sums.getNumPartitions() > min(_MAX_COLLECTED_PARTITIONS, fan_in):
        while sums.getNumPartitions() > 1:
            num_partitions = ceil(sums.getNumPartitions() / fan_in)
            sums = (
                sums.mapPartitionsWithIndex(sum_partition)
                .partitionBy(num_partitions, int)
                .values()
            )
    return sums.fold(None, _add_sums)
