"""Compute each document's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from rankloom.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_run_ids,
    concat_ranges,
    hash_rows,
    sum_runs,
    mix_hash64,
    to_struct_array,
)
from rankloom.llm.cells import (
    CELL_SCHEMA,
    partition_into_cells,
    choose_partition_count,
    unpack_cells,
)
from rankloom.llm.texts import DOC_ID, TEXT, Words, map_text_batches, iter_text_batches

_SHINGLES_PER_PARTITION = 1_500_000

# Enough bits to distinguish nearly all shingles within a partition. Colliding shingles are simply treated as shared.
_COUNTING_HASH_BITS = 27


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets into them.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words.split(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    padded_hashes = np.insert(
        words.fingerprints()[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    starts = concat_ranges(
        words.bounds[:-1] + shingle_size * np.arange(len(texts)), shingle_counts
    )
    shingles = hash_rows(sliding_window_view(padded_hashes, shingle_size).T)[starts]
    offsets = lengths_to_offsets(shingle_counts)
    is_first_occurrence = ~pd.Index(shingles + offsets_to_run_ids(offsets)).duplicated()
    return shingles[is_first_occurrence], lengths_to_offsets(
        sum_runs(is_first_occurrence, offsets, np.int64)
    )


def extract_shingles(text: Column | str, shingle_size: int) -> Column:
    """Return the text's distinct shingle hashes as an array column."""
    return map_text_batches(
        text,
        lambda texts: to_list_array(*shingle_sets(texts, shingle_size)),
        "array<long>",
    )


def summarize_shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return a struct with the ``size`` of the text's shingle set and its 128-bit digest (``high`` and ``low``)."""

    def summarize(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_size)
        high = sum_runs(shingles, offsets)
        low = sum_runs(mix_hash64(shingles), offsets)
        return to_struct_array(size=np.diff(offsets), high=high, low=low)

    return map_text_batches(text, summarize, "struct<size:long,high:long,low:long>")


def count_unique_shingles(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Count, per doc_id, the shingles that occur in no other row.

    The ``private`` column is a close lower bound on that count. Documents with a count of 0 are omitted.
    Shingles are deduplicated per batch before the shuffle, so even the most frequent ones cannot skew a partition.
    """
    num_partitions = choose_partition_count(
        docs.sparkSession, total_shingles, _SHINGLES_PER_PARTITION
    )

    def emit_distinct_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            shingles, offsets = shingle_sets(batch[TEXT], shingle_size)
            codes, distinct_shingles = pd.factorize(shingles)
            doc_ids = np.empty(len(distinct_shingles), np.int64)
            doc_ids[codes] = np.repeat(batch[DOC_ID].to_numpy(), np.diff(offsets))
            flagged_hashes = (distinct_shingles >> 32) % (
                1 << _COUNTING_HASH_BITS
            ) << 1 | (np.bincount(codes) > 1)
            yield partition_into_cells(
                np.stack([flagged_hashes, doc_ids]), distinct_shingles, num_partitions
            )

    def count_unique_in_partition(cells: pa.Table) -> pa.Table:
        flagged_hashes, doc_ids = unpack_cells(cells["cell"], 2)
        is_unique = ~pd.Index(flagged_hashes >> 1).duplicated(keep=False) & (
            flagged_hashes & 1 == 0
        )
        doc_counts = np.stack(np.unique(doc_ids[is_unique], return_counts=True))
        return pa.table(
            partition_into_cells(doc_counts, mix_hash64(doc_counts[0]), num_partitions)
        )

    def sum_counts_by_doc(cells: pa.Table) -> pa.Table:
        doc_ids, counts = unpack_cells(cells["cell"], 2)
        codes, distinct_doc_ids = pd.factorize(doc_ids)
        return pa.table(
            {
                DOC_ID: distinct_doc_ids,
                "private": np.bincount(codes, counts).astype(np.int64),
            }
        )

    partial_counts_df = (
        docs.mapInArrow(emit_distinct_shingles, CELL_SCHEMA)
        .groupBy("part")
        .applyInArrow(count_unique_in_partition, CELL_SCHEMA)
    )
    return partial_counts_df.groupBy("part").applyInArrow(
        sum_counts_by_doc, f"{DOC_ID} long, private long"
    )
