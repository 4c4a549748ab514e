"""N-gram tables that are too large for a single task, and batched lookups against them.

A table is hash-partitioned on its full key, and each input block deduplicates its keys before requesting them.
This limits skew: however frequent a word or phrase is, its partition gets at most one request for it per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import factorize_rows, hash_rows
from rankloom.llm.cells import (
    CELL_SCHEMA,
    get_cell_offsets,
    partition_into_cells,
    get_partition_order,
    pack_cells,
    unpack_cells,
)
from rankloom.llm.staging import staged

_MESSAGE_SCHEMA = f"{CELL_SCHEMA}, block long"


@dataclass(frozen=True)
class NgramTable:
    """A table with ``words`` key columns and ``values`` value columns, hashed into ``parts`` partitions.

    ``cells`` holds the materialized data, with at most one packed cell per partition.
    """

    cells: DataFrame
    parts: int
    words: int
    values: int


@dataclass(frozen=True)
class NgramLookup:
    """A lookup in ``table``, keyed by the ``columns`` slice of each n-gram's words."""

    table: NgramTable
    columns: slice


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row as a single-row table, so that large rows can be processed one at a time."""
    return (
        pa.table(batch.slice(i, 1)) for batch in batches for i in range(batch.num_rows)
    )


def _run_lookup(
    blocks: DataFrame, extract_ngrams: Callable, lookup: NgramLookup, num_replicas: int
) -> DataFrame:
    columns = lookup.columns
    num_parts = lookup.table.parts
    key_width = lookup.table.words
    value_width = lookup.table.values

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(batches):
            keys, _ = factorize_rows(extract_ngrams(block)[columns])
            yield partition_into_cells(
                keys, hash_rows(keys), num_parts, block=block["block"][0].as_py()
            )

    def serve_requests(requests: pa.Table, partition: pa.Table) -> pa.Table:
        entries = unpack_cells(partition["cell"], key_width + value_width)
        cells = requests["cell"].combine_chunks()
        indices = pd.Index(hash_rows(entries[:key_width])).get_indexer(
            hash_rows(unpack_cells(cells, key_width))
        )
        results = pack_cells(
            np.pad(entries[key_width:], [(0, 0), (0, 1)]).take(indices, axis=1),
            get_cell_offsets(cells, key_width),
        )
        return pa.table(
            {"part": requests["part"], "cell": results, "block": requests["block"]}
        )

    requests = blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA).withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(num_replicas))
    )
    replicated = lookup.table.cells.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = requests.groupBy("part", "copy").cogroup(
        replicated.groupBy("part", "copy")
    )
    return staged(
        cogrouped.applyInArrow(serve_requests, _MESSAGE_SCHEMA), "gram-replies"
    )


def lookup_ngrams(
    blocks: DataFrame,
    extract_ngrams: Callable[[pa.Table], np.ndarray],
    lookups: Sequence[NgramLookup],
    process_block: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
    num_replicas: int = 1,
) -> DataFrame:
    """Run ``lookups`` for all n-grams of each materialized block and return the output of ``process_block``.

    ``blocks`` has one row per ``block``, and ``extract_ngrams`` returns that row's n-grams. ``process_block``
    receives the row and, for each lookup, the values of every n-gram, with 0 for missing keys. Each table partition
    is replicated across ``num_replicas`` tasks, which keeps tasks small when requests far outnumber table entries.
    """
    lookup_specs = [
        (lookup.columns, lookup.table.parts, lookup.table.values) for lookup in lookups
    ]

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, results = extract_ngrams(block), []
        for lookup_id, (columns, num_parts, value_width) in enumerate(lookup_specs):
            keys, inverse = factorize_rows(ngrams[columns])
            cells = responses.filter(
                pc.equal(responses["question"], lookup_id)
            ).sort_by("part")["cell"]
            values = np.empty((value_width, keys.shape[1]), np.int64)
            values[:, get_partition_order(hash_rows(keys), num_parts)[0]] = (
                unpack_cells(cells, value_width)
            )
            results.append(values.take(inverse, axis=1))
        return process_block(block, results)

    responses = (
        _run_lookup(blocks, extract_ngrams, lookup, num_replicas).withColumn(
            "question", F.lit(lookup_id)
        )
        for lookup_id, lookup in enumerate(lookups)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.unionByName, responses).groupBy("block")
    )
    return cogrouped.applyInArrow(merge_responses, schema)
