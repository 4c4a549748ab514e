"""Working on whole texts inside tasks, a bounded slice of an Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import quoted
from rankloom.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_runs,
    mix_hash64,
)

DOC_ID = "doc_id"
TEXT = "text"

WHITESPACE = b"\t\n\v\f\r "
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

TEXT_BATCH_BYTES = 2 << 20

# What a row counts besides its text, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 128


def _split_rows_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
        )
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold at most ``limit`` bytes plus one text. No text is ever cut."""
    return (
        batch[rows]
        for batch in batches
        for rows in _split_rows_by_bytes(batch[TEXT], limit)
    )


def map_text_batches(
    text: Column | str,
    work: Callable[[pa.Array], pa.Array],
    kind: str,
    limit: int = TEXT_BATCH_BYTES,
) -> Column:
    """A column of SQL type ``kind`` that ``work`` computes from one slice of texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            work(texts[rows])
            for texts in batches
            for rows in _split_rows_by_bytes(texts, limit)
        )

    # The mark keeps the optimizer from running the function a second time for a filter on its result.
    return F.arrow_udf(apply, kind).asNondeterministic()(text)


def concat_text_bytes(texts: pa.Array, lead: bytes = b" ") -> tuple[bytes, np.ndarray]:
    """All texts in one buffer, each behind ``lead``, and their bounds in it. Null counts as empty."""
    data, bounds = get_binary_buffers(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()).fill_null(b""), lead)
    )
    return data.tobytes(), bounds


def byte_mask(data: bytes, members: bytes) -> np.ndarray:
    """Whether each byte of ``data`` is one of ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts, with A to Z in lower case.

    Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``, which index ``vocabulary``.
    ``starts`` and ``ends`` are their places in the ``joined_bytes`` of the texts.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split at runs of ``separators``: ASCII characters other than letters, the space among them."""
        data, text_bounds = concat_text_bytes(texts)
        edges = np.flatnonzero(np.diff(byte_mask(data, separators), append=True)) + 1
        starts, ends = edges[::2], edges[1::2]
        words = to_binary_array(
            data.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            words.indices.to_numpy(),
            np.searchsorted(starts, text_bounds),
            words.dictionary,
            starts,
            ends,
        )

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash for each word of the vocabulary, the same in every task."""
        data, bounds = get_binary_buffers(self.vocabulary)
        return mix_hash64(
            sum_runs(mix_hash64(concat_ranges(0, np.diff(bounds)) << 8 | data), bounds)
        )


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` bears it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def columns_with_overrides(rows: DataFrame, **replaced: Column) -> list[Column]:
    """The columns of ``rows`` by name, with other expressions in the place of some."""
    return [
        replaced[name].alias(name) if name in replaced else F.col(quoted(name))
        for name in rows.columns
    ]
