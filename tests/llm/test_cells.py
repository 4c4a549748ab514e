"""Tests for packing integer rows into cells and splitting texts into words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm.arrays import hash_rows
from rankloom.llm.cells import (
    get_cell_offsets,
    partition_into_cells,
    pack_cells,
    unpack_cells,
)
from rankloom.llm.texts import Words, iter_text_batches
from tests.llm.corpora import spaced_words

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20_000)


@given(st.lists(st.tuples(INTEGERS, INTEGERS)))
@settings(deadline=None)
def test_packed_rows_round_trip_and_are_partitioned_by_hash(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack_cells(pack_cells(columns), 2), columns)
    cells = partition_into_cells(columns, hash_rows(columns), 5)
    unpacked = unpack_cells(cells["cell"], 2)
    assert sorted(zip(*unpacked.tolist())) == sorted(rows)
    partition_ids = np.repeat(
        cells["part"], np.diff(get_cell_offsets(cells["cell"], 2))
    )
    assert np.array_equal(partition_ids, hash_rows(unpacked).view(np.uint64) % 5)


@given(st.lists(st.none() | st.text("aAé語 \n\t\x00")))
@settings(deadline=None)
def test_words_match_whitespace_split(texts):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(spaced_words, texts))
    assert len(set(words.fingerprints())) == len(words.vocabulary)


def test_text_batches_are_bounded_and_keep_texts_intact():
    texts = ["a" * 900, None, "b" * 5_000, *[""] * 40]
    batches = [
        batch["text"].to_pylist()
        for batch in iter_text_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(batches, []) == texts and max(map(len, batches)) <= 8
