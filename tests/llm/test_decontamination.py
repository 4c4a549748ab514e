"""Tests for the FM-index and decontamination against brute-force reference scans."""

import random
import re
import time
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm.decontamination import (
    DecontaminationSettings,
    mark_contamination,
    remove_contamination,
)
from rankloom.llm.fm_index import FmIndex, WaveletTree, build_suffix_array
from rankloom.sources.tables import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents_df,
    ascii_lower,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items: list[tuple]):
    return create_small_df(spark, items, "item_id long, text string")


@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
@settings(deadline=None)
def test_fm_index_finds_all_occurrences(symbols, phrases):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    padded = np.array(
        [[0] * (4 - len(phrase)) + phrase for phrase in phrases], int
    ).reshape(-1, 4)
    matches = FmIndex(np.array(symbols), sample_every=7).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_wavelet_tree_rank_counts_preceding_occurrences():
    symbols = np.random.default_rng(0).integers(0, 37, 256)
    positions = np.arange(256)
    tree = WaveletTree(symbols)
    expected_ranks = [
        np.sum(symbols[:position] == symbols[position]) for position in positions
    ]
    assert np.array_equal(tree.access(positions), [symbols, expected_ranks])
    assert np.array_equal(
        tree.rank(np.full(256, 5), positions + 1), np.cumsum(symbols == 5)
    )


def reference_contamination_scan(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text))
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    byte_offsets = list(
        accumulate((len(character.encode()) for character in text or ""), initial=0)
    )
    spans = [(*span, byte_offsets[span[2]], byte_offsets[span[3]]) for span in spans]
    return len(words), spans, sorted(map(str, item_ids - {None})), len(hit_positions)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 700, "block_bytes": 200}],
    ids=["one pass", "many passes"],
)
def test_spans_and_item_ids_match_reference_scan(spark, sizes):
    rng = random.Random(2)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice([" ", ", ", "\n_"]) + rng.choice("aAbéÉ😀7")
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(3 + item_id % 8)) for item_id in range(5, 25)]
    items += [
        items[0],
        (30, items[1][1]),
        (None, generate_text(9)),
        (31, None),
        (32, "?!"),
        (33, "x"),
        (34, "end start"),
    ]
    texts = [
        *(generate_text(size) for size in range(80)),
        *EDGE_CASE_TEXTS,
        "end",
        "start",
        generate_text(20_000),
        *[items[4][1]] * 40,
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    marked_df = mark_contamination(
        docs_df,
        make_benchmark_df(spark, items),
        settings=DecontaminationSettings(4, **sizes),
    )
    actual = [
        tuple(contamination)
        for _, contamination in sorted(
            marked_df.select("doc_id", "contamination").collect()
        )
    ]
    assert actual == [reference_contamination_scan(text, items, 4) for text in texts]


def test_removes_only_contaminated_spans(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"Süß: {passage.upper()}, eleven! Mid {passage}"),
        (2, "One two three."),
        (None, passage),
        (3, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[0]]))
    result_df = remove_contamination(
        docs_df, make_benchmark_df(spark, [(1, f"{passage} eleven twelve")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, ""),
        *[(1, "Süß: ! Mid ")] * 2,
        rows[1],
        (3, None),
    ]
    assert_columns_unchanged(result_df, docs_df)


def test_removes_many_spans_from_long_text_in_linear_time(spark):
    docs_df = make_documents_df(spark, [(1, "schön, leaked answer; 語 " * 200_000)])
    start_time = time.monotonic()
    result_df = remove_contamination(
        docs_df, make_benchmark_df(spark, [(1, "Leaked answer")])
    )
    assert result_df.first().text == "schön, ; 語 " * 200_000
    # Rescanning from the start of the text for every span would take 4 * 10 ** 11 steps.
    assert time.monotonic() - start_time < 120


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_sorted_rows(
        remove_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
    ) == [(1, "a b")]
    assert (
        remove_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
