"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from rankloom.llm.line_dedup import mark_repeated_lines, remove_repeated_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents_df,
    with_conflicting_columns,
)


def reference_line_dedup(texts: list[str | None], window_lines: int) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_lines + 1):
            window = tuple(lines[start : start + window_lines])
            if window in seen and "".join(window).strip(" \t\r"):
                removed.update(range(start, start + window_lines))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((deduped_text, len(lines), sorted(removed)))
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_removes_later_duplicates_within_and_across_documents(spark, width):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "b", "A", "c d", "é", "", " "], k=size % 14))
        for size in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n\n\n\n\n",
        *["hot\nhot line\nhottest"] * 80,
        "\n".join(map(str, [*range(30_000)] * 2)),
    ]
    marked_df = mark_repeated_lines(
        make_documents_df(spark, list(enumerate(texts))), window_lines=width
    )
    assert [
        tuple(dedup)
        for _, dedup in sorted(marked_df.select("doc_id", "dedup").collect())
    ] == reference_line_dedup(texts, width)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nown"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, None),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeated_lines(docs_df)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, "own"),
        (5, None),
        *[(5, "a\nb\nc")] * 2,
        *[(7, "")] * 2,
    ]
    assert_columns_unchanged(result_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    remove_repeated_lines(make_documents_df(spark, [(1, "a")])).filter(
        "text <> ''"
    ).explain()
    assert capsys.readouterr().out.count("split(") == 2
