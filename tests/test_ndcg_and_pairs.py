"""Tests for ranking metrics, preference pairs and pairwise losses against known values and brute-force results."""

from math import exp

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankloom.operators.ndcg import compute_list_ndcg, mean_ndcg
from rankloom.schema import ListColumns
from rankloom.sources.tables import create_small_df
from tests.builders import (
    Example,
    make_examples_df,
    group_by_query,
    ndcg,
    random_examples,
    collect_sorted_rows,
)

COLUMNS = ListColumns()

TWO_QUERIES = [
    Example(row_id, qid, label, [])
    for row_id, (qid, label) in enumerate([(1, 0), (1, 1), (1, 0), (2, 0), (2, 2)])
]


def test_mean_ndcg_includes_lists_without_relevant_rows(spark):
    rows = [
        ("a", 1, 0, 0.9),
        ("a", 2, 5, 0.9),
        ("a", 3, 1, None),
        ("b", 1, 0, 0.1),
        ("b", 2, 0, 0.2),
    ]
    scored_df = create_small_df(
        spark, rows, "topic string, place int, grade int, score double"
    )
    columns = ListColumns("topic", "place", "grade")
    assert collect_sorted_rows(mean_ndcg(scored_df, columns)) == [
        (2, pytest.approx(0.317076, abs=1e-6))
    ]
    assert collect_sorted_rows(mean_ndcg(scored_df, columns, empty_score=1)) == [
        (2, pytest.approx(0.817076, abs=1e-6))
    ]


@pytest.mark.parametrize("cutoffs", [(1, 5), (0, 3)])
def test_list_ndcg_supports_multiple_rankers_and_cutoffs(spark, as_if_large, cutoffs):
    examples = random_examples([1, 2, 7, 7, 150])
    rankers = {"first": F.col("features")[0], "second": F.col("features")[1]}
    with as_if_large(20):
        ndcg_df = compute_list_ndcg(
            make_examples_df(spark, examples), rankers, COLUMNS, cutoffs
        )
        actual = {(row.qid, row.ranker, row.k): row.ndcg for row in ndcg_df.collect()}
    expected = {
        (rows[0].qid, name, k): ndcg(
            [row.label for row in sorted(rows, key=lambda row: -row.features[index])], k
        )
        for rows in group_by_query(examples)
        for index, name in enumerate(rankers)
        for k in cutoffs
    }
    assert actual == pytest.approx(expected)
