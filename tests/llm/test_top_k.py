"""Test the no-random-access (NRA) top-k search against brute-force scoring of every pair."""

from operator import mul

import numpy as np
import pytest
from pyspark.errors import PythonException

from rankloom.llm.top_k import (
    SortedLists,
    quantize_vector,
    select_top_k,
    find_top_inner_products,
)
from rankloom.sources.tables import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("magnitude", [2, 300, 10**9])
def test_top_k_matches_brute_force_including_ties(spark, magnitude):
    rows = list(
        enumerate(
            np.random.default_rng(3).integers(-magnitude, magnitude, (400, 6)).tolist(),
            start=-50,
        )
    )
    rows += [(vec_id, rows[0][1]) for vec_id in range(400, 600)] + [
        (700, []),
        (701, [0] * 6),
        (702, [1, 2]),
        rows[3],
    ]
    invalid_rows = [(None, [1] * 6), (800, None), (801, [1, None, 1, 1, 1, 1])]
    queries = [*rows[::10], rows[-3], rows[-2]]
    result_df = find_top_inner_products(
        *(
            make_vectors_df(spark, valid_rows + invalid_rows)
            for valid_rows in (queries, rows)
        ),
        5,
        60,
        40,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, 5)


def test_scan_terminates_early_and_resolves_top_k_vectors():
    vectors = np.random.default_rng(4).integers(-3, 4, (1_000, 8)).astype(float)
    vectors[[17, 400], :7] = 100
    sorted_lists = SortedLists(vectors)
    _, top_indices = select_top_k(
        sorted_lists, np.arange(1_000), np.ones((1, 8)), np.array([-1]), 2
    )
    assert sorted(top_indices) == [17, 400] and sorted_lists.remaining == 500
    assert np.array_equal(sorted_lists.resolve(top_indices), vectors[top_indices])


def test_returns_fewer_than_k_results_with_few_or_no_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, [1, 2]), (2, [3, -4])])
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted_rows(find_top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert (
        find_top_inner_products(vectors_df, empty_df).collect()
        == find_top_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_raises_on_64_bit_score_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        find_top_inner_products(
            make_vectors_df(spark, [(1, [2**40])]),
            make_vectors_df(spark, [(2, [2**40])]),
        ).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = list(
        enumerate(
            [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
        )
    )
    quantized_df = create_small_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).select("vec_id", quantize_vector("embedding"))
    assert [vector for _, vector in sorted(quantized_df.collect())] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]
