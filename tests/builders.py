"""Builders for small handwritten or random test data, and pure-Python reference ranking metrics."""

from itertools import combinations
from math import log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rankloom.schema import TRAIN_COLUMNS
from rankloom.sources.tables import create_small_df


class Example(NamedTuple):
    row_id: int
    qid: int
    label: int
    features: list[float | None]


def make_log_df(
    spark: SparkSession, columns: dict[str, str] = TRAIN_COLUMNS, **values: list
) -> DataFrame:
    """Build a log from column values. By default row IDs count from 1, search and hotel IDs are 1, the rest null."""
    num_rows = len(next(iter(values.values()), []))
    values = {
        "row_id": range(1, num_rows + 1),
        "srch_id": [1] * num_rows,
        "prop_id": [1] * num_rows,
    } | values
    column_types = {"row_id": "bigint"} | columns
    rows = list(zip(*(values.get(name, [None] * num_rows) for name in column_types)))
    return create_small_df(
        spark,
        rows,
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()),
    )


def make_examples_df(spark: SparkSession, examples: list[Example]) -> DataFrame:
    return create_small_df(
        spark, examples, "row_id bigint, qid bigint, label int, features array<double>"
    )


def random_examples(
    group_sizes: list[int], seed: int = 0, width: int = 3
) -> list[Example]:
    """Generate interleaved query groups. Labels depend on the first two features, whose values often tie."""
    rng = np.random.default_rng(seed)
    qids = rng.permutation(np.repeat(np.arange(len(group_sizes)) * 3 - 4, group_sizes))
    features = rng.integers(0, 21, (len(qids), width)) / 20
    relevance = features[:, 0] - features[:, 1] + rng.normal(0, 0.15, len(qids))
    labels = np.digitize(relevance, [0.2, 0.5, 0.7])
    rows = zip(qids.tolist(), labels.tolist(), features.tolist())
    return [Example(2 * index + 1, *row) for index, row in enumerate(rows)]


def group_by_query(examples: list[Example]) -> list[list[Example]]:
    """Group examples by ascending query ID, with each group in input (``row_id``) order."""
    return [
        sorted(row for row in examples if row.qid == qid)
        for qid in sorted({row.qid for row in examples})
    ]


def dcg(labels: list[int], k: int = 0) -> float:
    return sum(
        (2**label - 1) / log2(position + 2)
        for position, label in enumerate(labels[: k or None])
    )


def ndcg(labels: list[int], k: int = 0, default: float = 0.0) -> float:
    ideal_dcg = dcg(sorted(labels, reverse=True), k)
    return dcg(labels, k) / ideal_dcg if ideal_dcg else default


def mean_ndcg_by(
    examples: list[Example], scores: dict[int, float], k: int = 5, default: float = 0.0
) -> float:
    rankings = [
        sorted(rows, key=lambda row: -scores[row.row_id])
        for rows in group_by_query(examples)
    ]
    return float(
        np.mean([ndcg([row.label for row in rows], k, default) for rows in rankings])
    )


def all_preference_pairs(
    examples: list[Example],
) -> list[tuple[Example, Example, float]]:
    """Return every preference pair as (better, worse, NDCG delta from swapping them in input order)."""
    pairs = []
    for rows in group_by_query(examples):
        ideal_dcg = dcg(sorted((row.label for row in rows), reverse=True))
        for (i, first), (j, second) in combinations(enumerate(rows), 2):
            if first.label != second.label:
                delta_ndcg = (
                    abs(
                        (2**first.label - 2**second.label)
                        * (1 / log2(i + 2) - 1 / log2(j + 2))
                    )
                    / ideal_dcg
                )
                pairs.append(
                    (first, second, delta_ndcg)
                    if first.label > second.label
                    else (second, first, delta_ndcg)
                )
    return pairs


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values in ``row_id`` order."""
    return [value for _, value in collect_sorted_rows(df, "row_id", column)]
