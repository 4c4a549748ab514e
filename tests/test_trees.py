"""Tests for tree ensemble scoring and serialization."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankloom.models.ranking_set import RankingSet
from rankloom.models.trees import CATEGORY, NUMBER, Node, Tree, TreeEnsemble
from rankloom.schema import ListColumns
from rankloom.sources.tables import create_small_df
from tests.builders import collect_column, make_examples_df, random_examples

COLUMNS = ListColumns()
FEATURE_NAMES = ["f0", "f1", "f2"]
EXAMPLES = random_examples([1, 2, 140, *[9] * 20])


def make_split_ranking_set(spark, examples=EXAMPLES):
    subset = F.expr("IF(qid > 45, 'validation', 'train')")
    return RankingSet(
        make_examples_df(spark, examples).withColumn("subset", subset),
        COLUMNS,
        FEATURE_NAMES,
    )


def score_examples(spark, model: TreeEnsemble, examples=EXAMPLES) -> dict[int, float]:
    return dict(
        make_examples_df(spark, examples)
        .select("row_id", model.score("features"))
        .collect()
    )


def test_table_round_trip_preserves_numeric_and_categorical_splits(spark):
    nodes = {
        0: Node(
            NUMBER, "price", threshold=10.0, missing_left=True, left_no=7, right_no=2
        ),
        2: Node(CATEGORY, "site", categories=[3, 5], left_no=1, right_no=4),
        7: Node(leaf_value=1.0),
        1: Node(leaf_value=2.0),
        4: Node(leaf_value=3.0),
    }
    ensemble = TreeEnsemble(
        ["price", "site"],
        [Tree(1, 0.5, nodes), Tree(2, 2.0, {0: Node(leaf_value=50.0)})],
    )
    reloaded = TreeEnsemble.from_table(ensemble.to_table(spark))
    rows = [(1, 10.0, 3), (2, None, None), (3, 10.5, 5), (4, 11.0, 4), (5, 11.0, None)]
    scored_df = create_small_df(
        spark, rows, "row_id int, price double, site bigint"
    ).withColumn("score", reloaded.score())
    assert collect_column(scored_df, "score") == [100.5, 100.5, 101.0, 101.5, 101.5]


def test_leaf_only_ensemble_scores_without_features(spark):
    ensemble = TreeEnsemble([], [Tree(1, 0.5, {0: Node(leaf_value=3.0)})])
    assert [row[0] for row in spark.range(2).select(ensemble.score()).collect()] == [
        1.5,
        1.5,
    ]


def test_from_table_rejects_cyclic_tree(spark):
    cyclic_ensemble = TreeEnsemble(
        ["x"], [Tree(1, 1.0, {0: Node(NUMBER, "x", left_no=0, right_no=1), 1: Node()})]
    )
    with pytest.raises(ValueError, match="exactly one split"):
        TreeEnsemble.from_table(cyclic_ensemble.to_table(spark))
