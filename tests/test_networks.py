"""Tests for network scoring and training, with and without hidden layers."""

from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.errors import PythonException

from rankloom.models import records
from rankloom.models.linear import fit_linear_ranknet
from rankloom.models.network import ACTIVATIONS, INPUTS_SCHEMA, UNITS_SCHEMA, Network
from rankloom.models.ranking_set import RankingSet
from rankloom.models.solvers import SOLVERS
from rankloom.schema import ListColumns
from rankloom.sources.tables import read_table, create_small_df
from tests.builders import (
    Example,
    all_preference_pairs,
    collect_column,
    make_examples_df,
    random_examples,
)


def make_ranking_set(
    spark, examples: list[Example], num_features: int = 3
) -> RankingSet:
    return RankingSet(
        make_examples_df(spark, examples),
        ListColumns(),
        [f"f{index}" for index in range(num_features)],
    )


def test_loaded_network_imputes_caps_and_scales_inputs(spark):
    inputs_df = create_small_df(
        spark,
        [("b", 1, 0.0, 9.0, 0.0, 1.0), ("a", 0, 7.0, 5.0, 1.0, 2.0)],
        INPUTS_SCHEMA,
    )
    units = [
        (3, 2, 0, "linear", 0.5, [1.0, 10.0]),
        (2, 1, 1, "linear", 0.0, [0.0, 1.0]),
        (1, 1, 0, "relu", 0.0, [1.0, 0.0]),
    ]
    network = Network.from_tables(
        inputs_df, create_small_df(spark, units, UNITS_SCHEMA)
    )
    df = create_small_df(
        spark,
        [(1, None, -1), (2, -3.0, 20), (3, 3.0, None)],
        "row_id int, a double, b int",
    )
    assert collect_column(df.withColumn("score", network.score()), "score") == [
        -7.5,
        90.5,
        1.5,
    ]
    with pytest.raises(ValueError, match="one weight per output"):
        Network.from_tables(inputs_df, create_small_df(spark, units[:2], UNITS_SCHEMA))


@pytest.mark.parametrize("name", ACTIVATIONS)
def test_activation_derivatives_match_finite_differences(name):
    activation = ACTIVATIONS[name]
    points = np.array([-3.0, -0.4, 0.3, 2.0])
    finite_differences = (
        activation.apply(points + 1e-6) - activation.apply(points - 1e-6)
    ) / 2e-6
    np.testing.assert_allclose(
        activation.slope(activation.apply(points)), finite_differences, atol=1e-6
    )


@pytest.mark.parametrize("name", SOLVERS)
def test_each_solver_minimizes_a_convex_quadratic(name):
    params = np.array([1.0, -2.0])
    state = np.zeros((2, 2))
    for step in range(1, 5_000):
        params -= SOLVERS[name].learning_rate * SOLVERS[name].direction(
            params * [1, 4], state, step
        )
    np.testing.assert_allclose(params, 0, atol=0.02)


def make_conflicting_lists() -> list[Example]:
    """Build one list whose 250,000 pairs favor feature 1 and 200 lists whose 7,200 pairs favor feature 0."""
    rng, examples = np.random.default_rng(3), []
    for qid, size in enumerate([1_000, *[12] * 200]):
        for label in rng.permutation(np.arange(size) % 2).tolist():
            signal = label - 0.5 + rng.normal(0, 0.05)
            examples.append(
                Example(
                    len(examples),
                    qid,
                    label,
                    [signal, -signal] if qid else [-signal, signal],
                )
            )
    return examples


@pytest.mark.parametrize("segment_rows", [1_000, 16])
def test_linear_ranker_converges_to_minimum(spark, as_if_large, segment_rows):
    examples = [
        row._replace(features=[*row.features, row.qid / 10])
        for row in random_examples([1, 5, 12, 90])
    ]
    with as_if_large(segment_rows):
        weights = fit_linear_ranknet(make_ranking_set(spark, examples, 4))
    differences = np.array(
        [
            np.subtract(better.features, worse.features)
            for better, worse, _ in all_preference_pairs(examples)
        ]
    )
    gradient = (
        -differences.T @ (1 / (1 + np.exp(differences @ weights))) / len(differences)
        + 2e-4 * weights
    )
    assert np.abs(gradient).max() < 1e-9 and abs(weights[3]) < 1e-9


@pytest.mark.parametrize(
    "examples", [[], [Example(1, 1, 1, [0.3, 0.1]), Example(2, 2, 0, [0.5, 0.9])]]
)
def test_linear_weights_are_zero_without_pairs(spark, examples):
    assert fit_linear_ranknet(make_ranking_set(spark, examples, 2)).tolist() == [0, 0]


@pytest.mark.parametrize(
    ("odd_row", "complaint"),
    [
        (Example(2, 1, None, [0.1]), "cannot lack"),
        (Example(2, 1, 0, [0.1, 0.2]), "vector of 1"),
    ],
)
def test_null_label_or_wrong_feature_count_raises(spark, odd_row, complaint):
    with pytest.raises(PythonException, match=complaint):
        fit_linear_ranknet(
            make_ranking_set(spark, [Example(1, 1, 1, [0.3]), odd_row], 1)
        )


def test_tree_sum_aggregates_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(records, "FAN_IN", 3)
    partial_sums = spark.sparkContext.range(8, numSlices=11).map(
        lambda x: (x, np.ones(2))
    )
    total, vector_total = records.tree_sum(partial_sums)
    assert (total, vector_total.tolist()) == (28, [8, 8])
