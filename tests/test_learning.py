"""Tests that training queries and end-to-end runs clearly outperform input order, including on held-out lists."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from rankloom.models.solvers import SOLVERS
from rankloom.queries import training
from rankloom.queries.ingest_sql import INGEST_SEARCH_LOGS
from rankloom.queries.lists_sql import PAIR_TRAINING_SET
from rankloom.queries.scoring_sql import TREE_SCORES
from rankloom.queries.shared_sql import ndcg
from rankloom.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

FEW_TREES = 3


def compute_ndcg_lifts(
    scored: pa.Table,
    data_dir: str,
    by: str = "subset",
    query_col: str = "qid",
    baseline: str = "row_id",
) -> dict:
    """Return the mean NDCG@5 lift of the scores over the ``baseline`` ordering, grouped by ``by``."""
    assert np.isfinite(scored["score"].to_numpy()).all()
    list_keys = f"{query_col}, part"
    sql = f"""
        WITH parts AS (SELECT *, {by} AS part FROM scored)
        SELECT part, avg(model.ndcg - plain.ndcg) AS lift
        FROM {ndcg("parts", "score DESC", 5, list_keys)} AS model JOIN {ndcg("parts", baseline, 5, list_keys)} AS plain
        USING ({list_keys}) GROUP BY part
    """
    return {
        row["part"]: row["lift"]
        for row in run_sql(sql, data_dir, scored=scored).to_pylist()
    }


def input_order_ndcg(
    labeled_table: str, data_dir: str, query_col: str = "srch_id", empty_score: int = 0
) -> float:
    sql = f"SELECT avg(IF(idcg > 0, ndcg, {empty_score})) FROM {ndcg(labeled_table, 'row_id', 5, query_col)}"
    return run_sql(sql, data_dir)[0][0].as_py()


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (training.ranknet_fit, {}),
        (training.lambdarank_fit, {}),
        (training.lambdamart_fit, {"trees": FEW_TREES}),
    ],
)
def test_generic_rankers_outperform_input_order(spark, small_dir, query, options):
    scored = query(spark, small_dir, **options).toArrow()
    examples = run_sql("SELECT row_id, qid, label FROM rank_examples", small_dir)
    assert_same_rows(scored.drop_columns(["subset", "score"]), examples)
    lifts = compute_ndcg_lifts(scored, small_dir)
    assert lifts["train"] > 0.25 and lifts["validation"] > 0.25


def test_network_train_and_validation_losses_decrease(spark, small_dir):
    curve = sorted(training.network_training_curve(spark, small_dir).collect())
    assert [row.epoch for row in curve] == [1, 2, 3, 4, 5]
    assert (
        curve[-1].train_loss < curve[0].train_loss
        and curve[-1].validation_loss < curve[0].validation_loss
    )


def test_each_solver_improves_ndcg_and_produces_distinct_scores(spark, small_dir):
    scored = training.solver_comparison(spark, small_dir).toArrow()
    lifts = compute_ndcg_lifts(scored, small_dir, by="solver")
    assert set(lifts) == set(SOLVERS) and min(lifts.values()) > 0.25
    assert scored.to_pandas().groupby("solver").score.sum().nunique() == len(SOLVERS)


def test_linear_weights_have_zero_gradient_over_all_pairs(spark, small_dir):
    weights = np.array(
        [
            weight
            for _, weight in sorted(
                training.linear_ranknet_fit(spark, small_dir).collect()
            )
        ]
    )
    pairs_sql = """
        SELECT [x[1] - x[2] FOR x IN list_zip(a.features, b.features)] AS difference
        FROM rank_examples AS a JOIN rank_examples AS b ON a.qid = b.qid AND a.label > b.label
    """
    differences = np.array(run_sql(pairs_sql, small_dir)["difference"].to_pylist())
    gradient = (
        -differences.T @ (1 / (1 + np.exp(differences @ weights))) / len(differences)
        + 2e-4 * weights
    )
    assert np.abs(gradient).max() < 1e-9


def test_baseline_network_learns_from_unscaled_features(spark, small_dir):
    scored = training.baseline_neural_run(spark, small_dir).toArrow()
    assert compute_ndcg_lifts(scored, small_dir, "'all'", "srch_id")["all"] > 0.1


def test_resumed_boosting_improves_on_saved_model(spark, tiny_dir):
    scored = training.resume_boosting(spark, tiny_dir, trees=100 + FEW_TREES).toArrow()
    start_scores_sql = f"SELECT row_id, score AS start_score FROM ({TREE_SCORES.replace('test_log', 'train_log')})"
    assert_same_rows(
        scored.select(["row_id", "start_score"]), run_sql(start_scores_sql, tiny_dir)
    )
    assert (
        compute_ndcg_lifts(
            scored, tiny_dir, "'all'", "srch_id", baseline="start_score DESC"
        )["all"]
        > 0.01
    )


def test_early_stopping_marks_the_best_iteration(spark, tiny_dir):
    curve = (
        training.early_stopped_boosting(spark, tiny_dir, trees=30, patience=2)
        .orderBy("iteration")
        .collect()
    )
    best = max(curve, key=lambda row: row.validation_ndcg)
    assert [row for row in curve if row.is_best] == [best]
    assert [row.iteration for row in curve] == list(
        range(1, min(best.iteration + 2, 30) + 1)
    )


def test_boosting_increases_training_ndcg(spark, tiny_dir):
    curve = (
        training.boosted_training_curve(spark, tiny_dir, trees=FEW_TREES)
        .orderBy("subset", "iteration")
        .collect()
    )
    assert [tuple(row)[:3] for row in curve] == [
        (iteration, subset, num_searches)
        for subset, num_searches in (("train", 76), ("validation", 14))
        for iteration in range(1, FEW_TREES + 1)
    ]
    assert 0 < curve[0].mean_ndcg < curve[FEW_TREES - 1].mean_ndcg <= 1
