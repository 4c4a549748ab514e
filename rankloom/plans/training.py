"""Jobs that train a ranker on any ranking set and persist the model, scores and reports."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rankloom.models.boosting import BoostingFit, BoostingSettings, fit_boosted_ranker
from rankloom.models.descent import NetworkSettings
from rankloom.models.network import Network
from rankloom.models.neural import NetworkFit, fit_network
from rankloom.models.ranking_set import RankingSet
from rankloom.models.storage import store_model
from rankloom.models.trees import Tree, TreeEnsemble, count_feature_splits, with_scores
from rankloom.operators.ndcg import DEFAULT_CUTOFF, mean_ndcg
from rankloom.operators.shaping import existing_columns
from rankloom.schema import SUBSET
from rankloom.session import run_concurrently
from rankloom.sources.store import Workspace, make_cache_key

logger = logging.getLogger(__name__)


def train_trees(
    dataset: RankingSet,
    settings: BoostingSettings,
    workspace: Workspace,
    initial_trees: Sequence[Tree] = (),
) -> BoostingFit:
    """Train boosted trees, resuming from any checkpoint. Persist the model, training curve and feature importance."""
    checkpoint_name = (
        "progress"
        if dataset.origin is None
        else f"progress-{make_cache_key(dataset.origin)}"
    )
    fit = fit_boosted_ranker(
        dataset, settings, initial_trees, workspace.table(checkpoint_name)
    )
    store_model(fit.model, workspace)
    importance_df = count_feature_splits(workspace.table("tree_nodes").read())
    workspace.store(
        training_curve=fit.curve_table(workspace.spark),
        feature_importance=importance_df,
    )
    return fit


def train_network(
    dataset: RankingSet,
    settings: NetworkSettings,
    workspace: Workspace,
    standardize: bool = True,
) -> NetworkFit:
    """Train a neural network and persist the model and its loss per epoch."""
    fit = fit_network(dataset, settings, standardize)
    run_concurrently(
        workspace.spark,
        lambda: store_model(fit.model, workspace),
        lambda: workspace.store(training_curve=fit.curve_table(workspace.spark)),
    )
    return fit


def score_rows(dataset: RankingSet, model: TreeEnsemble | Network) -> DataFrame:
    """Add the model's ``score`` to every row and drop the features column."""
    if isinstance(model, TreeEnsemble):
        return with_scores(dataset.rows, dataset.columns.features, {"score": model})
    return dataset.rows.withColumn("score", model.score(dataset.columns.features)).drop(
        dataset.columns.features
    )


def score_and_report(
    dataset: RankingSet, model: TreeEnsemble | Network, workspace: Workspace
) -> DataFrame:
    """Persist and return the output of ``score_rows``. Also persist and log NDCG@5 per labelled subset."""
    return write_scores(dataset, score_rows(dataset, model), workspace)


def write_scores(
    dataset: RankingSet,
    scored_df: DataFrame,
    workspace: Workspace,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Write the ``scores`` table and an ``ndcg`` report grouped by labelled subset and ``group_cols``."""
    scores_df = workspace.table("scores").write(scored_df)
    report_ndcg(dataset, scores_df, workspace, group_cols)
    return scores_df


def report_ndcg(
    dataset: RankingSet,
    scores_df: DataFrame,
    workspace: Workspace,
    group_cols: Sequence[str] = (),
) -> None:
    """Write and log the ``ndcg`` report for persisted scores, grouped by labelled subset and ``group_cols``."""
    report_df = mean_ndcg(
        replace(dataset, rows=scores_df).labelled(),
        dataset.columns,
        existing_columns(scores_df, [*group_cols, SUBSET]),
    )
    for row in workspace.table("ndcg").write(report_df).collect():
        logger.info("NDCG@%d: %s", DEFAULT_CUTOFF, row.asDict())
