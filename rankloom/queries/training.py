"""Queries that train ranking models on a generic labelled ranking set or on the hotel logs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.models.boosting import BoostingSettings
from rankloom.models.descent import NetworkSettings
from rankloom.models.linear import fit_linear_ranknet
from rankloom.models.neural import fit_network
from rankloom.models.pair_batches import fit_on_pair_batches
from rankloom.models.ranking_set import HOLDOUT_FRACTION, RankingSet
from rankloom.models.storage import store_model
from rankloom.models.trees import TreeEnsemble
from rankloom.operators.pairs import LAMBDARANK, RANKNET
from rankloom.operators.shaping import feature_vector, existing_columns, with_label
from rankloom.plans.comparisons import compare_feature_sets, compare_solvers
from rankloom.plans.features import (
    BASELINE_FEATURES,
    STANDARD_BLOCKS,
    FeatureBlocks,
    baseline_matrix,
)
from rankloom.plans.ranking import HOTEL_NETWORK, hotel_ranking_set
from rankloom.plans.subsets import save_subsets
from rankloom.plans.training import score_and_report, train_network, train_trees
from rankloom.schema import (
    CATEGORICAL_FEATURES,
    RAW_FEATURES,
    ROW_ID,
    SEARCH_ID,
    SEARCH_LIST_COLUMNS,
)
from rankloom.sources.store import Workspace
from rankloom.sources.tables import (
    read_logs,
    read_table,
    create_small_df,
    spread,
    fingerprint_tables,
)

TREES = BoostingSettings.trees
PATIENCE = BoostingSettings.patience

SMALL_NETWORK = NetworkSettings(layers=(16, 8), activations=("relu", "relu"), epochs=5)

# Batches of individual pairs give noisier gradients than batches of rows, so use a lower learning rate.
PAIR_BATCH_NETWORK = replace(SMALL_NETWORK, weighting=LAMBDARANK, learning_rate=0.002)

FEATURE_BLOCK_VARIANTS = {
    "none": FeatureBlocks(),
    "rates": FeatureBlocks(rates=True),
    "statistics": FeatureBlocks(statistics=True),
    "composite": FeatureBlocks(composites=True),
    "all": STANDARD_BLOCKS,
}


def fingerprint_logs(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the current contents of the train and test logs."""
    return fingerprint_tables(spark, data_dir, "train_log", "test_log")


def _load_examples(spark: SparkSession, data_dir: str) -> RankingSet:
    return RankingSet.from_vectors(read_table(spark, data_dir, "rank_examples"))


def _load_boosting_examples(spark: SparkSession, data_dir: str) -> RankingSet:
    return replace(
        _load_examples(spark, data_dir).hold_out(),
        origin=fingerprint_tables(spark, data_dir, "rank_examples"),
    )


def _build_standard_hotel_set(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> RankingSet:
    fingerprint = fingerprint_logs(spark, data_dir)
    subsets = save_subsets(
        *read_logs(spark, data_dir), workspace, STANDARD_BLOCKS, origin=fingerprint
    )
    return replace(hotel_ranking_set(subsets), origin=fingerprint)


def _train_and_score_network(
    dataset: RankingSet, settings: NetworkSettings, workspace: Workspace | None
) -> DataFrame:
    workspace = workspace or Workspace.fresh(
        dataset.rows.sparkSession, settings.weighting
    )
    return score_and_report(
        dataset, train_network(dataset, settings, workspace).model, workspace
    )


def ranknet_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    network: NetworkSettings = NetworkSettings(),
    holdout: float = HOLDOUT_FRACTION,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train a RankNet and score every example. Defaults to 100 units and one epoch on 85% of the queries."""
    dataset = _load_examples(spark, data_dir).hold_out(holdout)
    return _train_and_score_network(
        dataset, replace(network, weighting=RANKNET), workspace
    )


def lambdarank_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    network: NetworkSettings = SMALL_NETWORK,
    holdout: float = HOLDOUT_FRACTION,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train a LambdaRank network and score every example. Defaults to layers of 16 and 8 units and five epochs."""
    dataset = _load_examples(spark, data_dir).hold_out(holdout)
    return _train_and_score_network(
        dataset, replace(network, weighting=LAMBDARANK), workspace
    )


def pair_batch_training(
    spark: SparkSession,
    data_dir: str,
    *,
    network: NetworkSettings = PAIR_BATCH_NETWORK,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train a network on mini-batches of 32 pairs, save it, and return each pair's batch and loss per epoch."""
    dataset = _load_examples(spark, data_dir)
    workspace = workspace or Workspace.fresh(spark, "pair-batches")
    fit_result = fit_on_pair_batches(dataset, network)
    store_model(fit_result.model, workspace)
    score_and_report(dataset, fit_result.model, workspace)
    return fit_result.trace


def network_training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    network: NetworkSettings = SMALL_NETWORK,
    holdout: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Return a network's mean pairwise loss per epoch on training and held-out queries, to detect overfitting."""
    return fit_network(
        _load_examples(spark, data_dir).hold_out(holdout), network
    ).curve_table(spark)


def baseline_neural_run(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Train a LambdaRank network for one epoch on the baseline feature matrix and score every labelled row.

    The matrix is unscaled and contains ID values in the millions, so the network standardizes its own inputs.
    """
    matrix_df = baseline_matrix(spread(read_table(spark, data_dir, "train_log")))
    dataset = RankingSet(matrix_df, SEARCH_LIST_COLUMNS, BASELINE_FEATURES)
    return _train_and_score_network(
        dataset, replace(HOTEL_NETWORK, epochs=1), workspace
    )


def solver_comparison(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Train the same small RankNet with each of the six solvers and score every example."""
    return compare_solvers(
        _load_examples(spark, data_dir),
        SMALL_NETWORK,
        workspace or Workspace.fresh(spark, "solvers"),
    )


def linear_ranknet_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a RankNet with no hidden layers to convergence and return its feature weights."""
    weights = fit_linear_ranknet(_load_examples(spark, data_dir))
    return create_small_df(
        spark, list(enumerate(weights)), "feature_index int, weight double"
    )


def lambdamart_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train boosted trees with dropout on 85% of the queries and score every example."""
    dataset = _load_boosting_examples(spark, data_dir)
    workspace = workspace or Workspace.fresh(spark, "lambdamart")
    return score_and_report(
        dataset,
        train_trees(dataset, BoostingSettings(trees), workspace).model,
        workspace,
    )


def early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    patience: int = PATIENCE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return NDCG@5 per boosting iteration with early stopping. The saved ensemble is truncated to the best iteration."""
    settings = BoostingSettings(trees, drop_rate=0.0, patience=patience)
    fit_result = train_trees(
        _load_boosting_examples(spark, data_dir),
        settings,
        workspace or Workspace.fresh(spark, "early-stop"),
    )
    best_iteration = fit_result.best_iteration()
    curve = [
        (i, *ndcg, i == best_iteration, trees, patience)
        for i, ndcg in enumerate(fit_result.curve, start=1)
    ]
    schema = "iteration int, train_ndcg double, validation_ndcg double, is_best boolean, max_rounds int, patience int"
    return create_small_df(spark, curve, schema)


def boosted_training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return training and validation NDCG@5 after each iteration of the standard boosting run."""
    workspace = workspace or Workspace.fresh(spark, "curve")
    train_trees(
        _build_standard_hotel_set(spark, data_dir, workspace),
        BoostingSettings(trees),
        workspace,
    )
    return (
        workspace.table("training_curve")
        .read()
        .withColumnRenamed("queries", "searches")
    )


def feature_block_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compare the boosted ranker's NDCG@5 on one split using no optional feature blocks, each block alone, and all."""
    workspace = workspace or Workspace.fresh(spark, "blocks")
    dataset = _build_standard_hotel_set(spark, data_dir, workspace)
    feature_sets = {
        name: set(blocks.names()) & set(dataset.feature_names)
        for name, blocks in FEATURE_BLOCK_VARIANTS.items()
    }
    report_df = compare_feature_sets(
        dataset, feature_sets, BoostingSettings(trees), workspace
    )
    return report_df.groupBy(F.col("feature_set").alias("blocks"), "feature_count").agg(
        F.expr("sum(IF(subset = 'validation', queries, 0)) AS validation_searches"),
        F.expr("max(IF(subset = 'train', mean_ndcg, NULL)) AS train_ndcg"),
        F.expr("max(IF(subset = 'validation', mean_ndcg, NULL)) AS validation_ndcg"),
    )


def resume_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score every labelled row before and after extending the stored ensemble to ``trees`` trees."""
    workspace = workspace or Workspace.fresh(spark, "resume")
    log_df = spread(with_label(read_table(spark, data_dir, "train_log")))
    feature_names = existing_columns(log_df, RAW_FEATURES)
    fingerprint = fingerprint_tables(spark, data_dir, "train_log", "tree_nodes")
    initial_model = TreeEnsemble.from_table(
        read_table(spark, data_dir, "tree_nodes"), feature_names
    )
    examples_df = log_df.select(
        ROW_ID, SEARCH_ID, "label", feature_vector(feature_names).alias("features")
    )
    examples_df = examples_df.withColumn("start_score", initial_model.score("features"))
    dataset = RankingSet(
        examples_df,
        SEARCH_LIST_COLUMNS,
        feature_names,
        CATEGORICAL_FEATURES,
        fingerprint,
    )
    fit_result = train_trees(
        dataset, BoostingSettings(trees, drop_rate=0.0), workspace, initial_model.trees
    )
    return score_and_report(dataset, fit_result.model, workspace)
