"""Queries that filter, split and index search result lists and generate preference pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.relevance import is_set
from rankloom.operators import lists
from rankloom.operators.joins import semi_join_keys
from rankloom.operators.pairs import LAMBDARANK, RANKNET, preference_pairs
from rankloom.operators.shaping import with_label
from rankloom.operators.splitting import DEFAULT_SEED, TRAIN_SHARE, with_subset
from rankloom.schema import (
    HOTEL_ID,
    ROW_ID,
    SEARCH_ID,
    SEARCH_LIST_COLUMNS,
    SUBSET,
    ListColumns,
)
from rankloom.sources.store import Workspace
from rankloom.sources.tables import read_table

_PAIR_INDEX_COLUMNS = ("left_index", "right_index")


def select_booked_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all impressions from searches that ended in a booking."""
    log = with_label(read_table(spark, data_dir, "train_log"))
    booked_search_ids = log.filter(is_set("booking_bool")).select(SEARCH_ID)
    return semi_join_keys(log, booked_search_ids).select(
        ROW_ID, SEARCH_ID, HOTEL_ID, "position", "label"
    )


def split_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Persist a train/validation split of the training log and return each search's subset and row count."""
    log = with_subset(
        read_table(spark, data_dir, "train_log"), SEARCH_ID, train_share, seed
    )
    stored_df = (
        (workspace or Workspace.fresh(spark, "split"))
        .table("split_log")
        .write(log, partition_by=[SUBSET])
    )
    return (
        stored_df.groupBy(SEARCH_ID, SUBSET)
        .agg(F.count("*").alias("row_count"))
        .select(SEARCH_ID, "row_count", SUBSET)
    )


def search_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's ordinal, size and start offset in a log sorted by search, for array-based rankers."""
    index = lists.build_group_index(read_table(spark, data_dir, "train_log"), SEARCH_ID)
    return index.withColumnRenamed("ordinal", "search_ordinal")


def relevance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each search's hotel IDs and labels in input order, and its labels in ideal order."""
    log = with_label(read_table(spark, data_dir, "train_log"))
    return lists.build_relevance_lists(
        log, SEARCH_LIST_COLUMNS, HOTEL_ID
    ).withColumnRenamed("items", "prop_ids")


def relevance_list_chunks(
    spark: SparkSession, data_dir: str, *, chunk_rows: int = lists.CHUNK_ROWS
) -> DataFrame:
    """Return ``relevance_lists`` in numbered chunks of bounded length, to support arbitrarily large searches."""
    log = with_label(read_table(spark, data_dir, "train_log"))
    return lists.build_relevance_chunks(
        log, SEARCH_LIST_COLUMNS, HOTEL_ID, chunk_rows
    ).withColumnRenamed("items", "prop_ids")


def ranknet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unit-weight preference pairs from the training log, balancing which side has the preferred row."""
    pairs = preference_pairs(
        with_label(read_table(spark, data_dir, "train_log")),
        SEARCH_LIST_COLUMNS,
        RANKNET,
    )
    return pairs.withColumns(
        {name: F.col(name).cast("int") for name in _PAIR_INDEX_COLUMNS}
    )


def lambdarank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build preference pairs from the training log, weighted by the NDCG change from swapping the two rows."""
    log = with_label(read_table(spark, data_dir, "train_log"))
    return preference_pairs(log, SEARCH_LIST_COLUMNS, LAMBDARANK).drop(
        *_PAIR_INDEX_COLUMNS
    )


def pair_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert graded ranking examples into weighted pairs with both feature vectors, for binary classification."""
    examples = read_table(spark, data_dir, "rank_examples")
    return preference_pairs(
        examples, ListColumns(), LAMBDARANK, carry=["features"]
    ).drop(*_PAIR_INDEX_COLUMNS)
