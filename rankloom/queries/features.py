"""Queries that build hotel aggregates, derived features and feature matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.cleaning import clean_and_union_logs
from rankloom.operators.composites import COMPOSITE_FEATURES, with_composites
from rankloom.operators.distributions import with_group_statistics
from rankloom.operators.hotels import (
    POSITION_FEATURES,
    RATE_FEATURES,
    HotelRates,
    approximate_attribute_medians,
    compute_attribute_statistics,
    compute_position_statistics,
)
from rankloom.operators.joins import left_join_lookup
from rankloom.operators.shaping import existing_columns, union_logs, with_label
from rankloom.operators.splitting import with_subset
from rankloom.plans.features import STANDARD_BLOCKS, baseline_matrix, build_features
from rankloom.plans.hotel_history import HotelHistory
from rankloom.plans.subsets import save_subsets
from rankloom.schema import (
    DESTINATION_ID,
    HOTEL_ID,
    LOG_NAME,
    PRICE,
    ROW_ID,
    SEARCH_ID,
    SUBSET,
    TEST,
    TIME,
    TRAIN,
)
from rankloom.sources.store import Workspace, make_cache_key
from rankloom.sources.tables import read_logs, read_table, fingerprint_tables


def hotel_click_book_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking and click rates for every hotel in either log, flagging rates imputed with a prior."""
    train, test = read_logs(spark, data_dir)
    rates = HotelRates.fit(train)
    hotels = rates.lookup.table.join(
        test.select(HOTEL_ID).distinct(), HOTEL_ID, "full"
    ).selectExpr(
        HOTEL_ID,
        "coalesce(impressions, 0) AS impressions",
        *RATE_FEATURES,
        "book_probability IS NULL AS book_is_prior",
        "click_probability IS NULL AS click_is_prior",
    )
    return rates.with_priors(hotels)


def holdout_safe_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hotel rates to every labelled row, fitting on the training split only to avoid validation leakage."""
    log = with_subset(read_table(spark, data_dir, "train_log"), SEARCH_ID)
    rates = HotelRates.fit(log.filter(F.col(SUBSET) == TRAIN))
    return rates.apply(log).select(ROW_ID, SEARCH_ID, HOTEL_ID, SUBSET, *RATE_FEATURES)


def hotel_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hotel display position statistics to both logs; hotels with no position history get nulls."""
    train, test = read_logs(spark, data_dir)
    joined_df = left_join_lookup(
        union_logs(train, test), compute_position_statistics(train), [HOTEL_ID]
    )
    return joined_df.select(LOG_NAME, ROW_ID, HOTEL_ID, *POSITION_FEATURES)


def hotel_attribute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and stddev of each hotel's star, review and location scores over both logs."""
    return compute_attribute_statistics(union_logs(*read_logs(spark, data_dir)))


def approx_hotel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotel's median star, review and location scores with fixed-size sketches."""
    return approximate_attribute_medians(union_logs(*read_logs(spark, data_dir)))


def refresh_hotel_stats(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Persist hotel statistics for all but the latest month, then merge that month in and return the result."""
    log = read_table(spark, data_dir, "train_log")
    month = F.trunc(F.col(TIME).cast("date"), "month")
    latest_month = log.agg(F.max(month)).first()[0]
    is_new = F.coalesce(month == latest_month, F.lit(False))
    workspace = workspace or Workspace.fresh(spark, "hotels")
    # Key the history by the source table's fingerprint: both batches are only valid while that table is unchanged.
    history = HotelHistory(
        workspace.within(
            f"hotels-{make_cache_key(fingerprint_tables(spark, data_dir, 'train_log'))}"
        )
    )
    history.merge("history", log.filter(~is_new))
    history.merge(f"month-{latest_month}", log.filter(is_new))
    return history.statistics()


def composite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each impression with the visitor's history, the hotel's past price and other prices in its search."""
    train, test = read_logs(spark, data_dir)
    return with_composites(clean_and_union_logs({TRAIN: train, TEST: test})).select(
        LOG_NAME, ROW_ID, SEARCH_ID, *COMPOSITE_FEATURES
    )


def destination_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the count, sum, mean, median and stddev of prices per destination to each training log row."""
    prices = read_table(spark, data_dir, "train_log").select(
        ROW_ID, DESTINATION_ID, PRICE
    )
    return with_group_statistics(prices, DESTINATION_ID, PRICE, prefix="price")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 69 standard features for every row of both logs, with the label where available."""
    train, test = read_logs(spark, data_dir)
    features_df = build_features(with_label(train), test, STANDARD_BLOCKS)
    return features_df.select(
        LOG_NAME,
        ROW_ID,
        SEARCH_ID,
        HOTEL_ID,
        "label",
        *existing_columns(features_df, STANDARD_BLOCKS.names()),
    )


def save_model_subsets(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Persist the training, validation and test matrices of the 50 basic features and read them back."""
    return save_subsets(
        *read_logs(spark, data_dir), workspace or Workspace.fresh(spark, "subsets")
    ).rows


def baseline_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline ranker's input: relevance labels and 48 unscaled features, with sentinels for nulls."""
    return baseline_matrix(read_table(spark, data_dir, "train_log"))
