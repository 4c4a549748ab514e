"""Data profiling queries for the raw search logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import boxes, profiling
from rankloom.operators.correlation import pairwise_correlations
from rankloom.operators.drift import compute_distribution_distances
from rankloom.operators.shaping import (
    add_missing_column_rows,
    existing_columns,
    union_logs,
    filter_by_values,
    with_label,
)
from rankloom.plans.exploration import (
    explore_log,
    missing_value_report,
    monthly_search_report,
    profile_logs,
)
from rankloom.schema import (
    DESTINATION_ID,
    HOTEL_ID,
    ID_COLUMNS,
    PRICE,
    RAW_FEATURES,
    ROW_ID,
    SEARCH_ID,
    TIME,
    TRAIN_COLUMNS,
)
from rankloom.sources.store import Workspace
from rankloom.sources.tables import read_logs, read_table, spread


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both logs: row and column counts, the click funnel and ID overlap."""
    return profile_logs(*read_logs(spark, data_dir))


def explore_train_log(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return null rates and box plot statistics per training column; also persist the funnel and an example search."""
    log = read_table(spark, data_dir, "train_log")
    workspace = workspace or Workspace.fresh(spark, "explore")
    exploration = explore_log(log, workspace)
    workspace.table("example_search").write(
        exploration.search(log.agg(F.min(SEARCH_ID)).first()[0])
    )
    return exploration.summary


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each log's columns by their fraction of missing values."""
    return missing_value_report(*read_logs(spark, data_dir))


def filter_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions from non-randomized searches that were clicked but not booked."""
    clicks = filter_by_values(
        read_table(spark, data_dir, "train_log"),
        random_bool=0,
        click_bool=1,
        booking_bool=0,
    )
    return clicks.select(ROW_ID, SEARCH_ID, HOTEL_ID, "position", PRICE)


def box_stats(
    spark: SparkSession, data_dir: str, *, columns: str | Sequence[str] = "all"
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for a list or preset of training log columns."""
    return boxes.compute_column_box_stats(
        read_table(spark, data_dir, "train_log"), columns
    )


def box_outliers(
    spark: SparkSession, data_dir: str, *, columns: str | Sequence[str] = "all"
) -> DataFrame:
    """Return the training log values that fall outside their column's box plot whiskers."""
    return boxes.find_column_outliers(read_table(spark, data_dir, "train_log"), columns)


def destination_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of prices per destination, since price levels vary by location."""
    prices = read_table(spark, data_dir, "train_log").select(
        DESTINATION_ID, F.col(PRICE).alias("value")
    )
    return boxes.compute_group_box_stats(prices, [DESTINATION_ID])


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of each log's numeric columns with sketches; counts and ranges are exact."""
    return union_logs(
        *(
            boxes.approximate_quartiles(spread(log))
            for log in read_logs(spark, data_dir)
        )
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID counts for each log, their union and their intersection."""
    overlap = profiling.approximate_key_overlap(union_logs(*read_logs(spark, data_dir)))
    return add_missing_column_rows(overlap, ID_COLUMNS).fillna(0)


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking rates by display position. Randomized searches isolate the position effect."""
    return profiling.position_bias(read_table(spark, data_dir, "train_log"))


def monthly_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per month in both logs to compare their seasonal coverage."""
    return monthly_search_report(*read_logs(spark, data_dir))


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rows with each of the chain, promotion, Saturday-night and random-order flags set."""
    return profiling.flag_shares(read_table(spark, data_dir, "train_log"))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click and booking funnel per site, country, month, hour and weekday."""
    return profiling.compute_funnel_by_value(read_table(spark, data_dir, "train_log"))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per destination, how much of the test log involves hotels unseen in the training log."""
    return profiling.cold_start_coverage(*read_logs(spark, data_dir))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the training log's numeric columns, flags and label."""
    log = with_label(read_table(spark, data_dir, "train_log"))
    numeric_columns = [
        name for name in TRAIN_COLUMNS if name not in (TIME, *ID_COLUMNS)
    ]
    return pairwise_correlations(
        spread(log), existing_columns(log, [*numeric_columns, "label"])
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw feature's distribution drift between the training and test logs."""
    train, test = read_logs(spark, data_dir)
    return compute_distribution_distances(
        train,
        test,
        existing_columns(test, existing_columns(train, RAW_FEATURES)),
        unordered=ID_COLUMNS,
    )
