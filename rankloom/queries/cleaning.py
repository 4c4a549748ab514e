"""Queries that clean, scale and encode the search logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.calendar import extract_calendar_parts
from rankloom.operators.categories import fit_category_codes
from rankloom.operators.cleaning import (
    MEAN_FILL_COLUMNS,
    CleaningStatistics,
    approximate_price_caps,
    apply_cap,
    clean_and_union_logs,
    fit_cleaning,
)
from rankloom.operators.profiling import complete_columns, count_missing
from rankloom.operators.scaling import fit_scaling
from rankloom.operators.shaping import (
    feature_vector,
    existing_columns,
    union_tables,
    union_logs,
)
from rankloom.schema import (
    BASIC_FEATURES,
    HOTEL_ID,
    LOG_NAME,
    PRICE,
    ROW_ID,
    SEARCH_ID,
    TEST,
    TRAIN,
)
from rankloom.sources.store import Workspace
from rankloom.sources.tables import read_logs, read_table, spread


def _read_logs_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip((TRAIN, TEST), read_logs(spark, data_dir)))


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar features, cap prices and impute nulls in both logs, using each log's own statistics."""
    return clean_and_union_logs(_read_logs_by_name(spark, data_dir))


def clean_with_train_statistics(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Clean the test log with persisted training statistics, as would be done at serving time."""
    train, test = read_logs(spark, data_dir)
    stats_table = (workspace or Workspace.fresh(spark, "clean")).table(
        "cleaning_statistics"
    )
    stats_table.write(fit_cleaning({TRAIN: train})[TRAIN].to_table(spark))
    return (
        CleaningStatistics.from_table(stats_table.read())
        .apply(test)
        .select(ROW_ID, SEARCH_ID, HOTEL_ID, PRICE, *MEAN_FILL_COLUMNS)
    )


def _cap_log_prices(
    logs: Mapping[str, DataFrame], caps: Mapping[str, float | None]
) -> DataFrame:
    def cap_prices(log: DataFrame, cap: float | None) -> DataFrame:
        return log.select(ROW_ID, PRICE).withColumns(
            {
                "price_cap": F.lit(cap).cast("double"),
                "capped_price": apply_cap(PRICE, cap),
            }
        )

    return union_tables(
        {name: cap_prices(log, caps[name]) for name, log in logs.items()}, LOG_NAME
    )


def winsorize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the top 3% of each log's prices at an exact order statistic and return the original and capped values."""
    logs = _read_logs_by_name(spark, data_dir)
    stats_by_log = fit_cleaning({name: log.select(PRICE) for name, log in logs.items()})
    return _cap_log_prices(
        logs, {name: statistics.price_cap for name, statistics in stats_by_log.items()}
    )


def approx_winsorize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``winsorize_prices`` with a quantile sketch, which takes one scan and avoids shuffling prices."""
    logs = _read_logs_by_name(spark, data_dir)
    return _cap_log_prices(logs, approximate_price_caps(logs))


def drop_incomplete_columns(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Drop training log columns that contain nulls, persist the result and summarize the remaining columns."""
    log = read_table(spark, data_dir, "train_log")
    complete_df = log.select(*complete_columns(count_missing(log)))
    stored_df = (
        (workspace or Workspace.fresh(spark, "narrow"))
        .table("complete_columns")
        .write(complete_df)
    )
    return count_missing(stored_df).select("column_name", "column_no", "row_count")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the basic features to zero mean and unit variance over the union of both cleaned logs."""
    cleaned_df = clean_logs(spark, data_dir)
    feature_names = existing_columns(cleaned_df, BASIC_FEATURES)
    return fit_scaling(cleaned_df, feature_vector(feature_names), feature_names).apply(
        cleaned_df.select(LOG_NAME, ROW_ID, *feature_names)
    )


def encode_categories(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Encode categorical features as dense integers, persist both encoded logs and return the code mapping."""
    logs = union_logs(*read_logs(spark, data_dir)).withColumns(extract_calendar_parts())
    codes = fit_category_codes(logs)
    (workspace or Workspace.fresh(spark, "encode")).table("encoded_logs").write(
        codes.apply(spread(logs))
    )
    feature_index = (
        F.array_position(
            F.lit(existing_columns(logs, BASIC_FEATURES)), F.col("feature")
        ).cast("int")
        - 1
    )
    return codes.table.select(
        "feature",
        "value",
        feature_index.alias("feature_index"),
        "train_rows",
        "test_rows",
        "code",
    )
