"""Reports on raw logs: shapes, gaps, id overlap, the click funnel, position bias and traffic over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.calendar import extract_calendar_parts, month_label
from rankloom.functions.relevance import is_unset, is_set
from rankloom.functions.sql_text import quoted, sql_string_array
from rankloom.operators.joins import left_join_lookup
from rankloom.operators.shaping import melt, existing_columns, sum_by
from rankloom.operators.sketches import aggregate_in_two_stages
from rankloom.schema import (
    CATEGORICAL_FEATURES,
    DESTINATION_ID,
    FLAG_COLUMNS,
    HOTEL_ID,
    ID_COLUMNS,
    LOG_NAME,
    SEARCH_ID,
    TEST,
    TIME,
    TRAIN,
)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the number of ``rows`` and ``columns``."""
    return df.agg(
        F.count("*").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, the total row count, and the column's null count and fraction."""
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS filled")
        .select("row_count", F.posexplode("filled"))
        .selectExpr(
            f"{sql_string_array(df.columns)}[pos] AS column_name",
            "pos + 1 AS column_no",
            "row_count",
            "row_count - col AS missing_count",
            "try_divide(row_count - col, row_count) AS missing_fraction",
        )
    )


def rank_by_missing(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank the columns of each ``count_missing`` report by ascending null count."""
    window = Window.partitionBy(*group_cols).orderBy("missing_count", "column_name")
    return counts_df.withColumn("sort_rank", F.row_number().over(window))


def complete_columns(counts_df: DataFrame) -> list[str]:
    """Return the columns in a ``count_missing`` report that have no nulls, in schema order."""
    complete_cols = (
        counts_df.filter("missing_count = 0")
        .select("column_no", "column_name")
        .collect()
    )
    return [name for _, name in sorted(complete_cols)]


def _funnel_counts() -> list[Column]:
    clicked = is_set("click_bool")
    return [
        F.count_if(is_unset("click_bool")).alias("not_clicked"),
        F.count_if(clicked).alias("clicked"),
        F.count_if(clicked & is_unset("booking_bool")).alias("clicked_not_booked"),
        F.count_if(clicked & is_set("booking_bool")).alias("clicked_and_booked"),
    ]


def compute_click_funnel(log_df: DataFrame) -> DataFrame:
    """Return a single row of impression counts for each funnel stage, from display to booking."""
    return log_df.agg(*_funnel_counts())


def compute_funnel_by_value(
    log_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute funnel, impression and distinct search counts for each value of each categorical feature."""
    dated_df = log_df.withColumns(extract_calendar_parts())
    melted_df = melt(
        dated_df,
        [SEARCH_ID, "click_bool", "booking_bool"],
        existing_columns(dated_df, features),
        "bigint",
        "feature",
    )
    per_search_df = melted_df.groupBy("feature", "value", SEARCH_ID).agg(
        F.count("*").alias("impressions"), F.expr("1L AS searches"), *_funnel_counts()
    )
    return sum_by(per_search_df.drop(SEARCH_ID), ["feature", "value"])


def key_overlap(logs_df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """For each ID column of the unioned logs, count the distinct values in train, test, both and either."""
    grouped = melt(logs_df, [LOG_NAME], columns, "bigint").groupBy(
        "column_name", "value"
    )
    membership_df = grouped.agg(
        *(
            F.bool_or(F.col(LOG_NAME) == log_name).alias(f"in_{log_name}")
            for log_name in (TRAIN, TEST)
        )
    )
    return membership_df.groupBy("column_name").agg(
        F.expr("count_if(in_train) AS train"),
        F.expr("count_if(in_test) AS test"),
        F.expr("count_if(in_train AND in_test) AS shared"),
        F.expr("count(*) AS combined"),
    )


def approximate_key_overlap(
    logs_df: DataFrame, columns: Sequence[str] = ID_COLUMNS, log2_entries: int = 14
) -> DataFrame:
    """Approximate ``key_overlap`` with theta sketches to avoid shuffling the IDs.

    The relative standard error is ``2^(-log2_entries / 2)``. Every estimate comes from a sketch union, which
    retains exactly the smallest hashes, so the result depends only on the set of IDs.
    """
    union_template = f"theta_union_agg({{}}, {log2_entries})"
    aggregates = {
        log_name: (
            f"theta_sketch_agg(IF({LOG_NAME} = '{log_name}', value, NULL), {log2_entries})",
            union_template,
        )
        for log_name in (TRAIN, TEST)
    }
    sketches_df = aggregate_in_two_stages(
        melt(logs_df, [LOG_NAME], columns, "bigint"), ["column_name"], aggregates
    )
    estimates_df = sketches_df.selectExpr(
        "column_name",
        "theta_sketch_estimate(train) AS train_distinct",
        "theta_sketch_estimate(test) AS test_distinct",
        f"theta_sketch_estimate(theta_union(train, test, {log2_entries})) AS combined_distinct",
    )
    intersection_sql = "least(train_distinct + test_distinct - combined_distinct, train_distinct, test_distinct)"
    return estimates_df.selectExpr(
        "*", f"greatest({intersection_sql}, 0) AS shared_distinct"
    )


def flag_shares(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """For each flag, return the fraction of all rows where it is 1, and the complement of that fraction."""
    shares_df = df.agg(
        *(
            F.try_divide(F.count_if(is_set(flag)), F.count("*")).alias(flag)
            for flag in flags
        )
    )
    return shares_df.unpivot([], list(flags), "column_name", "share_one").selectExpr(
        "*", "1 - share_one AS share_zero"
    )


def position_bias(log_df: DataFrame) -> DataFrame:
    """Compute click and booking rates per display position for ranked and randomized lists. Supports streaming."""
    keys = ["random_bool", "position"]
    return (
        log_df.filter("random_bool IS NOT NULL AND position IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("impressions"),
            F.count_if(is_set("click_bool")).alias("click_count"),
            F.count_if(is_set("booking_bool")).alias("booking_count"),
        )
        .selectExpr(
            "*",
            "click_count / impressions AS click_rate",
            "booking_count / impressions AS booking_rate",
        )
    )


def count_searches_per_month(searches_df: DataFrame) -> DataFrame:
    """Count train and test searches by month. Expects one row per search and ignores null timestamps."""
    count_exprs = [
        F.count_if(F.col(LOG_NAME) == log_name).alias(f"{log_name}_searches")
        for log_name in (TRAIN, TEST)
    ]
    dated_df = searches_df.filter(F.col(TIME).isNotNull()).withColumns(
        extract_calendar_parts(("year", "month"))
    )
    report_df = dated_df.groupBy("year", "month").agg(*count_exprs)
    return report_df.select(
        "year",
        "month",
        month_label().alias("month_label"),
        "train_searches",
        "test_searches",
    )


def cold_start_coverage(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """For each test destination, count the impressions, hotels and searches involving hotels unseen in training."""
    known_hotels_df = (
        train_df.select(HOTEL_ID).distinct().withColumn("known", F.lit(True))
    )
    joined_df = left_join_lookup(
        test_df.filter(F.col(DESTINATION_ID).isNotNull()), known_hotels_df, [HOTEL_ID]
    )
    # Deduplicate hotels and searches in a single shuffle by including their IDs in the grouping key.
    id_counts_df = (
        melt(joined_df, [DESTINATION_ID, "known"], [HOTEL_ID, SEARCH_ID], "bigint")
        .groupBy(
            DESTINATION_ID,
            (F.col("column_name") == HOTEL_ID).alias("is_hotel"),
            "value",
        )
        .agg(F.expr("count(*) AS shown"), F.expr("count_if(known IS NULL) AS unseen"))
    )
    report_df = id_counts_df.groupBy(DESTINATION_ID).agg(
        F.expr("sum(IF(is_hotel, shown, 0)) AS impressions"),
        F.expr("count_if(is_hotel) AS hotels"),
        F.expr("count_if(NOT is_hotel) AS searches"),
        F.expr("sum(IF(is_hotel, unseen, 0)) AS unseen_impressions"),
        F.expr("count_if(is_hotel AND unseen > 0) AS unseen_hotels"),
        F.expr("count_if(NOT is_hotel AND unseen > 0) AS affected_searches"),
    )
    return report_df.selectExpr(
        "*", "unseen_impressions / impressions AS unseen_fraction"
    )
