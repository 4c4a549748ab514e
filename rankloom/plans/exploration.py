"""Exploratory analysis of raw logs, before any cleaning or training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankloom.operators.boxes import compute_column_box_stats
from rankloom.operators.profiling import (
    compute_click_funnel,
    complete_columns,
    flag_shares,
    key_overlap,
    count_missing,
    position_bias,
    rank_by_missing,
    count_searches_per_month,
    table_shape,
)
from rankloom.operators.shaping import (
    first_row_per_key,
    add_missing_column_rows,
    melt,
    union_tables,
    union_logs,
    filter_by_values,
)
from rankloom.schema import ID_COLUMNS, LOG_NAME, ROW_ID, SEARCH_ID, TEST, TIME, TRAIN
from rankloom.sources.store import Workspace


def profile_logs(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Report log shapes, the click funnel and ID overlap as ``section``, ``subject``, ``metric`` and ``value``."""
    overlap_df = add_missing_column_rows(
        key_overlap(union_logs(train_df, test_df)), ID_COLUMNS
    ).fillna(0)
    sections = {
        "shape": union_tables(
            {
                TRAIN: table_shape(train_df.drop(ROW_ID)),
                TEST: table_shape(test_df.drop(ROW_ID)),
            },
            "subject",
        ),
        "funnel": union_tables({TRAIN: compute_click_funnel(train_df)}, "subject"),
        "keys": overlap_df.withColumnRenamed("column_name", "subject"),
    }
    metrics = {
        name: melt(wide_df, ["subject"], wide_df.columns[1:], "bigint", "metric")
        for name, wide_df in sections.items()
    }
    return union_tables(metrics, "section")


def missing_value_report(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Rank each log's columns by ascending null count."""
    counts_df = union_logs(
        count_missing(train_df.drop(ROW_ID)), count_missing(test_df.drop(ROW_ID))
    )
    return rank_by_missing(counts_df, [LOG_NAME]).drop("column_no", "row_count")


def monthly_search_report(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count searches per month in both logs, using the timestamp of each search's first row."""
    return count_searches_per_month(
        first_row_per_key(union_logs(train_df, test_df), [LOG_NAME, SEARCH_ID], [TIME])
    )


def write_profile_reports(
    train_df: DataFrame, test_df: DataFrame, workspace: Workspace
) -> dict[str, DataFrame]:
    """Write all raw log profiling reports to the workspace and return them by name."""
    return workspace.store(
        profile=profile_logs(train_df, test_df),
        missing_values=missing_value_report(train_df, test_df),
        box_stats=compute_column_box_stats(train_df),
        position_bias=position_bias(train_df),
        monthly_searches=monthly_search_report(train_df, test_df),
        flag_shares=flag_shares(train_df),
    )


@dataclass(frozen=True)
class ExplorationResult:
    """A labelled log's per-column summary, its click funnel, and the log restricted to columns with no nulls."""

    summary: DataFrame
    funnel: DataFrame
    complete: DataFrame

    def search(self, srch_id: int) -> DataFrame:
        """Return the rows of one search, restricted to the log's columns with no nulls."""
        return filter_by_values(self.complete, srch_id=srch_id)


def explore_log(log_df: DataFrame, workspace: Workspace) -> ExplorationResult:
    """Summarize a labelled log and persist the column summary and click funnel."""
    box_stats_df = compute_column_box_stats(log_df).drop("value_count", "outlier_count")
    column_stats_df = count_missing(log_df.drop(ROW_ID)).join(
        box_stats_df, "column_name", "left"
    )
    summary_df, funnel_df = workspace.store(
        column_summary=column_stats_df, click_funnel=compute_click_funnel(log_df)
    ).values()
    completeness_exprs = [
        "column_name",
        "column_no",
        "row_count",
        "missing_fraction",
        "missing_count = 0 AS is_complete",
    ]
    complete_df = log_df.select(ROW_ID, *complete_columns(summary_df))
    return ExplorationResult(
        summary_df.selectExpr(*completeness_exprs, *box_stats_df.columns[1:]),
        funnel_df,
        complete_df,
    )
