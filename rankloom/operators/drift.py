"""Exact drift metrics that compare column distributions between two DataFrames."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.ordering import with_running_totals
from rankloom.operators.shaping import add_missing_column_rows, melt, union_logs
from rankloom.schema import LOG_NAME, TEST, TRAIN
from rankloom.sources.scratch import checkpoint_rows

TOTAL_VARIATION = "total_variation"
KOLMOGOROV_SMIRNOV = "kolmogorov_smirnov"

_PROPORTION_DIFF_SQL = "abs(try_divide({}, train_total) - try_divide({}, test_total))"

# Maps each measure to its SQL value type and its distance aggregate over the value counts and running totals.
_MEASURES = {
    TOTAL_VARIATION: (
        "bigint",
        f"sum({_PROPORTION_DIFF_SQL.format('train', 'test')}) / 2",
    ),
    KOLMOGOROV_SMIRNOV: (
        "double",
        f"max({_PROPORTION_DIFF_SQL.format('train_before', 'test_before')})",
    ),
}


def _compute_distances(
    union_df: DataFrame, columns: Sequence[str], measure: str
) -> DataFrame:
    sql_type, distance_sql = _MEASURES[measure]
    count_exprs = (
        F.count_if(F.col(LOG_NAME) == log_name).alias(log_name)
        for log_name in (TRAIN, TEST)
    )
    counts_df = checkpoint_rows(
        melt(union_df, [LOG_NAME], columns, sql_type)
        .groupBy("column_name", "value")
        .agg(*count_exprs)
    )
    totals_df = with_running_totals(
        counts_df,
        ["column_name"],
        ["value"],
        {log_name: F.col(log_name) for log_name in (TRAIN, TEST)},
    )
    aggregates = (
        "sum(train) AS train_values",
        "sum(test) AS test_values",
        f"{distance_sql} AS distance",
    )
    return totals_df.groupBy("column_name").agg(*map(F.expr, aggregates))


def compute_distribution_distances(
    train_df: DataFrame,
    test_df: DataFrame,
    columns: Sequence[str],
    unordered: Collection[str] = (),
) -> DataFrame:
    """Return each column's ``measure``, non-null count per input and ``distance`` (null if either count is 0).

    Integer-coded columns listed in ``unordered`` use total variation distance; all others use the
    Kolmogorov-Smirnov statistic. Both are computed from pre-aggregated value counts, without binning.
    """
    union_df = union_logs(train_df, test_df)
    columns_by_measure = {}
    for name in columns:
        columns_by_measure.setdefault(
            TOTAL_VARIATION if name in unordered else KOLMOGOROV_SMIRNOV, []
        ).append(name)
    report_dfs = (
        add_missing_column_rows(
            _compute_distances(union_df, names, measure), names
        ).withColumn("measure", F.lit(measure))
        for measure, names in columns_by_measure.items()
    )
    report_df = reduce(DataFrame.unionByName, report_dfs).fillna(
        0, ["train_values", "test_values"]
    )
    return report_df.select(
        "column_name", "measure", "train_values", "test_values", "distance"
    )
