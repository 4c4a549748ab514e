"""Exact order statistics and moments for groups of any size.

Spark's exact percentile holds all distinct values of a group in one buffer. This module instead represents a
distribution as a frequency table: one row per group and distinct ``value``, with its count as ``weight``. Given
cumulative weights, selecting the value at any rank is a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import double, quoted, sql_string_array
from rankloom.operators.joins import left_join_lookup
from rankloom.operators.ordering import with_running_totals
from rankloom.operators.shaping import feature_vector
from rankloom.schema import ROW_ID
from rankloom.sources.scratch import checkpoint_rows

_STATISTICS = ("count", "sum", "mean", "median", "std")


def _count_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(F.expr("count(*) AS weight"))
    )


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group and checkpoint the result."""
    return checkpoint_rows(_count_values(df, group_cols))


def column_value_counts(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``value_counts`` for several columns in a single scan, keyed by ``column_name``."""
    exploded_df = df.select(
        *group_cols, F.posexplode(feature_vector(columns)).alias("column_no", "value")
    )
    name_expr = f"{sql_string_array(columns)}[column_no] AS column_name"
    return checkpoint_rows(
        _count_values(exploded_df, [*group_cols, "column_no"]).selectExpr(
            "* EXCEPT (column_no)", name_expr
        )
    )


def with_cumulative_weights(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the running totals that ``value_at``, ``quantile`` and ``mean`` require to a frequency table."""
    sum_exprs = {"weight": F.col("weight"), "mass": F.expr("value * weight")}
    return with_running_totals(counts_df, group_cols, ["value"], sum_exprs)


def _value_at_sql(index_sql: str) -> str:
    return f"max(IF(weight_before <= {index_sql}, value, NULL))"


def value_at(index_sql: str) -> Column:
    """Return an aggregate for the sorted value at a 0-based index, given as SQL in terms of ``weight_total``."""
    return F.expr(_value_at_sql(index_sql))


def quantile(probability: float) -> Column:
    """Return an aggregate for the quantile, linearly interpolated between the two nearest sorted values."""
    index_sql = f"({double(probability)} * (weight_total - 1))"
    lower = _value_at_sql(f"floor({index_sql})")
    upper = _value_at_sql(f"ceil({index_sql})")
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({index_sql} - floor({index_sql}))"
    )


def mean() -> Column:
    """Return an aggregate for the mean, with no rounding error when all values are equal."""
    return F.expr("IF(count(*) = 1, max(value), max(mass_total / weight_total))")


def describe(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group ``count``, ``sum``, ``mean``, exact ``median`` and sample ``std`` (null if count is 1)."""
    sum_of_squares_sql = (
        "IF(count(*) = 1, 0D, sum(weight * pow(value - mass_total / weight_total, 2)))"
    )
    return (
        with_cumulative_weights(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(weight) AS count"),
            F.expr("max(mass_total) AS sum"),
            mean().alias("mean"),
            quantile(0.5).alias("median"),
            F.expr(f"sqrt(try_divide({sum_of_squares_sql}, sum(weight) - 1)) AS std"),
        )
    )


def with_group_statistics(
    df: DataFrame, key: str, column: str, prefix: str, salt_by: str = ROW_ID
) -> DataFrame:
    """Add the count, sum, mean, median and std of ``column``, grouped by ``key``, to every row.

    Groups with only null values get a count and sum of 0. Rows with a null key get null for every statistic.
    """
    has_key = F.col(key).isNotNull()
    values_df = df.filter(has_key).select(
        key, F.col(column).cast("double").alias("value")
    )
    alias_exprs = [
        f"{statistic} AS {quoted(f'{prefix}_{statistic}')}" for statistic in _STATISTICS
    ]
    stats_df = describe(value_counts(values_df, [key]), [key]).selectExpr(
        quoted(key), *alias_exprs
    )
    zero_fills = {
        name: F.coalesce(name, F.when(has_key, 0))
        for name in (f"{prefix}_count", f"{prefix}_sum")
    }
    joined_df = left_join_lookup(df, stats_df, [key], salt_by).withColumns(zero_fills)
    return joined_df.select(*df.columns, *stats_df.columns[1:])
