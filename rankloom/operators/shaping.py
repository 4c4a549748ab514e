"""Helpers to filter, union, reshape and deduplicate DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.relevance import relevance_label
from rankloom.functions.sql_text import quoted
from rankloom.schema import LOG_NAME, ROW_ID, TEST, TRAIN
from rankloom.session import estimate_num_tasks


def existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the requested order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def filter_by_values(df: DataFrame, **values) -> DataFrame:
    """Return the rows where every named column equals the given value. Nulls never match."""
    for name, value in values.items():
        df = df.filter(F.col(name) == value)
    return df


def with_label(log_df: DataFrame) -> DataFrame:
    """Add a relevance ``label`` derived from each impression's outcome."""
    return log_df.withColumn("label", relevance_label())


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, prepending each table's name as ``source_col``. Missing columns become null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def union_logs(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test logs, recording each row's source in ``log_name``."""
    return union_tables({TRAIN: train_df, TEST: test_df}, LOG_NAME)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    sql_type: str,
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, ``variable_col`` and ``value``, dropping null values."""
    casts = [
        f"CAST({quoted(column)} AS {sql_type}) AS {quoted(column)}"
        for column in value_cols
    ]
    return df.unpivot(
        list(id_cols), [F.expr(cast) for cast in casts], variable_col, "value"
    ).filter("value IS NOT NULL")


def add_missing_column_rows(report_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of ``columns`` that is missing from a report keyed by ``column_name``."""
    names_df = report_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns)))
    )
    return names_df.toDF("column_name").join(report_df, "column_name", "left")


def feature_vector(feature_names: Sequence[str]) -> Column:
    """Combine the named columns into an ``array<double>``, preserving nulls."""
    elements_sql = ", ".join(
        f"CAST({quoted(name)} AS double)" for name in feature_names
    )
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: Column,
    order_col: str = ROW_ID,
) -> DataFrame:
    """Return ``order_col`` and ``columns`` from the first row of each key, nulls included, plus any ``extra_aggs``."""
    first_value_aggs = [
        F.expr(f"min_by({quoted(name)}, {quoted(order_col)}) AS {quoted(name)}")
        for name in columns
    ]
    return df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), *first_value_aggs, *extra_aggs
    )


def deduplicate_rows(df: DataFrame, order_col: str = ROW_ID) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the first row and counting occurrences in ``copies``.

    Most rows are unique, so map-side aggregation would only waste memory. Rows are first hash-partitioned into
    tasks of bounded size, then compared on their actual column values within each partition.
    """
    dedup_cols = [name for name in df.columns if name != order_col]
    num_tasks = estimate_num_tasks(df.sparkSession, df.count() * len(df.columns))
    partitioned_df = df.withColumn(
        "_lot", F.xxhash64(F.struct(*dedup_cols))
    ).repartition(num_tasks, "_lot")
    deduplicated_df = partitioned_df.groupBy("_lot", *dedup_cols).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )
    return deduplicated_df.selectExpr(*map(quoted, df.columns), "copies")


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names and types."""
    sum_exprs = [
        F.expr(f"CAST(sum({quoted(name)}) AS {sql_type}) AS {quoted(name)}")
        for name, sql_type in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sum_exprs)
