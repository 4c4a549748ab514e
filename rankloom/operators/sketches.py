"""Approximate aggregation with fixed-size sketches, for groups that span many tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import double

# This sketch size gives a normalized rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

_MERGE_GROUPS = 256

# A pair of (partial aggregate SQL, merge SQL template), where {} is a placeholder for the partial result column.
MergeableAggregate = tuple[str, str]


def quantile_sketch(
    column: str, size: int = QUANTILE_SKETCH_SIZE
) -> MergeableAggregate:
    """Return a KLL sketch aggregate over a column's non-null values, exact for up to ``size`` values."""
    return (
        f"kll_sketch_agg_double(double({column}), {size})",
        f"kll_merge_agg_double({{}}, {size})",
    )


def quantile_estimate_sql(sketch: str, quantile: float) -> str:
    """Return SQL for an observed value near ``quantile`` in a ``quantile_sketch``, or null if the sketch is empty."""
    return f"IF(kll_sketch_get_n_double({sketch}) > 0, kll_sketch_get_quantile_double({sketch}, {double(quantile)}), NULL)"


def aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute named aggregates per group."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(agg_sql).alias(name) for name, (agg_sql, _) in aggregates.items())
    )


def aggregate_in_two_stages(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Run ``aggregate`` with a salt and merge the results, so no single reducer receives every task's sketch."""
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _MERGE_GROUPS)
    merge_exprs = [
        F.expr(merge_template.format(name)).alias(name)
        for name, (_, merge_template) in aggregates.items()
    ]
    return (
        aggregate(salted_df, [*group_cols, "_salt"], aggregates)
        .groupBy(*group_cols)
        .agg(*merge_exprs)
    )
