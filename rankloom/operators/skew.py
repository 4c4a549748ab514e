"""Detection and handling of skewed (hot) groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import quoted
from rankloom.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.rankloom.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Only the largest groups need splitting: every other group holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot groups of ``df``, or None if there are none.

    A group is hot if it exceeds the configured row threshold and is large even relative to the other large groups:
    when many are equally large, a plain shuffle is already balanced. Detection costs one count by key, with map-side
    aggregation. Operators use the predicate only to choose between two exact methods, so it never affects results.
    If ``df`` already holds per-key counts, pass the name of that column as ``count_col``.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    key_hash = F.expr(key_hash_sql)
    counts_df = (
        df.groupBy(key_hash).count()
        if count_col is None
        else df.select(key_hash, F.col(count_col).alias("count"))
    )
    largest_groups = (
        counts_df.filter(f"count > {row_threshold}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_GROUPS)
        .collect()
    )
    skew_threshold = (
        sum(count for _, count in largest_groups)
        / get_shuffle_partitions(df.sparkSession)
        / 2
    )
    hot = [
        f"{hash_value}L"
        for hash_value, count in largest_groups
        if count > skew_threshold
    ]
    return F.expr(f"{key_hash_sql} IN ({', '.join(hot)})") if hot else None


def transform_with_skew_handling(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``ordinary`` to non-skewed groups and ``hot`` to skewed ones. With no keys, ``df`` is one hot group."""
    if not keys:
        return hot(df)
    is_hot = build_hot_key_predicate(df, keys)
    return (
        ordinary(df)
        if is_hot is None
        else ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))
    )
