"""Ranks and running totals within groups of any size.

A plain window function sorts each group in a single task, so it is used only for non-skewed groups. Hot
groups and ungrouped tables are range-partitioned into slices. Each slice is sorted independently and then
offset by the totals of the preceding slices.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.operators.joins import left_join_lookup
from rankloom.operators.skew import transform_with_skew_handling
from rankloom.schema import ROW_ID
from rankloom.session import estimate_num_tasks
from rankloom.sources.scratch import checkpoint_rows, materialize_to_parquet

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_INPUT_ORDER_COLUMN = "_arrival"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's sum over the preceding rows (``<name>_before``) and the whole group (``<name>_total``).

    Measures must be non-null, and ``order_by`` must have no ties within a group.
    """
    return transform_with_skew_handling(
        df,
        group_cols,
        ordinary=lambda non_skewed_df: _totals_by_window(
            non_skewed_df, group_cols, order_by, measures
        ),
        hot=lambda skewed_df: _totals_by_slice(
            skewed_df, group_cols, order_by, measures
        ),
    )


def _totals_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_before"] = F.sum(measure).over(running_window) - measure
        totals[f"{name}_total"] = F.sum(measure).over(full_window)
    return df.withColumns(totals)


def _totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    # Range partition boundaries are non-deterministic, so checkpoint to give both join sides the same slices.
    slice_key = F.struct(
        F.struct(*group_cols or [F.lit(0)]).alias("group"), F.spark_partition_id()
    )
    sliced_df = checkpoint_rows(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE_COLUMN, slice_key
        )
    )

    slice_sums_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = _totals_by_window(
        slice_sums_df,
        [f"{_SLICE_COLUMN}.group"],
        [_SLICE_COLUMN],
        {f"_{name}": F.col(name) for name in measures},
    )

    totals = {}
    for name in measures:
        totals[f"{name}_before"] = F.col(f"{name}_before") + F.col(f"_{name}_before")
        totals[f"{name}_total"] = F.col(f"_{name}_total")
    # Safe to broadcast at any data size: there is at most one slice per shuffle partition plus one per hot group.
    return (
        _totals_by_window(sliced_df, [_SLICE_COLUMN], order_by, measures)
        .join(F.broadcast(offsets_df.drop(*measures)), _SLICE_COLUMN)
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "rank",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order."""
    counted_df = with_running_totals(df, group_cols, order_by, {"_rows": F.lit(1)})
    return counted_df.withColumn(output_col, F.col("_rows_before") + start).drop(
        "_rows_before", "_rows_total"
    )


@dataclass(frozen=True)
class SortedTable:
    """A large table, shuffled once and stored as sorted slices so that any row range can be read.

    ``starts`` holds the index of each slice's first row, followed by the total row count. ``shifts`` holds the
    per-slice offsets that convert monotonically increasing IDs to global row indices.
    """

    stored: DataFrame
    starts: Sequence[int]
    shifts: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: SortOrder, num_slices: int, output_dir: str
    ) -> "SortedTable":
        """Sort ``df`` into ``num_slices`` range partitions and write them to a new directory."""
        sorted_df = df.repartitionByRange(num_slices, *order_by).sortWithinPartitions(
            *order_by
        )
        index_cols = {
            _SLICE_COLUMN: F.spark_partition_id(),
            _INPUT_ORDER_COLUMN: F.monotonically_increasing_id(),
        }
        stored_df = materialize_to_parquet(
            sorted_df.withColumns(index_cols), output_dir
        )
        sizes = [0] * num_slices
        min_ids = [0] * num_slices
        for slice_id, size, min_id in (
            stored_df.groupBy(_SLICE_COLUMN)
            .agg(F.count("*"), F.min(_INPUT_ORDER_COLUMN))
            .collect()
        ):
            sizes[slice_id], min_ids[slice_id] = size, min_id
        starts = list(accumulate(sizes, initial=0))
        return cls(
            stored_df,
            starts,
            [start - min_id for start, min_id in zip(starts, min_ids)],
        )

    def numbered(self, output_col: str, start: int, stop: int) -> DataFrame:
        """Return the rows in the range ``[start, stop)``, with their zero-based index in ``output_col``."""
        slice_filter = F.col(_SLICE_COLUMN).between(
            bisect_right(self.starts, start) - 1, bisect_left(self.starts, stop) - 1
        )
        row_index = F.expr(
            f"{_INPUT_ORDER_COLUMN} + array({', '.join(f'{offset}L' for offset in self.shifts)})[{_SLICE_COLUMN}]"
        )
        indexed_df = self.stored.filter(slice_filter).withColumn(output_col, row_index)
        return indexed_df.filter(F.col(output_col).between(start, stop - 1)).drop(
            _SLICE_COLUMN, _INPUT_ORDER_COLUMN
        )


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    When ``k`` is within the window group limit threshold, Spark limits each group to ``k`` rows per task before
    the shuffle, so skew detection is unnecessary.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_number(df, group_cols, order_by, output_col)
    return ranked_df.filter(F.col(output_col) <= k)


def with_dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    salt_by: str = ROW_ID,
) -> DataFrame:
    """Add the ascending dense rank of ``value_col`` within each group. Null values get a null rank."""
    window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(value_col))
    rank = F.when(
        F.col(value_col).isNotNull(), F.dense_rank().over(window).cast("bigint")
    )

    def rank_with_window(non_skewed_df: DataFrame) -> DataFrame:
        """Rank with a window, sizing partitions by cell count to avoid spills (compressed size hides row width)."""
        num_tasks = estimate_num_tasks(
            non_skewed_df.sparkSession,
            non_skewed_df.count() * len(non_skewed_df.columns),
        )
        return non_skewed_df.repartition(num_tasks, *group_cols).withColumn(
            output_col, rank
        )

    def rank_distinct_values(skewed_df: DataFrame) -> DataFrame:
        """Rank the distinct values and join them back, since a single value may dominate a hot group."""
        join_key = F.struct(*group_cols, value_col).alias("_key")
        distinct_df = (
            skewed_df.select(*group_cols, value_col)
            .dropna(subset=[value_col])
            .distinct()
        )
        ranks_df = with_row_number(
            distinct_df, group_cols, [value_col], output_col
        ).select(join_key, output_col)
        return left_join_lookup(
            skewed_df.select("*", join_key), ranks_df, ["_key"], salt_by
        ).drop("_key")

    return transform_with_skew_handling(
        df, group_cols, ordinary=rank_with_window, hot=rank_distinct_values
    )


def best_first(score_col: str = "score", order_col: str = ROW_ID) -> SortOrder:
    """Return the sort order for a ranking: descending score, nulls last, ties in input order."""
    return [F.desc_nulls_last(score_col), order_col]
