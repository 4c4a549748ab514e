"""Query groups of a ranking dataset: group sizes, row offsets and relevance label lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.ndcg import DEFAULT_CUTOFF
from rankloom.operators.ordering import best_first, with_row_number, with_running_totals
from rankloom.schema import ListColumns

CHUNK_ROWS = 100


def build_group_index(df: DataFrame, query_col: str) -> DataFrame:
    """Compute each query's 0-based ``ordinal``, ``group_size`` and ``start_offset``, in ascending query order."""
    sizes_df = df.groupBy(query_col).agg(F.count("*").alias("group_size"))
    totals_df = with_running_totals(
        sizes_df, [], [query_col], {"lists": F.lit(1), "rows": F.col("group_size")}
    )
    return totals_df.select(
        query_col,
        F.col("lists_before").alias("ordinal"),
        "group_size",
        F.col("rows_before").alias("start_offset"),
    )


def build_relevance_lists(
    df: DataFrame, columns: ListColumns, item_col: str, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Collect each query's ``items`` and ``labels`` in input order, and its ``ideal_labels`` in descending order.

    Copies of both label arrays truncated to ``k`` are also included.

    This is an export format. Each list must fit in a single row; use ``build_relevance_chunks`` if it might
    not. Metrics, pair generation and trainers do not depend on either format.
    """
    entry = F.struct(
        F.col(columns.order),
        F.col(item_col).alias("item"),
        F.col(columns.label).alias("label"),
    )
    entries_df = df.groupBy(columns.query).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    lists_df = entries_df.select(
        columns.query,
        F.col("entries.item").alias("items"),
        F.col("entries.label").alias("labels"),
        F.sort_array("entries.label", asc=False).alias("ideal_labels"),
    )
    return lists_df.withColumns(
        {f"{name}_at_{k}": F.slice(name, 1, k) for name in ("labels", "ideal_labels")}
    )


def build_relevance_chunks(
    df: DataFrame, columns: ListColumns, item_col: str, chunk_size: int = CHUNK_ROWS
) -> DataFrame:
    """Collect each query's ``items``, ``labels`` and ``ideal_labels`` in chunks, keyed by a 0-based ``chunk_no``."""
    keys = [columns.query, "chunk_no"]
    entries_df = df.select(
        columns.query,
        columns.order,
        F.col(item_col).alias("item"),
        F.col(columns.label).alias("label"),
    )

    def collect_chunks(order_by: list, output_col: str, *fields: str) -> DataFrame:
        numbered_df = with_row_number(
            entries_df, [columns.query], order_by, "place", start=0
        )
        grouped = numbered_df.withColumn(
            "chunk_no", F.expr(f"place div {chunk_size}")
        ).groupBy(*keys)
        return grouped.agg(
            F.sort_array(F.collect_list(F.struct("place", *fields))).alias(output_col)
        )

    input_order_df = collect_chunks([columns.order], "given", "item", "label")
    ideal_order_df = collect_chunks(
        best_first("label", columns.order), "ideal", "label"
    )
    output_fields = {
        "items": "given.item",
        "labels": "given.label",
        "ideal_labels": "ideal.label",
    }
    return input_order_df.join(ideal_order_df, keys).select(
        *keys, *(F.col(field).alias(name) for name, field in output_fields.items())
    )
