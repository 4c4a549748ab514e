"""Discounted cumulative gain of ranked lists, for any number of rankers in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.relevance import discount, gain
from rankloom.functions.sql_text import double, quoted
from rankloom.operators.ordering import best_first, with_row_number, top_k
from rankloom.schema import ListColumns

DEFAULT_CUTOFF = 5
NO_CUTOFF = 0


def _rank_and_discount(
    df: DataFrame, group_cols: Sequence[str], order_col: str, cutoffs: Sequence[int]
) -> DataFrame:
    """Rank rows by ``_score`` up to the largest cutoff and add each row's discounted gain as ``_worth``."""
    if NO_CUTOFF in cutoffs:
        ranked_df = with_row_number(
            df, group_cols, best_first("_score", order_col), "_rank"
        )
    else:
        ranked_df = top_k(
            df, group_cols, best_first("_score", order_col), max(cutoffs), "_rank"
        )
    return ranked_df.withColumn("_worth", gain("_label") * discount(F.col("_rank")))


def ideal_dcg(df: DataFrame, columns: ListColumns, k: int = NO_CUTOFF) -> DataFrame:
    """Compute ``idcg``, the DCG with labels sorted in descending order, for each query with a relevant row."""
    label = F.col(columns.label)
    relevant_df = df.filter(label > 0).select(
        columns.query, columns.order, label.alias("_label"), label.alias("_score")
    )
    ranked_df = _rank_and_discount(relevant_df, [columns.query], columns.order, [k])
    return ranked_df.groupBy(columns.query).agg(F.sum("_worth").alias("idcg"))


def compute_list_ndcg(
    df: DataFrame,
    rankers: Mapping[str, Column],
    columns: ListColumns,
    cutoffs: Sequence[int] = (DEFAULT_CUTOFF,),
    extra_keys: Sequence[str] = (),
    empty_score: float = 0.0,
) -> DataFrame:
    """Compute ``dcg``, ``idcg`` and ``ndcg`` for each query, ``ranker`` and cutoff ``k``.

    ``rankers`` maps ranker names to score columns. Rows are sorted by descending score, with nulls last and
    ties in input order. A cutoff of 0 evaluates the whole list. A list with no relevant row gets ``empty_score``.
    ``extra_keys`` are additional grouping columns that identify a list and are included in the output.
    """
    if min(cutoffs) < 0:
        raise ValueError(f"cutoffs cannot be negative: {list(cutoffs)}")
    keys = [columns.query, *extra_keys]
    ideal_idx = len(rankers)
    label = F.col(columns.label)
    # Treat the ideal ordering as an extra ranker, which only needs the relevant rows.
    scores = F.array(*(score.cast("double") for score in (*rankers.values(), label)))
    exploded_df = df.select(
        *keys,
        columns.order,
        label.alias("_label"),
        F.posexplode(scores).alias("_ranker", "_score"),
    ).filter(f"_ranker < {ideal_idx} OR _label > 0")

    def build_dcg_sql(ranker_idx: int, k: int) -> str:
        return f"sum(IF(_ranker = {ranker_idx} AND ({k} = {NO_CUTOFF} OR _rank <= {k}), _worth, 0D))"

    results_sql = ", ".join(
        f"struct({ranker_idx} AS ranker, {k} AS k, {build_dcg_sql(ranker_idx, k)} AS dcg, {build_dcg_sql(ideal_idx, k)} AS idcg)"
        for ranker_idx in range(ideal_idx)
        for k in cutoffs
    )
    return (
        _rank_and_discount(exploded_df, [*keys, "_ranker"], columns.order, cutoffs)
        .groupBy(*keys)
        .agg(F.expr(f"array({results_sql}) AS results"))
        .selectExpr(*map(quoted, keys), "inline(results)")
        .withColumns(
            {
                "ranker": F.lit(list(rankers))[F.col("ranker")],
                "ndcg": F.expr(
                    f"IF(idcg > 0, least(dcg / idcg, 1D), {double(empty_score)})"
                ),
            }
        )
    )


def mean_ndcg(
    scored_df: DataFrame,
    columns: ListColumns,
    group_cols: Sequence[str] = (),
    k: int = DEFAULT_CUTOFF,
    empty_score: float = 0.0,
    score: str = "score",
) -> DataFrame:
    """Return the number of ``queries`` and their unweighted ``mean_ndcg``, overall or grouped by ``group_cols``."""
    ndcg_df = compute_list_ndcg(
        scored_df, {score: F.col(score)}, columns, [k], group_cols, empty_score
    )
    return ndcg_df.groupBy(*group_cols).agg(
        F.count("*").alias("queries"), F.avg("ndcg").alias("mean_ndcg")
    )


def compare_rankers(
    ndcg_df: DataFrame, query_col: str, baseline: str, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ranker's mean NDCG and its win and loss counts against ``baseline``.

    ``ndcg_df`` is the output of ``compute_list_ndcg`` for a single cutoff.
    """
    per_query_df = ndcg_df.groupBy(query_col).agg(
        F.collect_list(F.struct("ranker", "ndcg")).alias("per_ranker"),
        F.max(F.when(F.col("ranker") == baseline, F.col("ndcg"))).alias("baseline"),
    )
    ndcg_delta = F.col("ndcg") - F.col("baseline")
    return (
        per_query_df.select("baseline", F.inline("per_ranker"))
        .groupBy("ranker")
        .agg(
            F.count("*").alias("queries"),
            F.avg("ndcg").alias("mean_ndcg"),
            F.count_if(ndcg_delta > tolerance).alias("wins"),
            F.count_if(ndcg_delta < -tolerance).alias("losses"),
        )
    )
