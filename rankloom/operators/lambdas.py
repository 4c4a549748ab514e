"""Per-row LambdaRank gradients: the direction in which each score should move to increase NDCG@k."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.relevance import discount, gain
from rankloom.operators.joins import Lookup
from rankloom.operators.ndcg import DEFAULT_CUTOFF, ideal_dcg
from rankloom.operators.ordering import best_first, with_row_number
from rankloom.operators.shaping import sum_by
from rankloom.schema import ListColumns
from rankloom.sources.scratch import checkpoint_rows


def compute_lambda_gradients(
    scored_df: DataFrame,
    columns: ListColumns,
    k: int = DEFAULT_CUTOFF,
    score_col: str = "score",
) -> DataFrame:
    """Compute each row's ``rank`` by score, ``gradient`` and ``hessian``. The latter two are 0 for unpaired rows.

    Swapping two rows outside the top k does not change NDCG@k, so each row is paired only with the top-k rows
    of its query that outrank it. The cost is therefore linear in the list length.
    """
    query_col = columns.query
    order_col = columns.order
    input_df = scored_df.select(
        query_col, order_col, columns.label, F.col(score_col).alias("score")
    )
    ranked_df = checkpoint_rows(
        with_row_number(input_df, [query_col], best_first("score", order_col))
    ).withColumns(
        {
            "gain": gain(columns.label),
            "discount": F.when(F.col("rank") <= k, discount(F.col("rank"))).otherwise(
                0
            ),
        }
    )
    fields = (order_col, "rank", "score", "gain", "discount")
    top_k_df = (
        ranked_df.filter(F.col("rank") <= k)
        .groupBy(query_col)
        .agg(F.collect_list(F.struct(*fields)).alias("leaders"))
    )
    query_lookup = Lookup.of(
        top_k_df.join(ideal_dcg(ranked_df, columns, k), query_col),
        [query_col],
        nested_cells=k * len(fields),
    )

    pairs_df = (
        query_lookup.join(ranked_df, "inner", salt_by=order_col)
        .withColumn("leader", F.explode("leaders"))
        .filter("leader.rank < rank AND leader.gain != gain")
        .selectExpr(
            "*",
            "signum(gain - leader.gain) AS direction",
            "abs(gain - leader.gain) * (leader.discount - discount) / idcg AS delta",
            "1 / (1 + exp(signum(gain - leader.gain) * (score - leader.score))) AS rho",
        )
    )
    gradient = F.expr("direction * rho * delta")
    hessian = F.expr("rho * (1 - rho) * delta").alias("hessian")
    lower_ranked_term = F.struct(order_col, "rank", gradient.alias("gradient"), hessian)
    higher_ranked_term = F.struct(
        F.col("leader")[order_col].alias(order_col),
        F.col("leader.rank").alias("rank"),
        (-gradient).alias("gradient"),
        hessian,
    )
    terms_df = pairs_df.select(
        query_col, F.inline(F.array(lower_ranked_term, higher_ranked_term))
    )
    zeros_df = ranked_df.select(
        order_col,
        query_col,
        "rank",
        F.lit(0.0).alias("gradient"),
        F.lit(0.0).alias("hessian"),
    )
    return sum_by(zeros_df.unionByName(terms_df), [order_col, query_col, "rank"])
