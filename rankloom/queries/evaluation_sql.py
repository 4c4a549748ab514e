"""DuckDB reference SQL for the evaluation queries."""

from rankloom.queries.evaluation import BASELINE_ATTRIBUTES
from rankloom.queries.lists_sql import SWAP_WEIGHT, preference_pairs_sql
from rankloom.queries.shared_sql import (
    LABELLED_LOG,
    LABEL,
    first_row_per_key_sql,
    ndcg,
    network_scores_sql,
    tree_scores_sql,
)

_TREE_SCORES_CTE = f"by_trees AS MATERIALIZED (SELECT *, {LABEL} AS label FROM {tree_scores_sql('train_log')})"
_NETWORK_SCORES_CTE = f"by_network AS MATERIALIZED (SELECT *, {LABEL} AS label FROM {network_scores_sql('train_log')})"

SEARCH_NDCG = f"""
    SELECT whole.*, cut.dcg AS dcg_at_5, cut.idcg AS idcg_at_5, cut.ndcg AS ndcg_at_5
    FROM {ndcg(LABELLED_LOG, "position", 0)} AS whole JOIN {ndcg(LABELLED_LOG, "position")} AS cut USING (srch_id)
"""

MEAN_NDCG_AT_CUTOFFS = " UNION ALL ".join(
    f"""SELECT {k} AS k, count(*) AS query_count, count(*) FILTER (idcg = 0) AS empty_queries,
               avg(dcg) AS mean_dcg, avg(ndcg) AS mean_ndcg
        FROM {ndcg("rank_examples", "features[1] DESC", k, "qid")}"""
    for k in (0, 1, 3, 5, 10)
)

SINGLE_FEATURE_BASELINES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, '{direction}' AS direction, avg(ndcg) AS mean_ndcg
        FROM {ndcg(LABELLED_LOG, f"{name} {direction}")}"""
    for name in BASELINE_ATTRIBUTES
    for direction in ("asc", "desc")
)

EVALUATE_RANKERS = f"""
    WITH {_TREE_SCORES_CTE}, {_NETWORK_SCORES_CTE},
    measured AS (
        SELECT 'trees' AS ranker, * FROM {ndcg("by_trees", "score DESC")}
        UNION ALL SELECT 'network', * FROM {ndcg("by_network", "score DESC")}
        UNION ALL SELECT 'displayed', * FROM {ndcg(LABELLED_LOG, "position")}
        UNION ALL SELECT 'file_order', * FROM {ndcg(LABELLED_LOG, "row_id")}
    )
    SELECT own.ranker, count(*) AS searches, avg(own.ndcg) AS mean_ndcg,
           count(*) FILTER (own.ndcg > shown.ndcg + 1e-9) AS wins,
           count(*) FILTER (own.ndcg < shown.ndcg - 1e-9) AS losses
    FROM measured AS own JOIN measured AS shown ON own.srch_id = shown.srch_id AND shown.ranker = 'displayed'
    GROUP BY own.ranker
"""

NDCG_BY_DESTINATION = f"""
    WITH {_TREE_SCORES_CTE}
    SELECT srch_destination_id, count(*) AS searches, avg(model.ndcg) AS model_ndcg, avg(shown.ndcg) AS displayed_ndcg
    FROM {first_row_per_key_sql("train_log", "srch_id")}
    JOIN {ndcg("by_trees", "score DESC")} AS model USING (srch_id)
    JOIN {ndcg(LABELLED_LOG, "position")} AS shown USING (srch_id)
    WHERE srch_destination_id IS NOT NULL GROUP BY srch_destination_id
"""

STAGED_NDCG_CURVE = f"""
    WITH {_TREE_SCORES_CTE},
    staged AS (
        SELECT *, sum(term) OVER (PARTITION BY row_id ORDER BY tree_no) AS score
        FROM (SELECT row_id, srch_id, label, unnest(terms, recursive := true) FROM by_trees)
    ),
    curve AS (
        SELECT tree_no, avg(ndcg) AS mean_ndcg, mean_ndcg >= max(mean_ndcg) OVER () - 1e-12 AS at_peak
        FROM {ndcg("staged", "score DESC", 5, "srch_id, tree_no")} GROUP BY tree_no
    )
    SELECT tree_no, mean_ndcg, tree_no = min(tree_no) FILTER (at_peak) OVER () AS is_best FROM curve
"""

_MARGIN_AND_SWAP_WEIGHT = (
    f"sign(l.label - r.label) * (l.score - r.score) AS m, {SWAP_WEIGHT} AS swap"
)
PAIRWISE_LOSS = f"""
    WITH {_NETWORK_SCORES_CTE}, pair AS ({preference_pairs_sql("by_network", "srch_id", _MARGIN_AND_SWAP_WEIGHT)})
    SELECT weighting, count(m) AS pair_count,
           coalesce(sum(IF(weighting = 'ranknet', 1, swap)) FILTER (m IS NOT NULL), 0) AS weight_sum,
           avg(IF(weighting = 'ranknet', 1, swap) * (greatest(-m, 0) + ln(1 + exp(-abs(m))))) AS mean_loss,
           avg(1 / (1 + exp(-m))) AS mean_probability
    FROM (VALUES ('ranknet'), ('lambdarank')) AS kinds (weighting) LEFT JOIN pair ON true GROUP BY weighting
"""

LAMBDA_GRADIENTS = f"""
    WITH {_TREE_SCORES_CTE},
    ranked AS (
        SELECT row_id, srch_id, score, idcg, 2 ** label - 1 AS gain,
               row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, row_id)::INT AS rank,
               IF(rank <= 5, 1 / log2(rank + 1), 0) AS d
        FROM by_trees JOIN {ndcg(LABELLED_LOG, "row_id")} USING (srch_id)
    ),
    pair AS (
        SELECT a.row_id AS better, b.row_id AS worse, abs((a.gain - b.gain) * (a.d - b.d)) / a.idcg AS delta,
               1 / (1 + exp(a.score - b.score)) AS rho
        FROM ranked AS a JOIN ranked AS b ON a.srch_id = b.srch_id AND a.gain > b.gain
    )
    SELECT row_id, srch_id, rank, coalesce(sum(direction * rho * delta), 0) AS gradient,
           coalesce(sum(rho * (1 - rho) * delta), 0) AS hessian
    FROM ranked
    LEFT JOIN (SELECT *, unnest([better, worse]) AS row_id, unnest([1, -1]) AS direction FROM pair) USING (row_id)
    GROUP BY ALL
"""
