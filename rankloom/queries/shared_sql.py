"""DuckDB SQL fragments shared by several queries."""

from collections.abc import Iterable

from rankloom.schema import TEST_COLUMNS, TIME

LABEL = "CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END"
LABELLED_LOG = f"(SELECT *, {LABEL} AS label FROM train_log)"
BOTH_LOGS = """(
    SELECT 'train' AS log_name, * FROM train_log UNION ALL BY NAME SELECT 'test' AS log_name, * FROM test_log
)"""
CALENDAR = """
    month(date_time)::INT AS month, hour(date_time)::INT AS hour, (isodow(date_time) - 1)::INT AS dayofweek
"""

_NUMERIC_COLUMNS = [name for name in TEST_COLUMNS if name != TIME]


def cells(
    table: str, columns: Iterable[str], sql_type: str, id_columns: str = "row_id"
) -> str:
    """Return a subquery that unpivots ``columns`` to one row per value, including nulls."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS column_name, {name}::{sql_type} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def tree_scores_sql(log: str) -> str:
    """Return a subquery that adds the stored ensemble's ``score`` to each log row by traversing every tree."""
    return f"""(
        WITH RECURSIVE cell AS MATERIALIZED {cells(log, _NUMERIC_COLUMNS, "DOUBLE")},
        walk AS (
            SELECT row_id, tree_no, node_no FROM {log}, tree_nodes WHERE node_no = 0
            UNION ALL
            SELECT walk.row_id, walk.tree_no, CASE WHEN
                CASE WHEN value IS NULL THEN missing_left
                     WHEN kind = 'number' THEN value <= threshold
                     ELSE list_contains(categories, value::BIGINT) END
                THEN left_no ELSE right_no END
            FROM walk JOIN tree_nodes USING (tree_no, node_no)
            JOIN cell ON cell.row_id = walk.row_id AND cell.column_name = feature
        )
        SELECT * FROM {log} JOIN (
            SELECT row_id, sum(tree_weight * leaf_value) AS score,
                   list((tree_no, tree_weight * leaf_value)::STRUCT(tree_no INT, term DOUBLE)) AS terms
            FROM walk JOIN tree_nodes USING (tree_no, node_no) WHERE kind = 'leaf' GROUP BY row_id
        ) USING (row_id)
    )"""


def network_scores_sql(log: str) -> str:
    """Return a subquery that adds the stored network's ``score`` to each log row by running a forward pass."""
    return f"""(
        WITH RECURSIVE signal AS (
            SELECT row_id, 0 AS layer_no,
                   list((least(coalesce(value, fill_value), cap_value) - center) / spread ORDER BY input_no) AS outputs
            FROM {cells(log, _NUMERIC_COLUMNS, "DOUBLE")} JOIN net_inputs ON feature = column_name GROUP BY row_id
            UNION ALL
            SELECT row_id, layer_no, list(IF(activation = 'relu', greatest(total, 0), total) ORDER BY unit_no)
            FROM (
                SELECT row_id, unit.layer_no, unit_no, activation, bias + list_dot_product(weights, outputs) AS total
                FROM signal JOIN net_units AS unit ON unit.layer_no = signal.layer_no + 1
            ) GROUP BY row_id, layer_no
        )
        SELECT {log}.*, outputs[1] AS score FROM {log} JOIN signal USING (row_id)
        WHERE layer_no = (SELECT max(layer_no) FROM net_units)
    )"""


def ndcg(
    labelled_table: str, order_by: str, k: int = 5, query_col: str = "srch_id"
) -> str:
    """Return a subquery for each query's ``dcg``, ``idcg`` and ``ndcg`` at k (0 for no cutoff), ranked by ``order_by``."""
    return f"""(
        SELECT {query_col},
               sum(IF({k} = 0 OR shown <= {k}, (2 ** label - 1) / log2(shown + 1), 0)) AS dcg,
               sum(IF({k} = 0 OR ideal <= {k}, (2 ** label - 1) / log2(ideal + 1), 0)) AS idcg,
               IF(idcg > 0, dcg / idcg, 0) AS ndcg
        FROM (
            SELECT {query_col}, label,
                   row_number() OVER (PARTITION BY {query_col} ORDER BY {order_by} NULLS LAST, row_id) AS shown,
                   row_number() OVER (PARTITION BY {query_col} ORDER BY label DESC) AS ideal
            FROM {labelled_table}
        ) GROUP BY {query_col}
    )"""


def first_row_per_key_sql(table: str, keys: str) -> str:
    """Return a subquery that deduplicates on ``keys``, keeping the row with the smallest ``row_id``."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_id) = 1)"
