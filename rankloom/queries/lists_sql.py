"""DuckDB reference SQL for the list and pair queries."""

from rankloom.queries.shared_sql import LABELLED_LOG, ndcg

SWAP_WEIGHT = "abs((2 ** l.label - 2 ** r.label) * (1 / log2(l.i + 2) - 1 / log2(r.i + 2))) / l.idcg"


def preference_pairs_sql(labelled_table: str, query_key: str, columns: str) -> str:
    """Build SQL that selects ``columns`` for each preference pair, with its rows aliased as ``l`` and ``r``."""
    return f"""
        WITH graded AS MATERIALIZED (SELECT * FROM {labelled_table}),
        placed AS (
            SELECT *, dense_rank() OVER (ORDER BY {query_key}) - 1 AS q,
                   row_number() OVER (PARTITION BY {query_key} ORDER BY row_id) - 1 AS i
            FROM graded JOIN {ndcg("graded", "row_id", 0, query_key)} USING ({query_key})
        )
        SELECT l.{query_key}, l.row_id AS left_row_id, r.row_id AS right_row_id, {columns}
        FROM placed AS l JOIN placed AS r ON l.{query_key} = r.{query_key} AND l.label <> r.label
        WHERE (l.label > r.label) = ((l.q + l.i + r.i) % 2 = 1)
    """


_PAIR_LABEL = "(l.label > r.label)::INT AS pair_label"

SELECT_BOOKED_SEARCHES = f"""
    SELECT row_id, srch_id, prop_id, position, label FROM {LABELLED_LOG}
    WHERE srch_id IN (SELECT srch_id FROM train_log WHERE booking_bool = 1)
"""

SEARCH_GROUP_INDEX = """
    SELECT DISTINCT srch_id, dense_rank() OVER (ORDER BY srch_id) - 1 AS search_ordinal,
           count(*) OVER (PARTITION BY srch_id) AS group_size, rank() OVER (ORDER BY srch_id) - 1 AS start_offset
    FROM train_log
"""

RELEVANCE_LISTS = f"""
    SELECT *, labels[:5] AS labels_at_5, ideal_labels[:5] AS ideal_labels_at_5
    FROM (
        SELECT srch_id, list(prop_id ORDER BY row_id) AS prop_ids, list(label ORDER BY row_id) AS labels,
               list(label ORDER BY label DESC) AS ideal_labels
        FROM {LABELLED_LOG} GROUP BY srch_id
    )
"""

RELEVANCE_LIST_CHUNKS = f"""
    SELECT srch_id, first // 100 AS chunk_no, prop_ids[first:first + 99] AS prop_ids,
           labels[first:first + 99] AS labels, ideal_labels[first:first + 99] AS ideal_labels
    FROM (SELECT *, unnest(range(1, len(labels) + 1, 100)) AS first FROM ({RELEVANCE_LISTS}))
"""

RANKNET_PAIRS = preference_pairs_sql(
    LABELLED_LOG,
    "srch_id",
    f"l.i::INT AS left_index, r.i::INT AS right_index, {_PAIR_LABEL}, 1::DOUBLE AS weight",
)

LAMBDARANK_PAIRS = preference_pairs_sql(
    LABELLED_LOG, "srch_id", f"{_PAIR_LABEL}, {SWAP_WEIGHT} AS weight"
)

PAIR_TRAINING_SET = preference_pairs_sql(
    "rank_examples",
    "qid",
    f"l.features AS left_features, r.features AS right_features, {_PAIR_LABEL}, {SWAP_WEIGHT} AS weight",
)
