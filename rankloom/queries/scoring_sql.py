"""DuckDB reference SQL for the scoring queries."""

from rankloom.queries.features_sql import HOTEL_CLICK_BOOK_RATES
from rankloom.queries.shared_sql import (
    first_row_per_key_sql,
    network_scores_sql,
    tree_scores_sql,
)

TOP_HOTELS_BY_BOOKING_RATE = f"""
    SELECT srch_id, row_number() OVER (PARTITION BY srch_id ORDER BY book_probability DESC, row_id)::INT AS rank,
           prop_id, book_probability
    FROM {first_row_per_key_sql("test_log", "srch_id, prop_id")} JOIN ({HOTEL_CLICK_BOOK_RATES}) USING (prop_id)
    QUALIFY rank <= 5
"""

TREE_SCORES = (
    f"SELECT row_id, srch_id, prop_id, score FROM {tree_scores_sql('test_log')}"
)

NEURAL_SCORES = (
    f"SELECT row_id, srch_id, prop_id, score FROM {network_scores_sql('test_log')}"
)

WRITE_SUBMISSION = f"""
    SELECT row_number() OVER (ORDER BY srch_id, score DESC, row_id) AS line_no, srch_id, prop_id FROM ({TREE_SCORES})
"""

FEATURE_IMPORTANCE = """
    SELECT feature, count(*) AS split_count, row_number() OVER (ORDER BY split_count DESC, feature)::INT AS rank
    FROM tree_nodes WHERE kind IN ('number', 'category') GROUP BY feature QUALIFY rank <= 15
"""
