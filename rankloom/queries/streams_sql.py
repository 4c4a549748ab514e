"""DuckDB batch SQL that computes the final result of each streaming query from the full tables."""

from rankloom.queries.cleaning_sql import CLEAN_WITH_TRAIN_STATISTICS
from rankloom.queries.features_sql import HOTEL_CLICK_BOOK_RATES
from rankloom.queries.ingest_sql import INGEST_SEARCH_LOGS
from rankloom.queries.profiling_sql import MONTHLY_SEARCHES, POSITION_BIAS
from rankloom.queries.scoring_sql import TREE_SCORES
from rankloom.queries.shared_sql import (
    CALENDAR,
    LABELLED_LOG,
    LABEL,
    first_row_per_key_sql,
    ndcg,
)

STREAM_INGEST_LOG_LINES = f"""
    SELECT * EXCLUDE (log_name), {LABEL} AS label FROM ({INGEST_SEARCH_LOGS}) WHERE log_name = 'train'
"""

STREAM_FIRST_IMPRESSIONS = f"""
    SELECT srch_id, prop_id, row_id, date_time, position, price_usd, click_bool, booking_bool, copies
    FROM {first_row_per_key_sql("train_log", "srch_id, prop_id")}
    JOIN (SELECT srch_id, prop_id, count(*) AS copies FROM train_log GROUP BY ALL) USING (srch_id, prop_id)
"""

STREAM_HOTEL_RATES = f"""
    SELECT prop_id, impressions, booking_count, ordered_clicks, book_probability, click_probability
    FROM ({HOTEL_CLICK_BOOK_RATES}) JOIN (
        SELECT prop_id, count(*) FILTER (booking_bool = 1) AS booking_count,
               count(*) FILTER (random_bool = 0 AND click_bool = 1) AS ordered_clicks
        FROM train_log GROUP BY prop_id
    ) USING (prop_id)
"""

STREAM_POSITION_BIAS = POSITION_BIAS

STREAM_MONTHLY_SEARCHES = MONTHLY_SEARCHES

STREAM_DAILY_NDCG = f"""
    SELECT date_time::DATE AS search_date, count(*) AS searches, avg(ndcg) AS mean_ndcg
    FROM {first_row_per_key_sql("train_log", "srch_id")} JOIN {ndcg(LABELLED_LOG, "position")} USING (srch_id)
    WHERE date_time IS NOT NULL GROUP BY ALL
"""

STREAM_SCORING_FEATURES = f"""
    SELECT row_id, srch_id, prop_id, {CALENDAR}, price_usd,
           abs(visitor_hist_starrating - prop_starrating) AS starrating_diff,
           visitor_hist_adr_usd - price_usd AS usd_diff, book_probability, click_probability
    FROM ({CLEAN_WITH_TRAIN_STATISTICS})
    JOIN (SELECT row_id, date_time, prop_starrating FROM test_log) USING (row_id)
    JOIN ({HOTEL_CLICK_BOOK_RATES}) USING (prop_id)
"""

STREAM_TOP_HOTELS = f"""
    SELECT srch_id, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, row_id)::INT AS rank,
           row_id, prop_id, score
    FROM ({TREE_SCORES}) QUALIFY rank <= 5
"""
