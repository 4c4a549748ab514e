"""DuckDB reference SQL for the feature queries."""

from rankloom.operators.hotels import HOTEL_ATTRIBUTES
from rankloom.plans.features import BASELINE_FEATURES, STANDARD_BLOCKS
from rankloom.queries.cleaning_sql import CLEAN_LOGS
from rankloom.queries.shared_sql import BOTH_LOGS, LABELLED_LOG, LABEL
from rankloom.schema import COMPETITOR_COLUMNS

_RATE_AGGREGATES = """
    count(*) AS impressions,
    count(*) FILTER (booking_bool = 1) / count(*) AS book_probability,
    IF(bool_or(random_bool = 0), count(*) FILTER (random_bool = 0 AND click_bool = 1) / count(*), NULL)
        AS click_probability
"""
_POSITION_AGGREGATES = """
    1 / avg(position) FILTER (random_bool = 0) AS position_mean,
    1 / median(position) FILTER (random_bool = 0) AS position_median,
    stddev_samp(position) FILTER (random_bool = 0) AS position_std
"""

HOTEL_CLICK_BOOK_RATES = f"""
    SELECT prop_id, coalesce(rates.impressions, 0) AS impressions,
           coalesce(rates.book_probability, avg(rates.book_probability) OVER ()) AS book_probability,
           coalesce(rates.click_probability, avg(rates.click_probability) OVER ()) AS click_probability,
           rates.book_probability IS NULL AS book_is_prior, rates.click_probability IS NULL AS click_is_prior
    FROM (SELECT DISTINCT prop_id FROM {BOTH_LOGS})
    LEFT JOIN (SELECT prop_id, {_RATE_AGGREGATES} FROM train_log GROUP BY prop_id) AS rates USING (prop_id)
"""

HOTEL_POSITION_FEATURES = f"""
    SELECT log_name, row_id, prop_id, position_mean, position_median, position_std
    FROM {BOTH_LOGS} LEFT JOIN (SELECT prop_id, {_POSITION_AGGREGATES} FROM train_log GROUP BY prop_id) USING (prop_id)
"""

_ATTRIBUTE_STATISTICS = (
    f"coalesce({aggregate}({name}::DOUBLE), -1) AS {name}_{statistic}"
    for name in HOTEL_ATTRIBUTES
    for statistic, aggregate in (
        ("mean", "avg"),
        ("median", "median"),
        ("std", "stddev_samp"),
    )
)
HOTEL_ATTRIBUTE_STATS = f"SELECT prop_id, {', '.join(_ATTRIBUTE_STATISTICS)} FROM ({CLEAN_LOGS}) GROUP BY prop_id"

REFRESH_HOTEL_STATS = f"""
    SELECT prop_id, {_RATE_AGGREGATES}, {_POSITION_AGGREGATES},
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
               AS merge_action
    FROM (
        SELECT *, coalesce(date_time >= date_trunc('month', max(date_time) OVER ()), false) AS is_new FROM train_log
    ) GROUP BY prop_id
"""

COMPOSITE_FEATURES = f"""
    SELECT log_name, row_id, srch_id,
           abs(visitor_hist_starrating - prop_starrating) AS starrating_diff,
           visitor_hist_adr_usd - price_usd AS usd_diff,
           abs(prop_review_score - prop_starrating) AS star_review_diff,
           IF(price_usd IS NULL, NULL,
              1 / dense_rank() OVER (PARTITION BY log_name, srch_id ORDER BY price_usd NULLS LAST)) AS price_order,
           abs(price_usd - exp(prop_log_historical_price)) AS price_diff_recent
    FROM ({CLEAN_LOGS})
"""

DESTINATION_PRICE_CONTEXT = """
    SELECT row_id, srch_destination_id, price_usd, price_count, price_sum, price_mean, price_median, price_std
    FROM train_log LEFT JOIN (
        SELECT srch_destination_id, count(price_usd) AS price_count, coalesce(sum(price_usd), 0) AS price_sum,
               avg(price_usd) AS price_mean, median(price_usd) AS price_median, stddev_samp(price_usd) AS price_std
        FROM train_log GROUP BY ALL
    ) USING (srch_destination_id)
"""

BUILD_FEATURE_TABLE = f"""
    SELECT log_name, row_id, srch_id, prop_id, IF(log_name = 'train', {LABEL}, NULL) AS label,
           {", ".join(STANDARD_BLOCKS.names())}
    FROM ({CLEAN_LOGS})
    JOIN ({COMPOSITE_FEATURES}) USING (log_name, row_id, srch_id)
    JOIN ({HOTEL_CLICK_BOOK_RATES}) USING (prop_id)
    JOIN ({HOTEL_ATTRIBUTE_STATS}) USING (prop_id)
"""

BASELINE_FEATURE_MATRIX = f"""
    SELECT row_id, srch_id, label, [{", ".join(BASELINE_FEATURES)}]::DOUBLE[] AS features
    FROM (
        SELECT * REPLACE (
            coalesce(orig_destination_distance, -10) AS orig_destination_distance,
            coalesce(visitor_hist_starrating, -10) AS visitor_hist_starrating,
            coalesce(visitor_hist_adr_usd, -10) AS visitor_hist_adr_usd,
            coalesce(prop_review_score, -10) AS prop_review_score,
            coalesce(srch_query_affinity_score, -350) AS srch_query_affinity_score,
            coalesce(prop_location_score2, 0) AS prop_location_score2,
            {", ".join(f"coalesce({name}, 0) AS {name}" for name in COMPETITOR_COLUMNS)}
        ) FROM {LABELLED_LOG}
    )
"""
