"""DuckDB reference SQL for the cleaning queries."""

from rankloom.queries.shared_sql import BOTH_LOGS, CALENDAR, cells
from rankloom.schema import (
    BASIC_FEATURES,
    CATEGORICAL_FEATURES,
    COMPETITOR_COLUMNS,
    TRAIN_COLUMNS,
)

_STATISTICS = f"""(
    SELECT log_name,
           list(price_usd ORDER BY price_usd NULLS LAST)[count(price_usd) - 3 * count(price_usd) // 100] AS price_cap,
           avg(visitor_hist_starrating) AS mean_stars, avg(visitor_hist_adr_usd) AS mean_price
    FROM {BOTH_LOGS} GROUP BY log_name
)"""
_CAPPED_PRICE = "IF(price_usd > price_cap, price_cap, price_usd)"
_CLEANED_COLUMNS = f"""
    {_CAPPED_PRICE} AS price_usd,
    coalesce(visitor_hist_starrating, mean_stars) AS visitor_hist_starrating,
    coalesce(visitor_hist_adr_usd, mean_price) AS visitor_hist_adr_usd
"""

CLEAN_LOGS = f"""
    SELECT logs.* EXCLUDE (date_time) REPLACE (
               {_CLEANED_COLUMNS},
               coalesce(orig_destination_distance, -1) AS orig_destination_distance,
               coalesce(prop_review_score, -1) AS prop_review_score,
               coalesce(srch_query_affinity_score, -350) AS srch_query_affinity_score,
               coalesce(prop_location_score2, 0) AS prop_location_score2,
               {", ".join(f"coalesce({name}, 0) AS {name}" for name in COMPETITOR_COLUMNS)}
           ), {CALENDAR}
    FROM {BOTH_LOGS} AS logs JOIN {_STATISTICS} USING (log_name)
"""

CLEAN_WITH_TRAIN_STATISTICS = f"""
    SELECT row_id, srch_id, prop_id, {_CLEANED_COLUMNS} FROM test_log JOIN {_STATISTICS} ON log_name = 'train'
"""

WINSORIZE_PRICES = f"""
    SELECT log_name, row_id, price_usd, price_cap, {_CAPPED_PRICE} AS capped_price
    FROM {BOTH_LOGS} JOIN {_STATISTICS} USING (log_name)
"""

_COLUMN_ORDER = ["row_id", *TRAIN_COLUMNS]
DROP_INCOMPLETE_COLUMNS = f"""
    SELECT column_name, row_number() OVER (ORDER BY list_position({_COLUMN_ORDER}, column_name))::INT AS column_no,
           count(*) AS row_count
    FROM {cells("train_log", _COLUMN_ORDER, "VARCHAR")} GROUP BY column_name HAVING count(value) = count(*)
"""

_SCALED_FEATURES = (
    f"""IF(min({name}) OVER () = max({name}) OVER (), 0 * {name},
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in BASIC_FEATURES
)
STANDARDIZE_FEATURES = (
    f"SELECT log_name, row_id, {', '.join(_SCALED_FEATURES)} FROM ({CLEAN_LOGS})"
)

ENCODE_CATEGORIES = f"""
    WITH dated AS (SELECT *, {CALENDAR} FROM {BOTH_LOGS}),
    counted AS (
        SELECT column_name AS feature, value, list_position({list(BASIC_FEATURES)}, column_name) - 1 AS feature_index,
               count(*) FILTER (log_name = 'train') AS train_rows, count(*) FILTER (log_name = 'test') AS test_rows
        FROM {cells("dated", CATEGORICAL_FEATURES, "BIGINT", "log_name")} WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY IF(train_rows > 0, value, NULL) NULLS LAST)::INT - 1 AS code
    FROM counted
"""
