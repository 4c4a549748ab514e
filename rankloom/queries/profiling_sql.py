"""DuckDB reference SQL for the profiling queries."""

from rankloom.operators.boxes import BOX_PRESETS
from rankloom.queries.shared_sql import (
    BOTH_LOGS,
    CALENDAR,
    LABELLED_LOG,
    cells,
    first_row_per_key_sql,
)
from rankloom.schema import (
    CATEGORICAL_FEATURES,
    FLAG_COLUMNS,
    ID_COLUMNS,
    LOG_COLUMNS,
    RAW_FEATURES,
    TIME,
    TRAIN_COLUMNS,
)

_FUNNEL_AGGREGATES = """
    count(*) FILTER (click_bool = 0) AS not_clicked,
    count(*) FILTER (click_bool = 1) AS clicked,
    count(*) FILTER (click_bool = 1 AND booking_bool = 0) AS clicked_not_booked,
    count(*) FILTER (click_bool = 1 AND booking_bool = 1) AS clicked_and_booked
"""
_BOX_VALUES = cells("train_log", BOX_PRESETS["all"], "DOUBLE")


def _outlier_side_sql(values_table: str, group_key: str) -> str:
    return f"""(
        SELECT *, CASE WHEN q1 - value > 1.5 * (q3 - q1) + 1e-9 THEN 'low'
                       WHEN value - q3 > 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
        FROM {values_table} JOIN (
            SELECT {group_key}, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
            FROM {values_table} GROUP BY ALL
        ) USING ({group_key})
    )"""


def _box_stats_sql(values_table: str, group_key: str) -> str:
    return f"""
        SELECT {group_key}, count(value) AS value_count, q1, median, q3,
               least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
               greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
               count(side) AS outlier_count
        FROM {_outlier_side_sql(values_table, group_key)} GROUP BY {group_key}, q1, median, q3
    """


PROFILE_REPORT = f"""
    UNPIVOT (
        SELECT 'shape' AS section, 'train' AS subject, count(*) AS "rows", 54::BIGINT AS "columns" FROM train_log
        UNION ALL SELECT 'shape', 'test', count(*), 50 FROM test_log
    ) ON "rows", "columns" INTO NAME metric VALUE value
    UNION ALL
    UNPIVOT (SELECT 'funnel' AS section, 'train' AS subject, {_FUNNEL_AGGREGATES} FROM train_log)
    ON not_clicked, clicked, clicked_not_booked, clicked_and_booked
    UNION ALL
    UNPIVOT (
        SELECT 'keys' AS section, column_name,
               count(DISTINCT value) FILTER (log_name = 'train') AS train,
               count(DISTINCT value) FILTER (log_name = 'test') AS test,
               count(DISTINCT value) AS combined,
               train + test - combined AS shared
        FROM {cells(BOTH_LOGS, ID_COLUMNS, "BIGINT", "log_name")} GROUP BY column_name
    ) ON train, test, shared, combined
"""

BOX_STATS = _box_stats_sql(_BOX_VALUES, "column_name")

BOX_OUTLIERS = f"""
    SELECT column_name, row_id, value, side FROM {_outlier_side_sql(_BOX_VALUES, "column_name")} WHERE side IS NOT NULL
"""

DESTINATION_PRICE_BOXES = _box_stats_sql(
    "(SELECT srch_destination_id, price_usd AS value FROM train_log WHERE price_usd IS NOT NULL)",
    "srch_destination_id",
)

EXPLORE_TRAIN_LOG = f"""
    SELECT gaps.*, q1, median, q3, whisker_low, whisker_high
    FROM (
        SELECT column_name, list_position({list(TRAIN_COLUMNS)}, column_name) AS column_no, count(*) AS row_count,
               (count(*) - count(value)) / count(*) AS missing_fraction, count(value) = count(*) AS is_complete
        FROM {cells("train_log", TRAIN_COLUMNS, "VARCHAR")} GROUP BY column_name
    ) AS gaps LEFT JOIN ({BOX_STATS}) USING (column_name)
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS log_name, '{name}' AS column_name, count(*) - count({name}) AS missing_count,
               missing_count / nullif(count(*), 0) AS missing_fraction FROM {log_name}_log"""
    for log_name, columns in LOG_COLUMNS.items()
    for name in columns
)
MISSING_VALUES = f"""
    SELECT *, row_number() OVER (PARTITION BY log_name ORDER BY missing_count, column_name)::INT AS sort_rank
    FROM ({_MISSING_COUNTS})
"""

FILTER_IMPRESSIONS = """
    SELECT row_id, srch_id, prop_id, position, price_usd FROM train_log
    WHERE random_bool = 0 AND click_bool = 1 AND booking_bool = 0
"""

POSITION_BIAS = """
    SELECT random_bool, position, count(*) AS impressions,
           count(*) FILTER (click_bool = 1) AS click_count, count(*) FILTER (booking_bool = 1) AS booking_count,
           click_count / impressions AS click_rate, booking_count / impressions AS booking_rate
    FROM train_log WHERE random_bool IS NOT NULL AND position IS NOT NULL GROUP BY random_bool, position
"""

MONTHLY_SEARCHES = f"""
    SELECT year(date_time)::INT AS year, month(date_time)::INT AS month, strftime(date_time, '%b %Y') AS month_label,
           count(*) FILTER (log_name = 'train') AS train_searches, count(*) FILTER (log_name = 'test') AS test_searches
    FROM {first_row_per_key_sql(BOTH_LOGS, "log_name, srch_id")} WHERE date_time IS NOT NULL GROUP BY ALL
"""

FLAG_SHARES = f"""
    SELECT column_name, count(*) FILTER (value = 1) / count(*) AS share_one, 1 - share_one AS share_zero
    FROM {cells("train_log", FLAG_COLUMNS, "INT")} GROUP BY column_name
"""

FUNNEL_BY_CATEGORY = f"""
    WITH dated AS (SELECT *, {CALENDAR} FROM train_log)
    SELECT column_name AS feature, value, count(*) AS impressions, count(DISTINCT srch_id) AS searches, {_FUNNEL_AGGREGATES}
    FROM {cells("dated", CATEGORICAL_FEATURES, "BIGINT", "srch_id, click_bool, booking_bool")}
    WHERE value IS NOT NULL GROUP BY ALL
"""

COLD_START_COVERAGE = """
    SELECT srch_destination_id, count(*) AS impressions,
           count(DISTINCT prop_id) AS hotels, count(DISTINCT srch_id) AS searches,
           count(*) FILTER (unseen) AS unseen_impressions, count(DISTINCT prop_id) FILTER (unseen) AS unseen_hotels,
           count(DISTINCT srch_id) FILTER (unseen) AS affected_searches,
           unseen_impressions / impressions AS unseen_fraction
    FROM (SELECT *, prop_id NOT IN (SELECT prop_id FROM train_log) AS unseen FROM test_log)
    WHERE srch_destination_id IS NOT NULL GROUP BY srch_destination_id
"""

_CORRELATION_COLUMNS = [
    *(name for name in TRAIN_COLUMNS if name not in (TIME, *ID_COLUMNS)),
    "label",
]
COLUMN_CORRELATIONS = f"""
    WITH cell AS MATERIALIZED (
        SELECT *, list_position({_CORRELATION_COLUMNS}, column_name) AS place FROM {cells(LABELLED_LOG, _CORRELATION_COLUMNS, "DOUBLE")}
    )
    SELECT column_a, column_b, count(a) AS row_count,
           IF(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
    FROM (
        SELECT l.column_name AS column_a, r.column_name AS column_b,
               IF(r.value IS NULL, NULL, l.value) AS a, IF(l.value IS NULL, NULL, r.value) AS b
        FROM cell AS l JOIN cell AS r ON l.row_id = r.row_id AND l.place < r.place
    ) GROUP BY ALL
"""

TRAIN_TEST_DRIFT = f"""
    WITH counts AS (
        SELECT column_name, value,
               count(value) FILTER (log_name = 'train') AS train, count(value) FILTER (log_name = 'test') AS test
        FROM {cells(BOTH_LOGS, RAW_FEATURES, "DOUBLE", "log_name")} GROUP BY ALL
    ),
    gaps AS (
        SELECT *, train / sum(train) OVER whole - test / sum(test) OVER whole AS gap,
               sum(train) OVER so_far / sum(train) OVER whole - sum(test) OVER so_far / sum(test) OVER whole AS lead
        FROM counts WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
    )
    SELECT column_name, IF(column_name IN {ID_COLUMNS}, 'total_variation', 'kolmogorov_smirnov') AS measure,
           sum(train)::BIGINT AS train_values, sum(test)::BIGINT AS test_values,
           CASE WHEN least(train_values, test_values) = 0 THEN NULL
                WHEN measure = 'total_variation' THEN sum(abs(gap)) / 2 ELSE max(abs(lead)) END AS distance
    FROM gaps GROUP BY column_name
"""
