"""DuckDB reference SQL for the ingestion queries."""

from collections.abc import Mapping

from rankloom.queries.shared_sql import BOTH_LOGS, LABELLED_LOG, first_row_per_key_sql
from rankloom.schema import LOG_COLUMNS, SEARCH_COLUMNS, TRAIN_COLUMNS

_TYPES = {
    "int": ("INT", "-?[0-9]+"),
    "bigint": ("BIGINT", "-?[0-9]+"),
    "double": ("DOUBLE", r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"),
}


def _validated_lines_sql(lines_table: str, columns: Mapping[str, str]) -> str:
    value_exprs, error_cases = [], []
    for field_index, (name, spark_type) in enumerate(columns.items(), start=1):
        sql_type, pattern = _TYPES[spark_type]
        cast_expr = f"try_cast(fields[{field_index}] AS {sql_type})"
        is_valid = f"regexp_full_match(fields[{field_index}], '{pattern}') AND isfinite({cast_expr})"
        value_exprs.append(f"IF({is_valid}, {cast_expr}, NULL) AS {name}")
        error_cases.append(
            f"WHEN {name} IS NULL AND fields[{field_index}] NOT IN ('', 'NULL', 'NaN') THEN '{name}'"
        )
    return f"""(
        WITH line AS (SELECT DISTINCT *, regexp_replace(raw_line, '\\r$', '') AS text FROM {lines_table}),
        split AS (
            SELECT *, [
                regexp_replace(field, '^"(.*)"$', '\\1')
                FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS fields
            FROM line WHERE text NOT IN ('', '{",".join(columns)}')
        ),
        typed AS (SELECT *, {", ".join(value_exprs)} FROM split),
        judged AS (SELECT *, CASE {" ".join(error_cases)} END AS bad_column FROM typed)
        SELECT *,
               CASE WHEN len(fields) <> {len(columns)} THEN 'field_count'
                    WHEN bad_column IS NOT NULL THEN 'bad_value'
                    WHEN srch_id IS NULL OR prop_id IS NULL THEN 'missing_key' END AS reason,
               CASE reason WHEN 'bad_value' THEN bad_column
                           WHEN 'missing_key' THEN IF(srch_id IS NULL, 'srch_id', 'prop_id') END AS column_name
        FROM judged
    )"""


INGEST_SEARCH_LOGS = " UNION ALL BY NAME ".join(
    f"""SELECT '{log_name}' AS log_name, line_id AS row_id, {", ".join(columns)}
        FROM {_validated_lines_sql(f"{log_name}_lines", columns)} WHERE reason IS NULL"""
    for log_name, columns in LOG_COLUMNS.items()
)

QUARANTINE_LOG_LINES = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS log_name, line_id, file_name, raw_line, reason, column_name
        FROM {_validated_lines_sql(f"{log_name}_lines", columns)} WHERE reason IS NOT NULL"""
    for log_name, columns in LOG_COLUMNS.items()
)

LABEL_AND_CACHE_LOG = f"SELECT * FROM {LABELLED_LOG}"

DISTINCT_IMPRESSIONS = f"""
    SELECT min(row_id) AS row_id, {", ".join(TRAIN_COLUMNS)}, count(*) AS copies FROM train_log GROUP BY ALL
"""

FIRST_ROW_PER_SEARCH = f"""
    SELECT log_name, srch_id, row_id, {", ".join(SEARCH_COLUMNS)} FROM {first_row_per_key_sql(BOTH_LOGS, "log_name, srch_id")}
"""
