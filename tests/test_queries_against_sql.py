"""Tests that every query with a SQL equivalent matches DuckDB, on both regular and skewed tables."""

from importlib import import_module

import pytest

from tests.compare import assert_same_rows, run_sql

MODULES = (
    "ingest",
    "profiling",
    "cleaning",
    "features",
    "lists",
    "scoring",
    "evaluation",
    "streams",
)


def collect_sql_query_cases() -> list:
    cases = []
    for name in MODULES:
        query_module, sql_module = (
            import_module(f"rankloom.queries.{name}{suffix}") for suffix in ("", "_sql")
        )
        for constant_name, sql in vars(sql_module).items():
            query = getattr(query_module, constant_name.lower(), None)
            if (
                constant_name.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                cases.append(pytest.param(query, sql, id=query.__name__))
    return cases


@pytest.mark.parametrize(("query", "sql"), collect_sql_query_cases())
def test_matches_duckdb_on_regular_tables(spark, tiny_dir, query, sql):
    assert_same_rows(query(spark, tiny_dir).toArrow(), run_sql(sql, tiny_dir))


@pytest.mark.parametrize(("query", "sql"), collect_sql_query_cases())
def test_matches_duckdb_with_hot_keys_nulls_and_no_broadcasts(
    spark, skewed_dir, as_if_large, configured, query, sql
):
    with as_if_large(100), configured(
        {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        assert_same_rows(query(spark, skewed_dir).toArrow(), run_sql(sql, skewed_dir))
