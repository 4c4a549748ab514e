"""Shared fixtures for the Spark session, data directories and configuration overrides."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankloom.models.blocks import SEGMENT_ROWS_SETTING
from rankloom.operators.joins import BROADCAST_CELLS_SETTING
from rankloom.operators.skew import HOT_ROWS_SETTING
from rankloom.schema import HOTEL_ID, LOG_COLUMNS, SEARCH_ID
from rankloom.session import build_session
from rankloom.sources.store import Workspace
from tests.compare import run_sql


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the tiny dataset with extra nulls and a hot search, hotel, destination and query, each on 1/3 of rows."""
    output_dir = tmp_path_factory.mktemp("skewed")
    unchanged_tables = (
        "train_lines",
        "test_lines",
        "tree_nodes",
        "net_inputs",
        "net_units",
    )
    queries = {name: f"SELECT * FROM {name}" for name in unchanged_tables}
    queries["rank_examples"] = (
        "SELECT * REPLACE (IF(row_id % 3 = 0, 7, qid) AS qid) FROM rank_examples"
    )
    for log_name, columns in LOG_COLUMNS.items():
        column_exprs = {
            name: f"IF(hash(row_id, '{name}') % 11 = 0, NULL, {name})"
            for name in columns
        }
        column_exprs |= {SEARCH_ID: SEARCH_ID, HOTEL_ID: HOTEL_ID}
        for key in (SEARCH_ID, HOTEL_ID, "srch_destination_id", "price_usd"):
            column_exprs[key] = (
                f"IF(hash('{key}' || row_id) % 3 = 0, 77, {column_exprs[key]})"
            )
        replace_clause = ", ".join(
            f"{expr} AS {name}" for name, expr in column_exprs.items()
        )
        queries[f"{log_name}_log"] = (
            f"SELECT * REPLACE ({replace_clause}) FROM {log_name}_log ORDER BY hash(row_id)"
        )
    for name, sql in queries.items():
        pq.write_table(run_sql(sql, tiny_dir), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def configured(spark):
    """Provide a context manager that overrides session settings and restores them on exit."""

    @contextmanager
    def override_settings(settings: dict):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def as_if_large(configured):
    """Provide a context manager that disables broadcasts and forces groups and lists above ``max_rows`` to split."""

    def simulate_large_input(max_rows: int):
        return configured(
            {
                HOT_ROWS_SETTING: max_rows,
                SEGMENT_ROWS_SETTING: max_rows,
                BROADCAST_CELLS_SETTING: 0,
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )

    return simulate_large_input
