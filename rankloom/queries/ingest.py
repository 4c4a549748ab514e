"""Ingestion queries that parse, validate, label and deduplicate the search logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.shaping import (
    deduplicate_rows,
    first_row_per_key,
    union_tables,
    union_logs,
)
from rankloom.plans.ingest import IngestedLog, Source, ingest_log, labelled_log
from rankloom.schema import LOG_NAME, SEARCH_ID, SEARCH_COLUMNS, TEST, TRAIN
from rankloom.session import run_concurrently
from rankloom.sources.store import Workspace
from rankloom.sources.tables import read_logs, read_table, fingerprint_tables


def table_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Return a lazy source for a table in ``data_dir``, read only if no results are cached for its current files."""
    return Source(
        fingerprint_tables(spark, data_dir, name),
        partial(read_table, spark, data_dir, name),
    )


def _ingest_both_logs(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, rebuild: bool
) -> dict[str, IngestedLog]:
    workspace = workspace or Workspace.fresh(spark, "ingest")
    sources = {
        log_name: table_source(spark, data_dir, f"{log_name}_lines")
        for log_name in (TRAIN, TEST)
    }
    tasks = (
        partial(ingest_log, source, log_name, workspace, rebuild)
        for log_name, source in sources.items()
    )
    return dict(zip(sources, run_concurrently(spark, *tasks)))


def ingest_search_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: Workspace | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Parse and persist the valid lines of both raw CSV logs, reusing results cached in the workspace."""
    logs = _ingest_both_logs(spark, data_dir, workspace, rebuild)
    return union_tables({name: log.rows() for name, log in logs.items()}, LOG_NAME)


def quarantine_log_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: Workspace | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the lines quarantined during ingestion, with the rejection reason and the invalid column."""
    logs = _ingest_both_logs(spark, data_dir, workspace, rebuild)
    return union_tables(
        {name: log.quarantine() for name, log in logs.items()}, LOG_NAME
    )


def label_and_cache_log(
    spark: SparkSession,
    data_dir: str,
    *,
    workspace: Workspace | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Add relevance labels (5 if booked, 1 if clicked) to the training log and cache it for later runs."""
    workspace = workspace or Workspace.fresh(spark, "label")
    return labelled_log(table_source(spark, data_dir, "train_log"), workspace, rebuild)


def distinct_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training log, keeping the first occurrence of each row and its occurrence count."""
    return deduplicate_rows(read_table(spark, data_dir, "train_log"))


def first_row_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search-level columns from the first row of each search in both logs."""
    return first_row_per_key(
        union_logs(*read_logs(spark, data_dir)), [LOG_NAME, SEARCH_ID], SEARCH_COLUMNS
    )
