"""Tests that streaming results are independent of batching, arrival order and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankloom.operators.shaping import union_logs
from rankloom.queries import streams_sql
from rankloom.queries.ingest_sql import QUARANTINE_LOG_LINES
from rankloom.sources.store import VersionedTable
from rankloom.sources.tables import read_table, stream_table
from rankloom.streaming.ingest import FirstImpressions, LineIngest
from rankloom.streaming.monitors import (
    DailyNdcgMonitor,
    HotelRateMonitor,
    MonthlySearchMonitor,
    PositionBiasMonitor,
)
from rankloom.streaming.serving import ScoringFeatures
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def scattered(spark, skewed_dir, tmp_path, monkeypatch):
    """Return a runner that streams shuffled tables to a job in three parts, injecting a failure during the second."""

    def write_input_part(table_names: tuple[str, ...], part_index: int) -> None:
        for name in table_names:
            table = pq.read_table(f"{skewed_dir}/{name}.parquet")
            row_indices = np.array_split(
                np.random.default_rng(0).permutation(table.num_rows), 3
            )[part_index]
            if name.endswith("_lines"):
                row_indices = np.concatenate([row_indices, np.arange(50)])
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices),
                tmp_path / f"{name}.parquet" / f"part-{part_index}.parquet",
            )

    def read_stream(table_names: tuple[str, ...]):
        streams = [
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in table_names
        ]
        return union_logs(*streams) if len(streams) > 1 else streams[0]

    original_write = VersionedTable.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    def run_job(make_job, *table_names: str):
        write_input_part(table_names, 0)
        make_job().catch_up(read_stream(table_names))
        write_input_part(table_names, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(VersionedTable, "write", write_then_fail)
            make_job().catch_up(read_stream(table_names))
        write_input_part(table_names, 2)
        return make_job().catch_up(read_stream(table_names)).toArrow()

    return run_job


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (FirstImpressions, ["train_log"], streams_sql.STREAM_FIRST_IMPRESSIONS),
        (HotelRateMonitor, ["train_log"], streams_sql.STREAM_HOTEL_RATES),
        (PositionBiasMonitor, ["train_log"], streams_sql.STREAM_POSITION_BIAS),
        (DailyNdcgMonitor, ["train_log"], streams_sql.STREAM_DAILY_NDCG),
        (
            MonthlySearchMonitor,
            ["train_log", "test_log"],
            streams_sql.STREAM_MONTHLY_SEARCHES,
        ),
    ],
    ids=[
        "first impressions",
        "hotel rates",
        "position bias",
        "daily NDCG",
        "monthly searches",
    ],
)
def test_streaming_reports_match_reference_sql(
    scattered, workspace, skewed_dir, job, tables, sql
):
    assert_same_rows(
        scattered(lambda: job(workspace), *tables), run_sql(sql, skewed_dir)
    )


def test_line_ingest_deduplicates_across_batches(scattered, workspace, skewed_dir):
    actual = scattered(lambda: LineIngest(workspace), "train_lines")
    assert_same_rows(actual, run_sql(streams_sql.STREAM_INGEST_LOG_LINES, skewed_dir))
    quarantine_sql = f"SELECT * EXCLUDE (log_name) FROM ({QUARANTINE_LOG_LINES}) WHERE log_name = 'train'"
    assert_same_rows(
        LineIngest(workspace).quarantine().toArrow(),
        run_sql(quarantine_sql, skewed_dir),
    )


def test_statistics_are_not_refitted_when_labelled_log_changes(
    spark, scattered, workspace, skewed_dir
):
    train_df = read_table(spark, skewed_dir, "train_log")
    labelled_logs = iter([train_df, train_df.limit(10), train_df.limit(0)])
    features = scattered(
        lambda: ScoringFeatures(workspace, next(labelled_logs)), "test_log"
    )
    assert_same_rows(features, run_sql(streams_sql.STREAM_SCORING_FEATURES, skewed_dir))
