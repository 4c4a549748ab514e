"""Tests that queries with a workspace resume after an interruption and never reuse results from different input."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from rankloom.queries import streams, streams_sql
from rankloom.schema import PRICE, TRAIN_COLUMNS
from rankloom.sources.store import VersionedTable
from rankloom.streaming.ingest import LineIngest
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, run_sql


def test_restarted_stream_ingests_exactly_once_and_quarantines_infinite_price(
    spark, tiny_dir, workspace, tmp_path, monkeypatch
):
    source_dir = tmp_path / "train_lines.parquet"
    original_write = VersionedTable.write
    lines = pq.read_table(f"{tiny_dir}/{source_dir.name}")
    # Synthetic line whose price overflows a double.
    fields = dict.fromkeys(TRAIN_COLUMNS, "1") | {
        "date_time": "2024-01-10 10:00:00",
        PRICE: "9" * 400,
    }
    overflow_line = pa.table(
        {"line_id": [-1], "file_name": [""], "raw_line": [",".join(fields.values())]},
        lines.schema,
    )

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped on purpose")

    source_dir.mkdir()
    pq.write_table(lines[:200], source_dir / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        streams.stream_ingest_log_lines(spark, str(tmp_path), workspace=workspace)
    pq.write_table(
        pa.concat_tables([lines[150:], overflow_line]), source_dir / "second.parquet"
    )
    ingested_df = streams.stream_ingest_log_lines(
        spark, str(tmp_path), workspace=workspace
    )
    assert_same_rows(
        ingested_df.toArrow(), run_sql(streams_sql.STREAM_INGEST_LOG_LINES, tiny_dir)
    )
    quarantined_df = LineIngest(workspace).quarantine().filter("line_id = -1")
    assert collect_sorted_rows(quarantined_df, "reason", "column_name") == [
        ("bad_value", PRICE)
    ]
