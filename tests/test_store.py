"""Tests for atomic writes, idempotent upserts and cache invalidation of stored tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rankloom.operators.shaping import sum_by
from rankloom.plans.hotel_history import HotelHistory
from rankloom.plans.ingest import Source, labelled_log
from rankloom.sources import store
from rankloom.sources.increments import UpsertTable, create_append_table
from rankloom.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_checkpoint_root,
)
from rankloom.sources.store import MissingTableError
from rankloom.sources.tables import create_small_df
from tests.builders import collect_column, make_log_df, collect_sorted_rows


def with_injected_failure(df):
    return df.filter(F.raise_error("stopped on purpose").isNull())


def test_reading_missing_table_raises(workspace):
    with pytest.raises(MissingTableError, match="absent"):
        workspace.table("absent").read()


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(2), notes={"note": "first"})
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write(with_injected_failure(spark.range(5)))
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(0,), (1,)],
        {"note": "first"},
    )
    assert table.write(spark.range(3)).count() == 3 and table.latest().number == 2


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    stored_df = workspace.table("empty").write(
        create_small_df(spark, [], "part string, x int"), partition_by=["part"]
    )
    assert (stored_df.dtypes, stored_df.count()) == (
        [("part", "string"), ("x", "int")],
        0,
    )


def test_labelled_log_is_reused_unless_uncommitted_stale_or_rebuild_requested(
    spark, workspace
):
    mock_read = Mock(
        return_value=make_log_df(
            spark, click_bool=[0, 1, None, 0], booking_bool=[0, None, None, 1]
        )
    )

    def load_and_count_reads(source_name: str, rebuild: bool = False) -> int:
        assert collect_column(
            labelled_log(Source(source_name, mock_read), workspace, rebuild), "label"
        ) == [0, 1, 0, 5]
        return mock_read.call_count

    assert [load_and_count_reads("log"), load_and_count_reads("log")] == [1, 1]
    next(Path(workspace.root).glob("labelled_log/*/*/_COMMITTED")).unlink()
    assert [
        load_and_count_reads("log"),
        load_and_count_reads("log", rebuild=True),
        load_and_count_reads("other log"),
    ] == [2, 3, 4]


def test_upsert_accumulates_sums_and_ignores_replayed_batches(spark, workspace):
    table = UpsertTable(workspace.table("sums"), lambda df: sum_by(df, ["key"]))
    for i in range(7):
        batch_df = create_small_df(
            spark, [("all", 1), ("all", 1), (f"own{i}", i)], "key string, total bigint"
        )
        for batch_id in (i, i // 2):
            table.upsert(f"delivery-{batch_id}", lambda: batch_df)
        assert collect_sorted_rows(table.read()) == [
            ("all", 2 * i + 2),
            *((f"own{n}", n) for n in range(i + 1)),
        ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_append_is_idempotent(spark, workspace):
    table = create_append_table(workspace.table("rows"))
    for batch_id in ("a", "b", "a"):
        table.upsert(batch_id, lambda: spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_upsert_listings_and_files_read_grow_logarithmically_with_batch_count(
    spark, workspace, monkeypatch
):
    table = create_append_table(workspace.table("rows"))
    accessed_paths = []
    access_counts = {}
    original_exists = store.exists
    original_matching = store.matching

    def spy_matching(session, pattern: str) -> list[str]:
        accessed_paths.extend([pattern, *original_matching(session, pattern)])
        return original_matching(session, pattern)

    monkeypatch.setattr(
        store,
        "exists",
        lambda session, path: accessed_paths.append(path)
        or original_exists(session, path),
    )
    monkeypatch.setattr(store, "matching", spy_matching)
    for batch_id in range(1, 34):
        accessed_paths.clear()
        table.upsert(f"batch-{batch_id}", lambda: spark.range(1, numPartitions=1))
        access_counts[batch_id] = len(accessed_paths)
    assert (
        access_counts[33] - access_counts[17]
        <= access_counts[17] - access_counts[9]
        <= 4
        and access_counts[32] - access_counts[16]
        <= access_counts[16] - access_counts[8]
    )
    files = table.read().inputFiles()
    assert (
        table.read().count() == 33 and len({Path(file).parent for file in files}) == 2
    )
    assert len(files) <= spark.sparkContext.defaultParallelism + 2


def test_uncommitted_batch_is_reprocessed_on_retry(spark, workspace):
    table = create_append_table(workspace.table("rows"))
    table.upsert("stopped", lambda: spark.range(1))
    next(Path(workspace.root).glob("rows/*/*/_COMMITTED")).unlink()
    for batch_id in ("other", "stopped", "stopped"):
        table.upsert(batch_id, lambda: spark.range(1))
    assert table.read().count() == 2


def test_hotel_history_merge_is_atomic_and_idempotent(spark, workspace):
    history = HotelHistory(workspace)
    history.merge(
        "old",
        make_log_df(
            spark, prop_id=[1, 2, 2], random_bool=[1, 0, 0], position=[9, 1, 8]
        ),
    )
    batch_df = make_log_df(spark, prop_id=[2, 3], random_bool=[0, 0], position=[2, 4])
    stats_before = collect_sorted_rows(history.statistics())
    with pytest.raises(Exception, match="stopped on purpose"):
        history.merge("new", with_injected_failure(batch_df))
    assert collect_sorted_rows(history.statistics()) == stats_before
    for _ in range(2):
        history.merge("new", batch_df)
        assert collect_sorted_rows(
            history.statistics(),
            "prop_id",
            "impressions",
            "position_median",
            "merge_action",
        ) == [
            (1, 1, None, "kept"),
            (2, 3, 0.5, "updated"),
            (3, 1, 0.25, "inserted"),
        ]


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get = {CHECKPOINT_SETTING: "hdfs://namenode/checkpoints/"}.get
    assert new_scratch_path(mock_spark, "job").startswith(
        "hdfs://namenode/checkpoints/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_root_has_no_local_fallback_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(mock_spark)
