"""Tests that large tables are not unnecessarily broadcast, sorted or persisted to disk."""

import pytest

from rankloom import session
from rankloom.models.trees import NUMBER, Node, Tree, TreeEnsemble
from rankloom.operators.joins import left_join_lookup
from rankloom.operators.ordering import with_dense_rank
from rankloom.operators.shaping import deduplicate_rows
from rankloom.sources.tables import read_table
from tests.builders import make_log_df, collect_sorted_rows

NODES = {
    0: Node(NUMBER, "f0", 0.5, left_no=1, right_no=2),
    1: Node(),
    2: Node(leaf_value=1.0),
}
STUMP = TreeEnsemble(["f0"], [Tree(1, 1.0, NODES)])


def test_read_table_sets_huge_method_limit_unless_already_configured(spark, tmp_path):
    make_log_df(spark, srch_id=[1]).write.parquet(str(tmp_path / "log.parquet"))
    new_session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    new_session.conf.unset(conf_key)
    assert (
        read_table(new_session, str(tmp_path), "log").sparkSession.conf.get(conf_key)
        == "3000"
    )
    new_session.conf.set(conf_key, "9000")
    assert (
        read_table(new_session, str(tmp_path), "log").sparkSession.conf.get(conf_key)
        == "9000"
    )


@pytest.mark.parametrize("hot_rows", [10, 1_000])
def test_large_lookup_join_avoids_sort(spark, as_if_large, capsys, hot_rows):
    df = spark.range(100).selectExpr("id AS row_id", "id % 3 AS key")
    with as_if_large(hot_rows):
        left_join_lookup(
            df, spark.range(3).selectExpr("id AS key", "id * 2 AS twice"), ["key"]
        ).explain()
    assert "Sort" not in capsys.readouterr().out


def test_dense_rank_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_VALUES", 100)
    df = spark.range(1_000).selectExpr(
        "id AS row_id", "id div 5 AS key", "id % 5 AS value"
    )
    ranked_df = with_dense_rank(df, ["key"], "value", "rank")
    assert (
        ranked_df.rdd.getNumPartitions() >= 30
        and ranked_df.filter("rank = value + 1").count() == 1_000
    )


def test_partitioned_write_does_not_buffer_rows(spark, workspace):
    new_session = spark.newSession()
    sc = spark.sparkContext
    new_session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = new_session.range(3_000, numPartitions=1).selectExpr(
        "id", "string(id % 3) AS subset"
    )
    stored_df = workspace.table("subsets").write(df, partition_by=["subset"])
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
    assert (
        metrics.outputRecords(),
        metrics.peakExecutionMemory(),
        stored_df.count(),
    ) == (3_000, 0, 3_000)


def test_deduplication_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_VALUES", 10)
    deduplicated_df = deduplicate_rows(
        make_log_df(spark, price_usd=[0.0, -0.0, None, None, 7.0, 8.0])
    )
    assert deduplicated_df.rdd.getNumPartitions() >= 33
    assert collect_sorted_rows(deduplicated_df, "row_id", "copies") == [
        (1, 2),
        (3, 2),
        (5, 1),
        (6, 1),
    ]
