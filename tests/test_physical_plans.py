"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from rankloom.queries import features, lists, profiling
from rankloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(profiling.filter_impressions)
    assert (
        "EqualTo(booking_bool,0)" in plan
        and "comp1_rate" not in plan
        and count_shuffles(plan) == 0
    )


def test_feature_table_shuffles_wide_rows_once(plan_of):
    plan = plan_of(features.build_feature_table)
    assert count_shuffles(plan) == 1 and "Python" not in plan


def test_hotel_features_use_a_single_join(plan_of, as_if_large):
    with as_if_large(1_000):
        assert plan_of(features.build_feature_table).count("Join type:") == 1


def test_pair_generation_uses_a_pure_equi_join(plan_of):
    plan = plan_of(lists.pair_training_set)
    assert re.findall(
        r"Right keys .*worse_tile.*\nJoin type: Inner\nJoin condition: (.*)", plan
    ) == ["None"]
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lambdarank_pairs_scans_the_log_twice(spark, tiny_dir, monkeypatch):
    log_df = read_table(spark, tiny_dir, "train_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        lists, "read_table", lambda *_: log_df.mapInArrow(count_rows, log_df.schema)
    )
    assert (
        lists.lambdarank_pairs(spark, tiny_dir).toArrow().num_rows
        and rows_read.value == 2 * log_df.count()
    )


def test_hot_key_chunks_are_distributed_across_partitions(
    spark, skewed_dir, as_if_large
):
    with as_if_large(100):
        chunks_df = lists.relevance_list_chunks(spark, skewed_dir, chunk_rows=20)
        hot_key_chunks = [
            row
            for row in chunks_df.withColumn("task", F.spark_partition_id()).collect()
            if row.srch_id == 77
        ]
    assert (
        max(len(row.labels) for row in hot_key_chunks) == 20
        and len({row.task for row in hot_key_chunks}) > 4
    )
