"""Tests that per-task memory and data collected to the driver stay bounded as ranking sets grow."""

import numpy as np
from pyspark import RDD

from rankloom.models import blocks, linear, records
from rankloom.models.ranking_set import RankingSet
from tests.builders import make_examples_df, random_examples


def make_ranking_set_with_sizes(
    spark, list_sizes: list[int], width: int = 3
) -> RankingSet:
    return RankingSet.from_vectors(
        make_examples_df(spark, random_examples(list_sizes, width=width))
    )


def test_partitions_are_sized_by_feature_bytes(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_TASK_CELLS", 16_000)
    blocks_rdd = (
        blocks.pack_lists(
            make_ranking_set_with_sizes(spark, [4] * 250, width=10), 5, 1_000
        )
        .placed()
        .values()
    )
    partition_bytes = blocks_rdd.mapPartitions(
        lambda partition: [sum(block.features.nbytes for block in partition)]
    ).collect()
    assert np.sum(partition_bytes) == 80_000 and np.max(partition_bytes) < 24_000


def test_tree_sum_collects_a_single_partition(spark, monkeypatch):
    original_collect = RDD.collect
    partition_counts = []
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda self: partition_counts.append(self.getNumPartitions())
        or original_collect(self),
    )
    partial_sums = spark.sparkContext.range(18, numSlices=20).map(lambda x: (x, 1))
    assert records.tree_sum(partial_sums) == (153, 18) and partition_counts == [1]


def test_larger_set_increases_parallelism_instead_of_sequential_steps(spark):
    packed = blocks.pack_lists(
        make_ranking_set_with_sizes(spark, [2] * 1_000), 5, 16, parallelism=1
    )
    assert packed.turns <= 32
    assert packed.total(
        lambda partition: ((len(block.labels),) for block in partition)
    ) == (2_000,)


def test_linear_ranker_does_not_materialize_all_pairs_of_a_long_list(
    spark, monkeypatch
):
    original_objective = linear._objective
    max_list_sizes = []

    def objective_spy(packed, *args):
        max_list_sizes.append(
            packed.placed().values().map(lambda block: block.sizes.max()).max()
        )
        return original_objective(packed, *args)

    monkeypatch.setattr(linear, "_objective", objective_spy)
    linear.fit_linear_ranknet(make_ranking_set_with_sizes(spark, [1_000]))
    assert max(max_list_sizes) == 256
