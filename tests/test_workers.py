"""Tests that Python workers consume all input before emitting output and Spark does not queue feature vectors for them."""

import numpy as np
import pytest

from rankloom.models import blocks, records
from rankloom.models.ranking_set import RankingSet
from rankloom.models.trees import NUMBER, Node, Tree, TreeEnsemble, with_scores
from rankloom.plans.training import score_rows
from tests.builders import (
    Example,
    make_examples_df,
    random_examples,
    collect_sorted_rows,
)

NODES = {
    0: Node(NUMBER, "f1", 0.5, left_no=1, right_no=2),
    1: Node(leaf_value=-1.0),
    2: Node(leaf_value=1.0),
}
STUMP = TreeEnsemble(["f0", "f1", "f2"], [Tree(1, 0.5, NODES)])


@pytest.mark.parametrize("held_bytes", [1, 1_000_000])
def test_output_is_buffered_in_memory_or_on_disk_until_input_is_exhausted(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(records, "_HELD_BYTES", held_bytes)
    inputs = iter(range(4))
    results = records.with_buffered_output(lambda partition: map(str, partition))(
        inputs
    )
    assert (next(results), list(inputs), list(results)) == ("0", [], ["1", "2", "3"])


def test_encoding_consumes_all_input_before_yielding(spark, monkeypatch):
    df = make_examples_df(spark, random_examples([5, 5]))
    batches = iter(df.toArrow().to_batches(2))
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func(batches))
    assert len(next(blocks._encode_features(df, 3, np.asarray))) == 2 and not list(
        batches
    )


def test_scoring_avoids_scalar_python_udfs_and_preserves_all_rows(spark, capsys):
    df = make_examples_df(
        spark, [*random_examples([5, 5]), *[Example(None, None, None, [None] * 3)] * 2]
    )
    scored_df = score_rows(RankingSet.from_vectors(df), STUMP)
    scored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        df.withColumn("score", STUMP.score("features")).drop("features")
    )


def test_with_scores_rejects_ensembles_with_different_features(spark):
    with pytest.raises(ValueError, match="same features"):
        with_scores(
            make_examples_df(spark, []),
            "features",
            {"one": STUMP, "other": TreeEnsemble(["f1"], [])},
        )
