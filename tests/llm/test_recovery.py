"""Test that corpus queries with a shuffle return the same rows after repeatedly losing all shuffle output."""

import pytest

import corpus_pipeline
from rankloom.llm import queries
from tests.compare import assert_same_rows
from tests.faults import run_with_shuffle_loss

QUERIES_WITH_SHUFFLE = (
    queries.deduplicated_lines,
    queries.nearest_embeddings,
    queries.language_model_scores,
    queries.secret_spans,
    queries.jaccard_components,
    corpus_pipeline.run,
)


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SHUFFLE, ids=lambda query: query.__name__
)
def test_results_are_unchanged_after_shuffle_loss(spark, tiny_dir, query):
    expected = query(spark, tiny_dir).toArrow()
    for actual in run_with_shuffle_loss(
        spark, lambda: query(spark, tiny_dir).toArrow()
    ):
        assert_same_rows(actual, expected)
