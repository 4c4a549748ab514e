"""Test the corpus pipeline on synthetic documents, each designed to exercise a specific stage."""

import random

import pytest

import corpus_pipeline
from rankloom.llm.pieces import PieceModel
from rankloom.llm.staging import staged
from rankloom.sources.tables import read_table, create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

LINES = [random_text(random.Random(seed), 60) for seed in range(30)]
PASSAGE, QUESTION = "\n".join(LINES[:3]), LINES[3]
CLEAN_DOCS = dict(enumerate(LINES[10:], start=10))
DIRTY_DOCS = {
    1: f"{PASSAGE}\n{LINES[4]}",
    2: f"{LINES[5]}\n{PASSAGE}",
    3: PASSAGE,
    4: f"{LINES[6]} | {QUESTION} | {LINES[7]}",
    5: "12345 ?!",
    6: None,
    7: "",
    50: CLEAN_DOCS[10],
    51: f"{CLEAN_DOCS[11]} lu",
}


def write_tables(spark, data_dir, documents: list[tuple]) -> str:
    rows = [
        (doc_id, text, None if doc_id == 12 else "aa", len(text or ""))
        for doc_id, text in documents
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, ", lang string, n_chars long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def stage_outputs(monkeypatch) -> dict:
    outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "staged",
        lambda df, name: outputs.setdefault(name, staged(df, name)),
    )
    return outputs


def test_each_stage_cleans_only_its_target_documents(spark, tmp_path, stage_outputs):
    data_dir = write_tables(
        spark,
        tmp_path,
        [*DIRTY_DOCS.items(), *CLEAN_DOCS.items(), (13, CLEAN_DOCS[13])],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)

    dirty_ids_by_stage = [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
            if doc_id in DIRTY_DOCS
        ]
        for stage_df in stage_outputs.values()
    ]
    assert dirty_ids_by_stage == [
        [1, 2, 3, 4, 50, 51],
        [1, 2, 4, 50, 51],
        [1, 2, 4],
        [1, 2, 4],
        [1, 2, 4],
    ]
    for stage_df in list(stage_outputs.values())[:-1]:
        assert_columns_unchanged(stage_df, read_table(spark, data_dir, "documents"))
        assert stage_df.filter("n_chars <> length(text)").isEmpty()
    decoded = dict(
        encoded_df.select("doc_id", PieceModel.load().decode("token_ids")).collect()
    )
    assert (
        decoded
        == {1: DIRTY_DOCS[1], 2: LINES[5], 4: f"{LINES[6]} |  | {LINES[7]}"}
        | CLEAN_DOCS
    )


def test_empty_corpus_returns_empty_output_with_expected_columns(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        encoded_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and encoded_df.isEmpty()
    )
