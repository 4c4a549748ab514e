"""Test the corpus queries on the sample tables, against reference SQL where possible and by held-out accuracy otherwise."""

from zlib import crc32

import pandas as pd
import pytest

from rankloom.llm import queries, queries_sql, secret_scan
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["contamination", "lines", "embeddings", "components"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir).toArrow(), run_sql(sql, small_dir))


def held_out(
    query, spark, data_dir: str, num_folds: int, held_out_fold: int
) -> pd.DataFrame:
    """Return the query's held-out rows joined to their documents and labels."""
    result = query(spark, data_dir).toArrow()
    sql = "SELECT * FROM documents FULL JOIN result USING (doc_id) LEFT JOIN labels USING (doc_id)"
    joined_pdf = run_sql(sql, data_dir, result=result).to_pandas()
    assert len(joined_pdf) == result.num_rows == joined_pdf.doc_id.nunique()
    assert joined_pdf.held_out.tolist() == [
        crc32(b"%d" % doc_id) % num_folds == held_out_fold
        for doc_id in joined_pdf.doc_id
    ]
    return joined_pdf[joined_pdf.held_out]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.95),
        (queries.quality_scores, "quality", 3, 1, 0.98),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, small_dir, query, label, folds, fold, accuracy
):
    pdf = held_out(query, spark, small_dir, folds, fold).dropna(subset=label)
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.5)).all()
    assert (
        (pdf.predicted == pdf[label]).mean()
        > accuracy
        > pdf[label].value_counts(normalize=True).max()
    )


def test_language_id_predicts_held_out_labels(spark, small_dir):
    pdf = held_out(queries.language_predictions, spark, small_dir, 4, 2)
    assert (pdf.lang_pred == pdf.lang).mean() > 0.99


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    pdf = held_out(queries.language_model_scores, spark, small_dir, 7, 2)
    assert (
        pdf.base_score.sum() < pdf.score.sum() < 0
        and (pdf.n_known < pdf.n_tokens).any()
    )


def test_piece_encodings_round_trip_for_all_documents(spark, small_dir):
    pdf = queries.piece_encodings(spark, small_dir).toPandas()
    assert (
        len(pdf) == 1_000
        and pdf.round_trip.all()
        and pdf.n_tokens.tolist() == list(map(len, pdf.token_ids))
    )


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.secret_spans])
def test_line_dedup_and_secret_scan_use_no_python_udfs(
    spark, tiny_dir, capsys, monkeypatch, query
):
    monkeypatch.setattr(secret_scan, "staged", lambda df, purpose: df)
    query(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "documents.parquet" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.piece_encodings]
)
def test_decontamination_and_encoding_run_in_single_pass_without_shuffle(
    spark, tiny_dir, capsys, query
):
    query(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "struct<doc_id:bigint,text:string>" in plan
    )
