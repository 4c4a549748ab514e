"""Test that a saved and reloaded classifier scores new texts exactly like the original. All text here is synthetic."""

import random

import pytest

from rankloom.llm.language_id import fit_language_model
from rankloom.llm.quality import document_statistics, fit_quality_model
from rankloom.llm.sampling import SampleLimit
from rankloom.llm.storage import load_classifier, store_classifier
from rankloom.llm.toxicity import PriorModel, ToxicitySettings, fit_toxicity_model
from rankloom.sources.store import MissingTableError
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

SYLLABLES = ("ta ne ri so lu ma", "zog krux vyth qwa")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, 30, SYLLABLES[doc_id % 2]), doc_id % 2)
        for doc_id in range(80)
    ]
    return make_documents_df(spark, rows, ", label int")


@pytest.fixture(scope="module")
def unseen(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, num_words, " ".join(SYLLABLES))
            for num_words in range(1, 40)
        ),
    ]
    return make_documents_df(spark, list(enumerate(texts)))


def round_trip_classifier(model, workspace):
    store_classifier(model, workspace.table("model"))
    return load_classifier(workspace.table("model"))


def assert_scores_match_and_vary(docs_df, fitted_score, stored_score) -> None:
    scores = docs_df.select(
        fitted_score.alias("fitted"), stored_score.alias("stored")
    ).collect()
    assert all(row.fitted == row.stored for row in scores) and len(set(scores)) > 2


def test_language_model_round_trip_preserves_languages_and_temperature(
    labelled, unseen, workspace
):
    model = fit_language_model(labelled, "label")
    assert_scores_match_and_vary(
        unseen, model.predict(), round_trip_classifier(model, workspace).predict()
    )


def test_empty_language_model_predicts_undetermined_after_round_trip(
    labelled, unseen, workspace
):
    model = round_trip_classifier(
        fit_language_model(labelled.filter("false"), "label"), workspace
    )
    assert collect_sorted_rows(
        unseen.select(model.predict().alias("verdict")).select("verdict.*").distinct()
    ) == [("und", 0.0)]


def test_quality_model_round_trip_preserves_both_classes(labelled, unseen, workspace):
    model = fit_quality_model(labelled.withColumn("statistics", document_statistics()))
    features_df = unseen.withColumn("statistics", document_statistics())
    assert_scores_match_and_vary(
        features_df, model.score(), round_trip_classifier(model, workspace).score()
    )


def test_toxicity_model_round_trip_preserves_window_settings(
    labelled, unseen, workspace
):
    settings = ToxicitySettings(
        SampleLimit(60, 1 << 20), window_words=5, stride_words=3, steps_per_search=10
    )
    model = fit_toxicity_model(labelled.drop("label"), labelled.drop("text"), settings)
    loaded_model = round_trip_classifier(model, workspace)
    assert loaded_model.settings == settings
    assert_scores_match_and_vary(unseen, model.score(), loaded_model.score())


def test_loads_latest_model(workspace):
    assert [
        round_trip_classifier(PriorModel(prior), workspace) for prior in (0.25, 0.1)
    ] == [PriorModel(0.25), PriorModel(0.1)]


def test_rejects_non_classifier_objects_and_tables(spark, workspace):
    table = workspace.table("model")
    with pytest.raises(TypeError, match="no classifier"):
        store_classifier(ToxicitySettings(), table)
    with pytest.raises(MissingTableError):
        load_classifier(table)
    table.write(spark.range(3))
    with pytest.raises(ValueError, match="holds no classifier"):
        load_classifier(table)
