"""Test the toxicity model's GRU gradients and held-out accuracy. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pytest

from rankloom.llm.recurrent import AttentiveGru
from rankloom.llm.sampling import SampleLimit, draw_balanced_sample
from rankloom.llm.toxicity import ToxicitySettings, fit_toxicity_model
from rankloom.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["zog", *(f"grumx{suffix}" for suffix in ("ly", "ed", "ing", "ful", "ish"))]


def make_labelled_texts(num_texts: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(num_texts):
        words = random_text(rng, rng.randrange(10, 150)).split()
        is_toxic = doc_id % 5 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def fitted(spark, rows: list[tuple], settings: ToxicitySettings = ToxicitySettings()):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    return fit_toxicity_model(
        docs_df,
        create_small_df(spark, [row[::2] for row in rows], "doc_id long, label int"),
        settings,
    )


def score_texts(spark, model, texts: list[str | None]) -> np.ndarray:
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(600, 14)
    return fitted(
        spark,
        [
            *rows,
            *rows[:5],
            (None, "zog", 0),
            (700, None, 1),
            (701, "zog", None),
            (702, "?!", 1),
        ],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    network = AttentiveGru.initial(3, 2, rng, float)
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    logit_grads = rng.normal(size=4)
    logits, backward = network.run(inputs, mask)
    param_grads, input_grads = backward(logit_grads)
    for values, gradient in zip([*network, inputs], [*param_grads, input_grads]):
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = network.run(inputs, mask)[0] - logits
            assert logit_grads @ delta / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7
    assert network.run(inputs[:3, 2:3], mask[:3, 2:3])[0] == pytest.approx(logits[2])


def test_classifies_held_out_texts(spark, model):
    _, texts, labels = zip(*make_labelled_texts(300, 16))
    assert np.mean((score_texts(spark, model, texts) >= 0.5) == labels) > 0.98


def test_detects_single_insult_anywhere_in_long_text_and_unseen_variant(spark, model):
    words = random_text(random.Random(17), 30_000).split()
    texts = [
        " ".join([*words[:position], "GRUMXED", *words[position:]])
        for position in (0, 15, 16, 24, 17_777, 30_000)
    ]
    *toxic_scores, clean_score = score_texts(
        spark, model, [*texts, "ta grumxology neri", " ".join(words)]
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_edge_case_texts_are_not_toxic(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[:4].tolist() == [0, 0, 0, 0] and scores.max() < 0.5
    assert score_texts(spark, model, []).size == 0


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "a", 0), (2, "b", 0)], 0.25)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    assert score_texts(spark, fitted(spark, rows), ["a", None]).tolist() == [
        score,
        score,
    ]


@pytest.mark.parametrize("texts", [("a", "b"), ("?", "b"), ("?", "!")])
def test_fits_with_only_two_labelled_texts(spark, texts):
    model = fitted(
        spark,
        [(1, texts[0], 1), (2, texts[1], 0)],
        ToxicitySettings(steps_per_search=2),
    )
    assert 0 < score_texts(spark, model, ["a b"])[0] < 1


def test_sample_respects_limits_and_balances_labels(spark):
    docs_df = make_documents_df(spark, make_labelled_texts(400, 18) * 2, ", label int")
    sample, label_counts = draw_balanced_sample(
        docs_df, SampleLimit(texts=100, bytes=10**6)
    )
    assert (
        label_counts == {0: 320, 1: 80}
        and len(set(sample["text"])) == 100
        and 35 < sum(sample["label"].to_pylist()) < 65
    )
    assert (
        sample
        == draw_balanced_sample(
            docs_df.repartition(5), SampleLimit(texts=100, bytes=10**6)
        )[0]
    )
    assert (
        0
        < sum(
            map(
                len,
                draw_balanced_sample(docs_df, SampleLimit(texts=100, bytes=9_000))[0][
                    "text"
                ].to_pylist(),
            )
        )
        <= 9_000
    )
