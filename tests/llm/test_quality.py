"""Test the quadratic discriminant quality classifier against its formula and on synthetic clean and corrupted text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rankloom.llm.quality import (
    SIZE_STATISTICS,
    STATISTICS,
    Shrinkage,
    document_statistics,
    fit_quality_model,
    compute_text_statistics,
)
from rankloom.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

NUM_STATISTICS = len(STATISTICS)
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: f"{text[:30]}\n" * 20,
)


def make_documents_with_statistics(spark, num_docs: int, seed: int):
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        text = random_text(rng, rng.randrange(20, 300))
        is_clean = doc_id % 4 > 0
        rows.append(
            (
                doc_id,
                text if is_clean else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_clean),
            )
        )
    return make_documents_df(spark, rows, ", label int").withColumn(
        "statistics", document_statistics()
    )


def test_text_statistics_match_expected_values():
    _, stats, null_stats = compute_text_statistics(
        pa.array(["other text", "Go on, 42$\n\nlonger\nGo on, 42$", None])
    )
    raw_stats = np.append(
        np.expm1(stats[: len(SIZE_STATISTICS)]),
        np.sin(stats[len(SIZE_STATISTICS) :]) ** 2,
    )
    sizes = {"words": 7, "word_length": 22 / 7, "line_words": 7 / 3}
    char_ratios = {
        "capitals": 2 / 22,
        "digits": 4 / 22,
        "prose_marks": 2 / 22,
        "symbols": 2 / 22,
    }
    repetition_ratios = {
        "repeated_words": 3 / 7,
        "top_word": 2 / 7,
        "repeated_word_pairs": 2 / 7,
        "repeated_lines": 1 / 3,
    }
    assert dict(zip(STATISTICS, raw_stats)) == pytest.approx(
        sizes | char_ratios | repetition_ratios | {"short_words": 6 / 7}
    )
    assert not null_stats.any()


def test_scores_match_gaussian_posterior_without_shrinkage(spark):
    rng = np.random.default_rng(24)
    class_samples = [
        rng.normal(0.1 * label, 1 + 0.3 * label, (size, NUM_STATISTICS))
        for label, size in enumerate((150, 350))
    ]
    rows = [
        (row.tolist(), label)
        for label, samples in enumerate(class_samples)
        for row in samples
    ]
    train_df = create_small_df(
        spark,
        [*rows, ([9.0] * NUM_STATISTICS, None)],
        "statistics array<double>, label int",
    )
    model = fit_quality_model(train_df, Shrinkage(0, 0))
    points = rng.normal(size=(20, NUM_STATISTICS))

    def weighted_density(samples: np.ndarray) -> np.ndarray:
        covariance = np.cov(samples.T, bias=True)
        offsets = points - samples.mean(axis=0)
        distances = np.sum(offsets * np.linalg.solve(covariance, offsets.T).T, axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(weighted_density, class_samples)
    np.testing.assert_allclose(
        model.probabilities(points),
        positive_density / (negative_density + positive_density),
        atol=1e-4,
    )


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    model = fit_quality_model(make_documents_with_statistics(spark, 300, 25))
    scored_rows = (
        make_documents_with_statistics(spark, 200, 26)
        .select("label", model.score())
        .collect()
    )
    assert np.mean([label == (score >= 0.5) for label, score in scored_rows]) > 0.98
    texts = [*EDGE_CASE_TEXTS * 2, "long text\n" * 300_000]
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    scores = [
        score
        for (score,) in edge_case_df.select(
            model.score(document_statistics())
        ).collect()
    ]
    assert len(scores) == len(texts) and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)]
)
def test_falls_back_to_prior_for_missing_or_identical_classes(spark, labels, score):
    train_df = create_small_df(
        spark,
        [([1.0] * NUM_STATISTICS, label) for label in labels],
        "statistics array<double>, label int",
    )
    assert fit_quality_model(train_df).probabilities(
        np.zeros((1, NUM_STATISTICS))
    ) == pytest.approx(score)
