"""Test the Katz backoff model against a dictionary-based reference that normalizes by summing over the vocabulary."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest

from rankloom.llm.katz import (
    KatzModel,
    KatzSettings,
    fit_katz_model,
    good_turing_discounts,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    spaced_words,
    with_conflicting_columns,
)

START, END, UNKNOWN = " start", " end", " unknown"


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + spaced_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_katz_model(texts: list[str | None], order: int):
    """Return a function giving the conditional probability of an n-gram's last word, and the unigram counts."""
    counts_by_context = defaultdict(dict)
    discounts = []
    for length in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
        discounts.append(
            good_turing_discounts(np.bincount(list(counts.values()), minlength=7)[:7])
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
    word_counts = counts_by_context[()]
    count_of_counts = Counter(counts_by_context[()].values())
    num_unseen = max(
        1, count_of_counts[1] * (count_of_counts[1] - 1) // (2 * count_of_counts[2] + 2)
    )

    @cache
    def seen_probs(context: tuple) -> dict:
        counts = counts_by_context.get(context, {})
        discounted = {
            word: count * discounts[len(context)].take(count, mode="clip")
            for word, count in counts.items()
        }
        return {
            word: mass / (sum(counts.values()) + (discounted == counts))
            for word, mass in discounted.items()
        }

    @cache
    def backoff_weight(context: tuple) -> float:
        backoff_mass = sum(
            probability((*context[1:], word))
            for word in word_counts
            if word not in seen_probs(context)
        )
        return (1 - sum(seen_probs(context).values())) / (
            backoff_mass + num_unseen * probability((*context[1:], UNKNOWN))
        )

    def probability(ngram: tuple) -> float:
        if ngram[-1] in seen_probs(ngram[:-1]):
            return seen_probs(ngram[:-1])[ngram[-1]]
        return (
            backoff_weight(ngram[:-1]) * probability(ngram[1:])
            if ngram[:-1]
            else (1 - sum(seen_probs(()).values())) / num_unseen
        )

    return probability, word_counts


def zipf_texts(num_texts: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(400)]
    weights = [(rank + 1) ** -1.3 for rank in range(400)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40)))
        for _ in range(num_texts)
    ]


TRAINING_TEXTS = [*zipf_texts(90, 5), *EDGE_CASE_TEXTS, *["always The same"] * 30]


@pytest.mark.parametrize(
    "settings",
    [
        KatzSettings(order=1),
        KatzSettings(),
        KatzSettings(order=3, block_bytes=3_000, part_tokens=200, listed_words=50),
    ],
    ids=["unigrams", "bigrams", "trigrams in small parts"],
)
def test_scores_match_reference_model(spark, workspace, settings):
    texts = [
        *TRAINING_TEXTS,
        *zipf_texts(20, 6),
        "always new",
        " ".join(zipf_texts(200, 7)),
    ]
    fit_katz_model(
        with_conflicting_columns(
            make_documents_df(spark, list(enumerate(TRAINING_TEXTS)))
        ),
        settings,
    ).store(workspace)
    model = KatzModel.load(workspace)
    actual = collect_sorted_rows(
        model.score(
            with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
        )
    )

    probability, word_counts = reference_katz_model(TRAINING_TEXTS, settings.order)
    assert (model.smoothing.tokens, model.smoothing.types) == (
        sum(word_counts.values()),
        len(word_counts),
    )
    assert len(actual) == len(texts)
    for (_, *metrics), text in zip(actual, texts):
        counts = [word_counts.get(word, 0) for (word,) in ngrams(text, 1)]
        base_score = sum(
            log10((count + 1) / (model.smoothing.tokens + len(word_counts) + 1))
            for count in counts
        )
        score = sum(log10(probability(ngram)) for ngram in ngrams(text, settings.order))
        assert metrics == pytest.approx(
            [len(counts), np.count_nonzero(counts), base_score, score], rel=1e-9
        )


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 1_000, 300, 140, 80, 52, 37]
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        count * count_of_counts[count] * (1 - discounts[count]) for count in range(6)
    ) == pytest.approx(1_000)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.222) / (1 - 0.222)) and discounts[6] == 1
    )
    assert good_turing_discounts([0, 3, 0, 9, 0, 0, 1]).tolist() == [1, 0.5, 1]


def test_handles_empty_input_duplicate_rows_and_null_ids(spark):
    model = fit_katz_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    assert collect_sorted_rows(model.score(docs_df)) == [
        (None, 1, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []
