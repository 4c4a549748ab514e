"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from rankloom.llm.components import connected_components
from rankloom.llm.jaccard import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    find_similarity_components,
)
from rankloom.llm.prefix_filters import OverlapIndex
from rankloom.sources.tables import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents_df,
    random_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(spaced_words, texts)
    ]
    neighbors = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for left in shingle_sets
    ]
    components = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (i, len(shingles), components[i], max(len(neighbors[i]) - 1, 0))
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates, near-duplicates around the threshold, a chain of overlapping texts and a shared passage."""
    rng = random.Random(8)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["", "new", "other one"])
        return " ".join(words)

    base_text = random_text(rng, 90)
    passage = random_text(rng, 40)
    chain_words = random_text(rng, 150).split()
    texts = [apply_random_edits(base_text, rng.randrange(6)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 90, 2)]
    texts += [f"{passage} {random_text(rng, extra_words)}" for extra_words in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "X",
        *[random_text(rng, 30)] * 100,
        *(random_text(rng, 50) for _ in range(30)),
    ]
    texts += ["1 2 3 4 5 6 7 8 9 10 11", "1 2 3 4 5 6 7 8 9 10 11 12"]
    texts += [long_text := random_text(rng, 20_000), apply_random_edits(long_text, 50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityJoinSettings(),
        SimilarityJoinSettings(3, 90, chunk_shingles=2_500),
        SimilarityJoinSettings(2, 60, orders=2, chunk_shingles=6_000),
    ],
    ids=["whole groups", "small tiles", "low threshold"],
)
def test_components_and_link_counts_match_brute_force(spark, as_if_large, settings):
    texts = make_near_duplicate_texts()
    with as_if_large(20):
        actual = collect_sorted_rows(
            find_similarity_components(
                make_documents_df(spark, list(enumerate(texts))),
                settings,
                count_links=True,
            )
        )
    assert actual == brute_force_jaccard_clusters(
        texts, settings.shingle_words, settings.percent
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text, other_text = (random_text(random.Random(seed), 100) for seed in (1, 2))
    rows = [
        (-4, text),
        (-4, text),
        (2, f"{text} more"),
        (3, "short"),
        (3, other_text),
        (9, other_text),
        (5, ""),
        (6, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, (None, text)]))
    result_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, text),
        (-4, text),
        (3, other_text),
        (5, ""),
        (6, None),
    ]
    assert_columns_unchanged(result_df, docs_df)


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(make_documents_df(spark, [])).collect() == []


def test_overlap_counts_are_independent_of_token_frequency():
    membership = np.random.default_rng(9).random((30, 40)) < np.linspace(0, 1, 40)
    overlap_index = OverlapIndex(*np.nonzero(membership), 30)
    actual = [overlap_index.between(probe, np.arange(30)) for probe in range(30)]
    assert np.array_equal(actual, membership @ membership.T.astype(int))


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(10).sample(range(64), 64)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7_000, 7_000),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 64)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]
