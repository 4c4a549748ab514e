"""Test the secret scan against reference regexes and statistics computed in Python. All credentials here are fake."""

import random
import re
from hashlib import sha256
from math import erfc, exp, log, sqrt

import numpy as np
import pytest

from rankloom.llm.queries import secret_spans
from rankloom.llm.randomness import ALPHABETS, with_randomness_tests, with_random_flag
from rankloom.llm.secret_scan import find_secrets
from rankloom.sources.tables import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)

STRUCTURED_NON_SECRETS = [
    "donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/python3/site-packages",
    "MAXIMUM_NUMBER_OF_OPEN_FILES_2024",
    "2024-01-15-release-notes-for-v2",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij",
    "AAAAAAAAB3AAAAAAAAAAAAcAAAAAAAAA",
    "x" * 50_000 + "1y",
    "ab/" * 20_000 + "1y",
]


def find_secret_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    return [
        [
            (secret.kind, secret.start, secret.end, secret.value_start)
            for secret in row.secrets
        ]
        for row in rows
    ]


def test_detects_known_patterns_at_correct_code_point_offsets(spark):
    rng = random.Random(11)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    fragments += ["AKIA", "Q7" * 6, "ab12" * 4, "x"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        "secret=" + "0f" * 16,
        "😀 passwd='made.up-1' " * 3_000,
    ]
    expected = []
    for text in texts:
        spans = [
            (kind, *match.span(), match.start(group))
            for kind, pattern, group, min_length in SECRET_PATTERNS
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected.append(sorted(spans, key=lambda span: span[1]))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in find_secret_spans(spark, texts)
    ] == expected


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    rng = random.Random(12)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS.values()
        for size in [24, 31, 64] * 8
    ]
    actual = find_secret_spans(
        spark, [f"é {token}." for token in keys + STRUCTURED_NON_SECRETS]
    )
    is_full_match = [
        [span[1:3] for span in spans] == [(2, 2 + len(key))]
        for key, spans in zip(keys, actual)
    ]
    assert np.mean(is_full_match) > 0.97
    assert actual[len(keys) :] == [[]] * len(STRUCTURED_NON_SECRETS)


def test_randomness_statistics_match_reference_formulas(spark):
    token = "9f3Kq0ZzB7xW2mmN5aLp8RtY"
    alphabet = ALPHABETS["base62"]
    (actual,) = with_randomness_tests(
        create_small_df(spark, [(token,)], "token string")
    ).collect()
    length = len(token)
    codes = np.array([alphabet.index(char) for char in token])
    chi_squared = sum(
        (token.count(char) - length / 62) ** 2 / (length / 62) for char in alphabet
    )
    standardized = (codes - np.mean(range(62))) / np.std(range(62))
    z_scores = [
        ((chi_squared / 61) ** (1 / 3) - 1 + 2 / 549) / sqrt(2 / 549),
        (np.diff(codes > 30).sum() - (length - 1) / 2) / sqrt((length - 1) / 4),
        standardized[1:] @ standardized[:-1] / sqrt(length - 1),
    ]
    half_fisher_stat = -sum(log(erfc(abs(z_score) / sqrt(2))) for z_score in z_scores)
    assert actual.encoding == "base62"
    assert actual[2:] == pytest.approx(
        [
            *z_scores,
            exp(-half_fisher_stat) * (1 + half_fisher_stat + half_fisher_stat**2 / 2),
        ],
        abs=1e-5,
    )


def test_false_discovery_cutoff_is_computed_per_length_bucket(spark):
    p_values = {20: [0.02, *[0.5] * 9], 70: [0.02, *[1e-9] * 8, 0.5]}
    rows = [
        ("hex", length, p) for length, values in p_values.items() for p in values
    ] + [(None, 20, None)]
    flagged_df = with_random_flag(
        create_small_df(spark, rows, "encoding string, length int, p_random double"),
        0.05,
    )
    assert set(
        collect_sorted_rows(flagged_df.filter("is_random"), "length", "p_random")
    ) == {(20, 0.02), (20, 0.5), (70, 0.5)}


def test_returns_one_result_per_input_row(spark):
    rows = [
        (1, "token=made-up-1"),
        (1, "token=made-up-1"),
        (None, "token=made-up-1"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        find_secrets(docs_df).selectExpr("doc_id", "size(secrets)")
    ) == [(None, 0), (None, 1), (1, 1), (1, 1)]
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_report_hashes_known_pattern_spans_and_lists_all_spans(spark, tmp_path):
    key = "".join(random.Random(1).choices(ALPHABETS["base62"], k=24))
    text = f"é {key} token = '{'0f' * 16}'"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:27:68,hex:36:68"
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"random:2:26,{pattern_spans}",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
