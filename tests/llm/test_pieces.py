"""Test subword encoding against a reference Viterbi search and SentencePiece, and check that round trips are lossless."""

import os
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rankloom.llm.double_array import DoubleArrayTrie
from rankloom.llm.pieces import DEFAULT_MODEL_FILE, PieceModel, to_log_probs
from rankloom.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]

# Appending this protobuf field to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


def encode_and_check_round_trip(
    spark, model: PieceModel, texts: list[str | None]
) -> list[list[int] | None]:
    """Return the token IDs of each text, asserting that they decode back to the original."""
    docs_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts)))
    ).withColumn("ids", model.encode())
    rows = sorted(
        docs_df.select(
            "doc_id", "ids", model.decode("ids"), model.encode_checked()
        ).collect()
    )
    assert [row[2] for row in rows] == texts
    assert [tuple(row[3]) for row in rows] == [(row.ids, True) for row in rows]
    return [row.ids for row in rows]


@given(st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)), st.text("ab\x00ÿ"))
@settings(deadline=None)
def test_trie_matches_all_keys_at_all_offsets(keys, text):
    entries = {key.encode(): value for value, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data))
    actual = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, len(data))
    )
    expected = [
        (start, start + len(key), entries[key])
        for start in starts
        for key in entries
        if data.startswith(key, start)
    ]
    assert sorted(match for matches in actual for match in zip(*matches)) == sorted(
        expected
    )


def reference_viterbi(
    text: str, processor: SentencePieceProcessor, scores: np.ndarray
) -> list[int]:
    escaped = f" {text}".replace(" ", "▁")
    best_paths = {0: (0.0, [])}
    for start in range(len(escaped)):
        for end in range(start + 1, min(start + 16, len(escaped)) + 1):
            piece_id = processor.piece_to_id(escaped[start:end])
            if not (
                processor.is_unknown(piece_id)
                or processor.is_control(piece_id)
                or processor.is_byte(piece_id)
            ):
                score, ids = scores[piece_id], [piece_id]
            elif end == start + 1:
                score = -2e9
                ids = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in escaped[start].encode()
                ]
            else:
                continue
            if (
                end not in best_paths
                or best_paths[start][0] + score > best_paths[end][0]
            ):
                best_paths[end] = (
                    best_paths[start][0] + score,
                    best_paths[start][1] + ids,
                )
    return best_paths[len(escaped)][1]


def test_token_ids_match_reference_viterbi_over_full_text(
    spark, model, model_file, tiny_dir
):
    processor = SentencePieceProcessor(
        model_proto=model_file + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [
        row.text
        for row in read_table(spark, tiny_dir, "documents")
        .filter("n_chars < 900")
        .collect()
    ]
    texts += ["Hello,   wörld!\n\n 語彙", "<s> and <0x41> are plain text", "😀 ꙮ"]
    assert encode_and_check_round_trip(spark, model, texts) == [
        reference_viterbi(text, processor, model.scores) for text in texts
    ]

    raw_scores = np.array(
        [*map(processor.get_score, range(processor.vocab_size())), -2e9]
    )
    actual = encode_and_check_round_trip(
        spark, replace(model, scores=raw_scores), texts
    )
    assert actual == [reference_viterbi(text, processor, raw_scores) for text in texts]
    # SentencePiece sums scores in single precision, so it may miss the optimal total score but can never exceed it.
    assert all(
        raw_scores[ids].sum() >= raw_scores[processor.encode(text)].sum()
        for ids, text in zip(actual, texts)
    )


def test_to_log_probs_converts_merge_ranks_and_preserves_log_probs():
    assert np.exp(to_log_probs(np.array([-7.0, 0.0, -1e9, -7.0]))) == pytest.approx(
        [0.24, 0.48, 0.12, 0.16]
    )
    assert to_log_probs(np.array([-2.5, -1.0])).tolist() == [-2.5, -1.0]


def test_token_count_is_close_to_bpe_encoding(spark, model, model_file, tiny_dir):
    bpe_processor = SentencePieceProcessor(model_proto=model_file)
    sentence = (
        "The government published important information about the university yesterday."
    )
    texts = [
        row.text
        for row in read_table(spark, tiny_dir, "documents")
        .dropna(subset="text")
        .collect()
    ]
    sentence_ids, *corpus_ids = encode_and_check_round_trip(
        spark, model, [sentence, *texts]
    )
    assert sentence_ids == bpe_processor.encode(sentence)
    assert sum(map(len, corpus_ids)) < 1.03 * sum(map(len, bpe_processor.encode(texts)))


def test_round_trip_is_lossless(spark, model):
    rng = random.Random(13)
    texts = ["".join(rng.choices(" \n\t▁aeth語ꙮ😀\x00", k=size)) for size in range(200)]
    texts += [" lead", "trail  ", " " * 100, "word " * 200_000, "語彙7x" * 100_000]
    assert encode_and_check_round_trip(spark, model, [*EDGE_CASE_TEXTS, *texts])[
        :2
    ] == [None, []]


def test_prefers_best_score_over_longest_match_and_falls_back_to_bytes(spark):
    pieces = [
        ("▁", -1.0),
        ("▁ab", -2.0),
        ("c", -9.0),
        ("▁a", -3.0),
        ("bc", -3.0),
        ("c▁c", -1.0),
        ("", 0.0),
    ]
    small_model = PieceModel.of(BYTE_PIECES + pieces)
    assert encode_and_check_round_trip(spark, small_model, ["abc", "abé", "c c"]) == [
        [259, 260],
        [257, 0xC3, 0xA9],
        [256, 261],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        PieceModel.of(pieces)


def test_handles_invalid_token_ids_and_empty_input(spark, model):
    invalid_df = create_small_df(
        spark, [([1, None, -5, 10**6, int(model.byte_ids[0xC3])],)], "ids array<int>"
    )
    assert invalid_df.select(model.decode("ids")).first()[0] == "�"
    assert encode_and_check_round_trip(
        spark, model, []
    ) == [] and encode_and_check_round_trip(spark, model, [None, ""]) == [None, []]
