"""Word and character n-gram features for a text classifier: feature selection and embedding lookup."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from rankloom.llm.sampling import LABEL
from rankloom.llm.texts import ASCII_NON_ALPHANUMERIC, TEXT, Words, iter_text_batches

# Character n-gram lengths in UTF-8 bytes. N-grams are taken from the word wrapped in its boundary markers.
NGRAM_LENGTHS = (4, 5, 6, 7)

_CONFIDENCE_Z = 2.0

# A feature is credited for a text if its evidence exceeds this fraction of the strongest evidence in that text.
_CREDIT_THRESHOLD_RATIO = 0.6
_MIN_CREDITS = 3

_BATCH_BYTES = 1 << 19


def extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the (word index, key) of every feature of every vocabulary word.

    Whole-word keys are negative and n-gram keys are non-negative.
    """
    data, offsets = get_binary_buffers(
        pc.binary_join_element_wise(b"<", words.vocabulary, b">", b"")
    )
    byte_to_word = offsets_to_run_ids(offsets)
    ngrams = data.astype(np.int64)
    word_indices = [np.arange(len(offsets) - 1)]
    keys = [words.fingerprints() | np.iinfo(np.int64).min]
    for shift in range(1, max(NGRAM_LENGTHS)):
        ngrams = ngrams[:-1] << 8 | data[shift:]
        if shift + 1 in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                byte_to_word[shift:] == byte_to_word[: len(ngrams)]
            )
            word_indices.append(byte_to_word[valid_starts])
            keys.append(ngrams[valid_starts])
    return np.concatenate(word_indices), np.concatenate(keys)


def _iter_feature_occurrences(
    sample: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's feature keys and the (feature, text) indices of occurrences in each text's distinct words."""
    for batch in iter_text_batches(sample.to_batches(), _BATCH_BYTES):
        words = Words.split(batch[TEXT], ASCII_NON_ALPHANUMERIC)
        word_indices, keys = extract_word_features(words)
        feature_indices, keys = pd.factorize(
            keys[np.argsort(word_indices, kind="stable")]
        )
        feature_counts = np.bincount(word_indices)
        num_texts = batch.num_rows
        word_codes, text_indices = np.divmod(
            pd.unique(
                words.codes.astype(np.int64) * num_texts
                + offsets_to_run_ids(words.bounds)
            ),
            num_texts,
        )
        yield keys, feature_indices[
            concat_ranges(
                lengths_to_offsets(feature_counts)[word_codes],
                feature_counts[word_codes],
            )
        ], np.repeat(text_indices, feature_counts[word_codes])


def _count_features(sample: pa.Table) -> pd.Series:
    """Count feature occurrences by key. A word repeated within a text counts once."""
    batch_counts = [
        pd.Series(np.bincount(feature_indices), keys)
        for keys, feature_indices, _ in _iter_feature_occurrences(sample)
    ]
    return pd.concat(batch_counts).groupby(level=0, sort=False).sum()


def _count_credits(positives: pa.Table, evidence: pd.Series) -> np.ndarray:
    """Count each feature's occurrences in positive texts that contain no feature with much stronger evidence."""
    credits = np.zeros(len(evidence), np.int64)
    for keys, feature_indices, text_indices in _iter_feature_occurrences(positives):
        evidence_rows = evidence.index.get_indexer(keys)[feature_indices]
        scores = evidence.to_numpy()[evidence_rows]
        max_scores = np.zeros(len(positives))
        np.maximum.at(max_scores, text_indices, scores)
        credits += np.bincount(
            evidence_rows[scores > _CREDIT_THRESHOLD_RATIO * max_scores[text_indices]],
            minlength=len(credits),
        )
    return credits


@dataclass(frozen=True)
class WordInputs:
    """Maps words to embedding rows: word ``i`` uses ``rows[bounds[i]:bounds[i + 1]]``.

    ``channels`` indicates whether each embedding feeds the word input (0) or the character input (1).
    """

    rows: np.ndarray
    bounds: np.ndarray
    channels: np.ndarray

    def links(self, word_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows of the given words, and each row's input slot (``2 * position + channel``)."""
        counts = self.bounds[word_codes + 1] - self.bounds[word_codes]
        embedding_rows = self.rows[concat_ranges(self.bounds[word_codes], counts)]
        return (
            embedding_rows,
            2 * offsets_to_run_ids(lengths_to_offsets(counts))
            + self.channels[embedding_rows],
        )

    def vectors(self, word_codes: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings. Unknown features contribute 0."""
        embedding_rows, input_slots = self.links(word_codes)
        sums = [
            np.bincount(input_slots, column[embedding_rows], 2 * len(word_codes))
            for column in embeddings.T
        ]
        return np.stack(sums, axis=1, dtype=embeddings.dtype).reshape(
            len(word_codes), 2 * embeddings.shape[1]
        )


@dataclass(frozen=True)
class FeatureSet:
    """The ``keys`` of the features that have an embedding, and each feature's ``evidence`` for label 1.

    Evidence is how far the lower confidence bound on a feature's positive rate exceeds the base rate, scaled to [0, 1].
    """

    keys: pd.Index
    evidence: np.ndarray

    @classmethod
    def of(
        cls, sample: pa.Table, num_predictive: int, num_frequent: int
    ) -> "FeatureSet":
        """Select the most predictive features of a sample with both classes, plus the most frequent ones for context.

        With so many features, some correlate with the label by chance. They are excluded unless they occur in a few
        positive texts that no much stronger feature explains.
        """
        positives = sample.filter(pc.field(LABEL) == 1)
        total_counts = _count_features(sample)
        positive_counts = _count_features(positives)
        base_rate = len(positives) / len(sample)
        positive_rate = positive_counts / total_counts[positive_counts.index]
        z2_over_n = _CONFIDENCE_Z**2 / total_counts[positive_counts.index]
        # Lower bound of the Wilson score interval.
        lower_bound = (
            positive_rate
            + z2_over_n / 2
            - np.sqrt(z2_over_n * (positive_rate * (1 - positive_rate) + z2_over_n / 4))
        ) / (1 + z2_over_n)
        evidence = (lower_bound - base_rate).clip(lower=0) / (1 - base_rate)
        evidence = evidence[
            _count_credits(positives, evidence) >= _MIN_CREDITS
        ].nlargest(num_predictive)
        keys = evidence.index.union(total_counts.nlargest(num_frequent).index)
        return cls(keys, evidence.reindex(keys, fill_value=0.0).to_numpy())

    def inputs(self, words: Words) -> WordInputs:
        """Look up the embedding rows for the known features of every vocabulary word."""
        word_indices, keys = extract_word_features(words)
        embedding_rows = self.keys.get_indexer(keys)
        word_indices = word_indices[embedding_rows >= 0]
        embedding_rows = embedding_rows[embedding_rows >= 0]
        offsets = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(words.vocabulary))
        )
        return WordInputs(
            embedding_rows[np.argsort(word_indices, kind="stable")],
            offsets,
            self.keys.to_numpy() >= 0,
        )
