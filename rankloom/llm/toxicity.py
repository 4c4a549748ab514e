"""A toxicity classifier that scores overlapping windows of a text with a recurrent network and takes the maximum.

Labels apply to whole texts, so training alternates between selecting each text's highest-scoring window and fitting
on those windows. Training uses a bounded sample; scoring runs on whole texts inside tasks and needs no shuffle.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sigmoid,
)
from rankloom.llm.recurrent import AttentiveGru
from rankloom.llm.sampling import (
    LABEL,
    SampleLimit,
    draw_balanced_sample,
    resolve_binary_labels,
)
from rankloom.llm.texts import ASCII_NON_ALPHANUMERIC, TEXT, Words, map_text_batches
from rankloom.llm.word_features import FeatureSet
from rankloom.models.solvers import SOLVERS

_WINDOW_BATCH_SIZE = 512

# Embedding initialization: the noise standard deviation, and the multiple of the feature's evidence in dimension 0.
_INITIAL_NOISE, _INITIAL_EVIDENCE = 0.01, 4.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the training ``sample`` limit, windowing, network size and training schedule.

    ``unexplained_share`` models label noise: the fraction of texts labeled toxic with no evidence in any window.
    Allowing for it keeps the network from fitting spurious patterns to those texts.
    """

    sample: SampleLimit = SampleLimit(texts=4_000, bytes=8 << 20)
    window_words: int = 24
    stride_words: int = 16
    telling_features: int = 8_192
    frequent_features: int = 1_024
    embedding_width: int = 8
    units: int = 8
    searches: int = 3
    steps_per_search: int = 120
    batch_windows: int = 96
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    unexplained_share: float = 0.05
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("windows must advance, and must not skip words")


class _Windows:
    """The sliding windows of a batch of texts. Text ``i`` has windows ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, features: FeatureSet, settings: ToxicitySettings
    ):
        words = Words.split(texts, ASCII_NON_ALPHANUMERIC)
        self.inputs = features.inputs(words)
        self.vocabulary_size = len(words.vocabulary)
        self._codes = words.codes
        self._width = settings.window_words
        word_counts = np.diff(words.bounds)
        window_counts = np.where(
            word_counts > 0,
            1 - np.minimum(self._width - word_counts, 0) // settings.stride_words,
            0,
        )
        self.bounds = lengths_to_offsets(window_counts)
        self.text = offsets_to_run_ids(self.bounds)
        self._starts = (
            words.bounds[self.text]
            + concat_ranges(0, window_counts) * settings.stride_words
        )
        self._ends = words.bounds[self.text + 1]

    def words(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes of the given windows, shaped (steps, windows), and a mask that is false for padding."""
        positions = self._starts[window_indices] + np.arange(self._width)[:, None]
        ends = self._ends[window_indices]
        return self._codes[np.minimum(positions, ends - 1)], positions < ends

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has at least one word."""
        return np.lexsort((scores, self.text))[
            self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, with the ``embeddings`` of its ``features``."""

    settings: ToxicitySettings
    features: FeatureSet
    embeddings: np.ndarray
    network: AttentiveGru

    def score(self, text: Column | str = TEXT) -> Column:
        """Return the maximum toxicity probability over the text's windows, or 0 if it is null or has no words."""
        return map_text_batches(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, self.features, self.settings)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores, windows.text, sigmoid(_compute_logits(self, windows).astype(float))
        )
        return pa.array(scores)


@dataclass(frozen=True)
class PriorModel:
    """A fallback model that predicts a constant ``probability``, used when the labels do not cover both classes."""

    probability: float

    def score(self, text: Column | str = TEXT) -> Column:
        """Return the prior probability, regardless of the text."""
        return F.lit(self.probability)


def _compute_logits(model: ToxicityModel, windows: _Windows) -> np.ndarray:
    vectors = windows.inputs.vectors(
        np.arange(windows.vocabulary_size), model.embeddings
    )
    logits = np.empty(len(windows.text), np.float32)
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        word_codes, mask = windows.words(batch)
        logits[batch], _ = model.network.run(vectors.take(word_codes, axis=0), mask)
    return logits


class _Trainer:
    """Updates a model in place, using Adam for the network and plain SGD for the embeddings used in each batch."""

    def __init__(self, model: ToxicityModel, windows: _Windows, labels: np.ndarray):
        self._model = model
        self._windows = windows
        self._labels = labels.astype(np.float32)
        self._memory = [
            np.zeros((2, *weights.shape), np.float32) for weights in model.network
        ]
        self._steps = 0

    def step(self, batch: np.ndarray) -> None:
        """Take one gradient step on the mean log loss of a batch of windows, each with the label of its text."""
        model, inputs = self._model, self._windows.inputs
        word_codes, mask = self._windows.words(batch)
        inverse_indices, distinct_codes = pd.factorize(word_codes.ravel())
        vectors = inputs.vectors(distinct_codes, model.embeddings)
        logits, backward = model.network.run(
            vectors[inverse_indices.reshape(word_codes.shape)], mask
        )
        probs = sigmoid(logits)
        noise_rate = model.settings.unexplained_share
        targets = (
            self._labels[self._windows.text[batch]]
            * probs
            / (probs + noise_rate * (1 - probs))
        )
        weight_grads, vector_grads = backward((probs - targets) / len(batch))

        self._steps += 1
        for weights, grad, moments in zip(
            model.network, weight_grads, self._memory, strict=True
        ):
            weights -= model.settings.learning_rate * SOLVERS["adam"].direction(
                grad, moments, self._steps
            )
        word_grads = np.stack(
            [
                np.bincount(inverse_indices, column.ravel())
                for column in np.moveaxis(vector_grads, 2, 0)
            ],
            axis=1,
        )
        embedding_rows, input_slots = inputs.links(distinct_codes)
        slot_grads = word_grads.reshape(2 * len(distinct_codes), -1)
        np.subtract.at(
            model.embeddings,
            embedding_rows,
            model.settings.embedding_rate * slot_grads[input_slots],
        )


def train_network(
    sample: pa.Table, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on a table of ``text`` and ``label`` that contains both classes."""
    rng = np.random.default_rng(settings.seed)
    features = FeatureSet.of(
        sample, settings.telling_features, settings.frequent_features
    )
    embeddings = rng.normal(
        0, _INITIAL_NOISE, (len(features.keys), settings.embedding_width)
    ).astype(np.float32)
    embeddings[:, 0] = _INITIAL_EVIDENCE * features.evidence
    network = AttentiveGru.initial(2 * settings.embedding_width, settings.units, rng)
    model = ToxicityModel(settings, features, embeddings, network)
    windows = _Windows(sample[TEXT].combine_chunks(), features, settings)
    if not len(windows.text):
        return model

    trainer = _Trainer(model, windows, sample[LABEL].to_numpy())
    for round_index in range(settings.searches):
        top_windows = windows.worst(
            _compute_logits(model, windows)
            if round_index
            else _max_evidence_per_window(features, windows)
        )
        # A non-toxic text's highest-scoring window is atypical, so also sample a random window from each such text.
        negative_texts = windows.text[top_windows][
            sample[LABEL].to_numpy()[windows.text[top_windows]] == 0
        ]
        train_windows = np.append(
            top_windows,
            rng.integers(
                windows.bounds[negative_texts], windows.bounds[negative_texts + 1]
            ),
        )
        num_examples = settings.steps_per_search * settings.batch_windows
        shuffled_windows = np.concatenate(
            [
                rng.permutation(train_windows)
                for _ in range(ceil(num_examples / len(train_windows)))
            ]
        )
        for batch in shuffled_windows[:num_examples].reshape(
            -1, settings.batch_windows
        ):
            trainer.step(batch)
    return model


def _max_evidence_per_window(features: FeatureSet, windows: _Windows) -> np.ndarray:
    """Score each window by its most predictive word, as a proxy for the logits while the network is untrained."""
    word_scores = windows.inputs.vectors(
        np.arange(windows.vocabulary_size), features.evidence[:, None] ** 2
    ).sum(axis=1)
    return word_scores[windows.words(slice(None))[0]].max(axis=0)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel | PriorModel:
    """Fit on a balanced sample of the documents that ``labels`` (doc_id, label) marks as toxic (1) or not (0).

    Null labels and null or empty texts are ignored. Duplicate texts count once, and are toxic if any of their
    labels is. Unless both classes occur, returns the Laplace-smoothed prior, which is 0.5 when there are no labels.
    """
    sample, class_counts = draw_balanced_sample(
        docs, settings.sample, resolve_binary_labels(labels)
    )
    if len(sample[LABEL].unique()) < 2:
        return PriorModel(
            (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        )
    model = train_network(sample, settings)
    num_toxic = sample[LABEL].to_numpy().sum()
    # Correct the bias term: the sample overrepresents the minority class, which shifts all log odds by a constant.
    model.network.offset[:] += np.log(class_counts[1] / class_counts[0]) - np.log(
        num_toxic / (len(sample) - num_toxic)
    )
    return model
