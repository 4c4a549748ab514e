"""A quality classifier using regularized quadratic discriminant analysis (Friedman, 1989) on document statistics.

The moments of both classes are computed in one Spark aggregation over all labelled rows. Each class is a Gaussian
whose Cholesky factor is computed once, and a document is scored from the difference of its two log densities.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets_to_run_ids,
    find_run_offsets,
    sum_runs,
    sigmoid,
)
from rankloom.llm.sampling import LABEL
from rankloom.llm.texts import (
    TEXT,
    Words,
    byte_mask,
    concat_text_bytes,
    map_text_batches,
)
from rankloom.models.records import to_feature_matrix

_PROSE_PUNCTUATION = ".,;:'\"?()-"
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION),
}

# Sizes are log-transformed and ratios arcsine-square-root-transformed to bring both closer to a normal distribution.
SIZE_STATISTICS = ("words", "word_length", "line_words")
RATIO_STATISTICS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_word_pairs",
    "repeated_lines",
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS)

_SHORT_WORD_BYTES = 3
_MIN_VARIANCE = 1e-6


def _count_repeats(
    text_ids: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate values and the count of the most frequent value."""
    stride = int(values.max(initial=0)) + 1
    keys = np.sort(text_ids * stride + values)
    run_offsets = find_run_offsets(keys)
    text_ids = keys[run_offsets[:-1]] // stride
    counts = np.diff(run_offsets)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, counts - 1, num_texts), max_counts


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the transformed ``STATISTICS`` as a matrix with one row per text."""
    words, (data, offsets), num_texts = (
        Words.split(texts),
        concat_text_bytes(texts, b"\n"),
        len(texts),
    )
    word_counts = np.diff(words.bounds)
    word_text_ids = offsets_to_run_ids(words.bounds)
    word_lengths = words.ends - words.starts
    line_offsets = np.append(np.flatnonzero(byte_mask(data, b"\n")), len(data))
    is_nonempty = np.diff(line_offsets) > 1
    line_codes = (
        to_binary_array(data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[is_nonempty]
    )
    line_text_ids = offsets_to_run_ids(np.searchsorted(line_offsets, offsets))[
        is_nonempty
    ]
    in_same_text = word_text_ids[1:] == word_text_ids[:-1]
    bigrams = (
        words.codes[1:].astype(np.int64) * len(words.vocabulary) + words.codes[:-1]
    )[in_same_text]

    word_bytes = sum_runs(word_lengths, words.bounds)
    per_byte, per_word, per_line = 1 / np.maximum(
        [word_bytes, word_counts, np.bincount(line_text_ids, minlength=num_texts)], 1
    )
    repeated_word_counts, top_word_counts = _count_repeats(
        word_text_ids, words.codes, num_texts
    )
    char_masks = (
        byte_mask(data, chars.encode()) for chars in _CHARACTER_CLASSES.values()
    )
    sizes = [word_counts, word_bytes * per_word, word_counts * per_line]
    ratios = [
        *(sum_runs(mask, offsets, np.int32) * per_byte for mask in char_masks),
        sum_runs(word_lengths <= _SHORT_WORD_BYTES, words.bounds, np.int32) * per_word,
        repeated_word_counts * per_word,
        top_word_counts * per_word,
        _count_repeats(word_text_ids[1:][in_same_text], bigrams, num_texts)[0]
        * per_word,
        _count_repeats(line_text_ids, line_codes, num_texts)[0] * per_line,
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(np.minimum(ratios, 1)))]).T


def document_statistics(text: Column | str = TEXT) -> Column:
    """Return the transformed ``STATISTICS`` of the full text as an array column, all 0 for null or empty text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    return map_text_batches(text, compute_batch, "array<double>")


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance.

    ``pooled`` shrinks toward the pooled covariance, then ``sphere`` toward a spherical one in standardized units.
    """

    pooled: float = 0.1
    sphere: float = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: its mean, the inverse Cholesky factor of its covariance, and log(prior / det(factor))."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian, factorizing the covariance once for reuse across all rows."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        return (
            self.log_scale
            - (((features - self.mean) @ self.whitening.T) ** 2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for label 0 (``poor``) and label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        means: np.ndarray,
        covariances: np.ndarray,
        shrinkage: Shrinkage,
    ) -> "QualityModel":
        """Build a model from per-class moments. An empty class reuses the other's, so only the priors differ."""
        if not counts.all():
            means = means[[counts.argmax()] * 2]
            covariances = covariances[[counts.argmax()] * 2]
        priors = (counts + 1) / (counts + 1).sum()
        pooled_cov = np.average(covariances, axis=0, weights=priors)
        total_variances = (
            np.diag(pooled_cov)
            + priors.prod() * (means[1] - means[0]) ** 2
            + _MIN_VARIANCE
        )
        gaussians = []
        for mean, covariance, prior in zip(means, covariances, priors, strict=True):
            blended_cov = (
                1 - shrinkage.pooled
            ) * covariance + shrinkage.pooled * pooled_cov
            ridge = (
                shrinkage.sphere
                * np.mean(np.diag(blended_cov) / total_variances)
                * total_variances
                + _MIN_VARIANCE
            )
            gaussians.append(
                Gaussian.of(
                    mean, (1 - shrinkage.sphere) * blended_cov + np.diag(ridge), prior
                )
            )
        return cls(*gaussians)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1 for a column produced by ``document_statistics``."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(to_feature_matrix(batch, len(STATISTICS)))
            )

        return F.arrow_udf(score_batch, "double")(statistics)


def fit_quality_model(
    labelled_df: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit a model on the ``statistics`` of all rows whose ``label`` is 0 or 1. Rows are not deduplicated.

    Priors use add-one smoothing. If either label is absent, every score equals the prior, which is 0.5 for empty input.
    """
    num_features = len(STATISTICS)
    statistics = F.col("statistics")
    upper_indices = np.triu_indices(num_features)
    moments_df = (
        labelled_df.filter(F.col(LABEL).isin(0, 1))
        .groupBy(F.col(LABEL).cast("int"))
        .agg(
            F.count("*"),
            F.array(*(F.avg(statistics[i]) for i in range(num_features))),
            F.array(
                *(
                    F.avg(statistics[i] * statistics[j])
                    for i, j in np.transpose(upper_indices).tolist()
                )
            ),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, num_features))
    second_moments = np.zeros((2, num_features, num_features))
    for label, count, mean, second_moment in moments_df.collect():
        counts[label], means[label] = count, mean
        second_moments[label][upper_indices] = second_moments[label].T[
            upper_indices
        ] = second_moment
    return QualityModel.of(
        counts, means, second_moments - means[:, :, None] * means[:, None, :], shrinkage
    )
