"""Language identification using sparse, calibrated logistic regression on TF-IDF character n-grams.

Document frequencies are computed over the full training corpus, and the weights are fitted on a bounded sample.
Inference classifies full texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    sum_runs,
    to_struct_array,
)
from rankloom.llm.ftrl import (
    FtrlSettings,
    SparseRows,
    fit_ftrl,
    fit_temperature,
    log_softmax,
)
from rankloom.llm.sampling import LABEL, SampleLimit, draw_balanced_sample
from rankloom.llm.texts import (
    TEXT,
    map_text_batches,
    iter_text_batches,
    make_unique_column_name,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

# Augment the sample with excerpts of these lengths (in characters), since short texts need weights that long ones do not.
_EXCERPT_LENGTHS = (16, 48, 160)
_CALIBRATION_STRIDE = 5
_BATCH_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """The training sample size limit and the solver settings."""

    sample: SampleLimit = SampleLimit(texts=4_000, bytes=8 << 20)
    solver: FtrlSettings = FtrlSettings()


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def count_char_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's hashed n-grams of lowercase letters and word boundaries. Texts with no letters get empty rows."""
    padded = [f" {text.lower()} " for text in _decode_texts(texts)]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    offsets = lengths_to_offsets([len(text) for text in padded])
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])

    base_keys = (np.arange(len(offsets)) << FEATURE_BITS).astype(
        np.min_scalar_type(len(texts) << FEATURE_BITS)
    )
    row_keys = np.repeat(base_keys[:-1], np.diff(offsets))[keep_mask]
    codepoints = (codepoints * is_letter)[keep_mask]
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codepoints[shift:]) * _HASH_MULTIPLIER
        keys.append(
            (row_keys[shift:] | hashes >> (32 - FEATURE_BITS))[
                row_keys[shift:] == row_keys[: len(hashes)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return SparseRows(
        np.searchsorted(keys, base_keys),
        (keys % (1 << FEATURE_BITS)).astype(np.int32),
        np.diff(run_offsets),
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF rows with sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(sum_runs(values**2, counts.bounds))
    return SparseRows(
        counts.bounds, counts.columns, values / np.repeat(norms, np.diff(counts.bounds))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one row for each of the ``features`` retained by L1 regularization and one column per language.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the temperature-scaled logits for TF-IDF rows."""
        weight_indices = np.full(len(self.idf), -1, np.int32)
        weight_indices[self.features] = np.arange(len(self.features))
        weights = np.pad(self.weights, [(0, 1), (0, 0)])
        return (
            SparseRows(rows.bounds, weight_indices[rows.columns], rows.values)
            .times(weights)
            .astype(float)
            / self.temperature
        )

    def predict(self, text: Column | str = TEXT) -> Column:
        """Return a struct column with the most likely ``language`` of the full text and its probability, ``score``.

        Ties are broken alphabetically. Null texts and texts with no letters get ``und`` with score 0, as do all
        texts if the model has no languages.
        """
        return map_text_batches(
            text, self._predict, "struct<language:string,score:double>", _BATCH_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows = tf_idf(count_char_ngrams(texts), self.idf)
            has_letters = np.diff(rows.bounds) > 0
            probs = np.exp(log_softmax(self.logits(rows)[has_letters]))
            class_ids[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return to_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=scores,
        )


def _count_partition_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in a partition. One extra feature holds the total document count."""
    frequencies = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        frequencies += np.bincount(
            count_char_ngrams(batch[TEXT]).columns, minlength=len(frequencies)
        )
        frequencies[-1] += batch.num_rows
    features = np.flatnonzero(frequencies)
    yield pa.record_batch({"feature": features, "texts": frequencies[features]})


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each of the 2 ** ``FEATURE_BITS`` features over all rows."""
    partial_counts = docs.select(TEXT).mapInArrow(
        _count_partition_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.ones((1 << FEATURE_BITS) + 1)
    frequencies[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(frequencies[-1] / frequencies[:-1])).astype(np.float32)


def _build_training_rows(texts: list[str], idf: np.ndarray) -> SparseRows:
    """Build TF-IDF rows for the full texts, followed by one random excerpt per text for each excerpt length."""
    rng = np.random.default_rng(0)
    examples = list(texts)
    for length in _EXCERPT_LENGTHS:
        starts = rng.integers([max(len(text) - length, 0) + 1 for text in texts])
        examples += [
            text[start : start + length]
            for text, start in zip(texts, starts, strict=True)
        ]
    batches = iter_text_batches([pa.record_batch({TEXT: examples})], _BATCH_BYTES)
    matrices = [tf_idf(count_char_ngrams(batch[TEXT]), idf) for batch in batches]
    return SparseRows(
        lengths_to_offsets(
            np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
        ),
        np.concatenate([matrix.columns for matrix in matrices]),
        np.concatenate([matrix.values for matrix in matrices]),
    )


def fit_language_model(
    docs: DataFrame,
    language_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a classifier on the ``text`` of rows where ``language_col`` is not null. Supports up to 256 languages.

    The training sample is deduplicated and balanced across languages. A fifth of it is held out to calibrate
    the temperature.
    """
    labelled = docs.select(
        TEXT, F.col(language_col).cast("string").alias(LABEL)
    ).filter(F.col(LABEL).isNotNull())
    idf = compute_idf(labelled)
    sample, _ = draw_balanced_sample(labelled, settings.sample)
    if not sample.num_rows:
        return LanguageModel((), idf, np.zeros(0, int), np.zeros((0, 0)))

    sample = sample.sort_by(LABEL)
    languages, first_indices, targets = np.unique(
        sample[LABEL].to_numpy(), return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(targets)) - first_indices[targets]
    ) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    targets, is_holdout = (
        np.tile(column, 1 + len(_EXCERPT_LENGTHS)) for column in (targets, is_holdout)
    )
    rows = _build_training_rows(_decode_texts(sample[TEXT]), idf)

    params = fit_ftrl(
        rows.take(np.flatnonzero(~is_holdout)),
        targets[~is_holdout],
        len(languages),
        settings.solver,
    )
    logits = LanguageModel(tuple(languages), idf, *params).logits(
        rows.take(np.flatnonzero(is_holdout))
    )
    return LanguageModel(
        tuple(languages), idf, *params, fit_temperature(logits, targets[is_holdout])
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any known language) with a score of at least ``min_score``."""
    prediction_col = make_unique_column_name(docs, "verdict")
    language = F.col(prediction_col)["language"]
    score = F.col(prediction_col)["score"]
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return (
        docs.withColumn(prediction_col, model.predict())
        .filter(is_allowed & (score >= min_score))
        .drop(prediction_col)
    )
