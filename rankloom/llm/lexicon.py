"""Integer encoding of words. Frequent words get small ids, so n-grams take few bytes to store and shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.staging import staged
from rankloom.llm.texts import TEXT, Words, iter_text_batches

START, END, _FIRST_WORD = 0, 1, 2

# A word is listed only if its relative frequency exceeds 1 / MAX_LEXICON_WORDS, which also caps the vocabulary size.
MAX_LEXICON_WORDS = 1 << 22

_UNLISTED_ID_BASE = 1 << 62
_BATCH_BYTES = 8 << 20


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        words = Words.split(batch[TEXT])
        yield pa.record_batch(
            {"word": words.fingerprints(), "count": np.bincount(words.codes)}
        )


@dataclass(frozen=True)
class Lexicon:
    """Encodes ``listed`` words by frequency rank and all others by 62 bits of their fingerprint, so none are dropped."""

    listed: pd.Index

    @classmethod
    def of(
        cls, docs: DataFrame, max_vocab_size: int = MAX_LEXICON_WORDS
    ) -> tuple["Lexicon", int]:
        """Build the lexicon of a corpus and return it with the total word count."""
        partial_counts = docs.select(TEXT).mapInArrow(
            _count_batch_words, "word long, count long"
        )
        counts = staged(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        total = counts.agg(F.sum("count")).first()[0] or 0
        frequent = counts.where(F.col("count") > total // max_vocab_size).toArrow()
        ranked = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(pd.Index(ranked["word"].to_numpy())), total

    def encode(self, texts: pa.Array, num_start_tokens: int) -> np.ndarray:
        """Encode texts as one flat id array, with ``num_start_tokens`` start tokens before each and one end token after."""
        words = Words.split(texts)
        fingerprints = words.fingerprints()
        ranks = self.listed.get_indexer(fingerprints)
        word_ids = np.where(
            ranks < 0,
            fingerprints & (_UNLISTED_ID_BASE - 1) | _UNLISTED_ID_BASE,
            ranks + _FIRST_WORD,
        )
        positions = np.stack(
            [words.bounds[:-1]] * num_start_tokens + [words.bounds[1:]], axis=1
        ).ravel()
        return np.insert(
            word_ids[words.codes],
            positions,
            np.tile([START] * num_start_tokens + [END], len(texts)),
        )


def ngrams(token_ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each non-start token, as an array of shape ``(order, num_ngrams)``."""
    positions = np.flatnonzero(token_ids != START)
    return np.stack([token_ids[positions - lag] for lag in reversed(range(order))])
