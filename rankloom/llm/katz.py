"""Katz backoff language model (Katz, 1987), trained on a full corpus and stored in partitioned tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total count. For an
unseen n-gram, it is the context's backoff weight times the next lower-order probability. The weight redistributes
exactly the mass freed by discounting. No n-grams are pruned, and neither the driver nor any task holds a full table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    to_list_array,
    hash_rows,
    sum_runs,
)
from rankloom.llm.cells import (
    CELL_SCHEMA,
    partition_into_cells,
    pack_cells,
    choose_partition_count,
    unpack_cells,
)
from rankloom.llm.gram_tables import NgramTable, NgramLookup, lookup_ngrams
from rankloom.llm.lexicon import END, MAX_LEXICON_WORDS, START, Lexicon, ngrams
from rankloom.llm.staging import staged
from rankloom.llm.texts import DOC_ID, TEXT, iter_text_batches
from rankloom.operators.shaping import union_tables
from rankloom.sources.store import Workspace

_SCORES_SCHEMA = (
    f"{DOC_ID} long, n_tokens long, n_known long, base_score double, score double"
)
_MODEL_TABLE_NAME = "katz_model"


@dataclass(frozen=True)
class KatzSettings:
    """Settings for a Katz model.

    ``order`` (the maximum n-gram length) and ``discounted_up_to`` (the highest discounted count) define the model.
    The other fields only control task sizes.
    """

    order: int = 2
    discounted_up_to: int = 5
    block_bytes: int = 4 << 20
    part_tokens: int = 1_000_000
    listed_words: int = MAX_LEXICON_WORDS


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discount ratios for counts 0, 1, 2, ..., given the number of n-grams with each count.

    The last ratio applies to all higher counts. If the data is too sparse to give ratios between 0 and 1, the
    discount cutoff is lowered. If no cutoff works, only singletons are discounted, by half.
    """
    n = np.asarray(counts_of_counts, float)
    for cutoff in range(len(n) - 2, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if n[counts].all() and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1:
            ratios = (
                (counts + 1) * n[counts + 1] / (counts * n[counts]) - correction
            ) / (1 - correction)
            if np.all((ratios > 0) & (ratios <= 1)):
                return np.concatenate([[1], ratios, [1]])
    return np.array([1, 0.5, 1])


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class Smoothing:
    """The small set of smoothing parameters that every task needs.

    ``discounts`` has one entry per order. ``tokens`` and ``types`` are the total and distinct token counts of the
    training corpus. ``freed`` is the count mass removed by unigram discounting. It is split evenly among the
    estimated number of out-of-vocabulary words, ``unseen``.
    """

    discounts: tuple[np.ndarray, ...]
    tokens: int
    types: int
    freed: float
    unseen: int

    @classmethod
    def of(cls, counts_of_counts: np.ndarray, num_tokens: int) -> "Smoothing":
        """Estimate the parameters from each order's counts of counts, whose last bin includes all higher counts."""
        discounts = tuple(good_turing_discounts(row[:-1]) for row in counts_of_counts)
        unigram_hist = counts_of_counts[0]
        counts = np.arange(counts_of_counts.shape[1])
        # Estimate the number of unseen words with the Chao1 species richness estimator.
        num_unseen = max(
            1,
            int(unigram_hist[1])
            * int(unigram_hist[1] - 1)
            // (2 * int(unigram_hist[2] + 1)),
        )
        freed_mass = float(
            unigram_hist @ (counts - _apply_discounts(counts, discounts[0]))
        )
        return cls(
            discounts, num_tokens, int(unigram_hist.sum()), freed_mass, num_unseen
        )

    def probabilities(self, lookup_results: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's probability, given the unigram counts and then each higher order's contexts and counts."""
        (counts,) = lookup_results[-1]
        discounted = _apply_discounts(counts, self.discounts[len(lookup_results) // 2])
        if len(lookup_results) == 1:
            total, freed_mass = _reserve_unseen_mass(self.tokens, self.freed)
            return np.where(counts > 0, discounted, freed_mass / self.unseen) / total
        totals, weights = lookup_results[-2]
        backoff_probs = np.where(
            totals > 0, weights.view(np.float64), 1
        ) * self.probabilities(lookup_results[:-2])
        return np.divide(discounted, totals, out=backoff_probs, where=counts > 0)


def _reserve_unseen_mass(total, freed_mass):
    """Add a pseudocount to contexts where discounting freed no mass, so unseen words keep a nonzero probability."""
    return total + (freed_mass == 0), freed_mass + (freed_mass == 0)


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model.

    ``counts`` has one table per order, starting at 1. ``contexts`` has one table of context totals and backoff
    weights per order, starting at 2.
    """

    settings: KatzSettings
    lexicon: Lexicon
    smoothing: Smoothing
    counts: tuple[NgramTable, ...]
    contexts: tuple[NgramTable, ...] = ()

    def store(self, workspace: Workspace) -> None:
        """Persist the model to the workspace as a single table partitioned by ``content``."""
        spark = workspace.spark
        tables_by_kind = {"counts": self.counts, "contexts": self.contexts}
        cells = {
            f"{kind}{table.words}": table.cells
            for kind, tables in tables_by_kind.items()
            for table in tables
        }
        cells["lexicon"] = spark.createDataFrame(
            pa.table({"cell": pack_cells(self.lexicon.listed.to_numpy()[None])})
        )
        smoothing = asdict(self.smoothing) | {
            "discounts": [ratios.tolist() for ratios in self.smoothing.discounts]
        }
        metadata = {
            "settings": asdict(self.settings),
            "smoothing": smoothing,
            "parts": self.counts[0].parts,
        }
        workspace.table(_MODEL_TABLE_NAME).write(
            union_tables(cells, "content"), partition_by=["content"], notes=metadata
        )

    @classmethod
    def load(cls, workspace: Workspace) -> "KatzModel":
        """Load the most recently stored model from the workspace."""
        cells = workspace.table(_MODEL_TABLE_NAME).read()
        metadata = workspace.table(_MODEL_TABLE_NAME).notes()
        settings = KatzSettings(**metadata["settings"])
        smoothing = Smoothing(**metadata["smoothing"])

        def read_partition(content: str) -> DataFrame:
            return cells.where(F.col("content") == content).drop("content")

        return cls(
            settings,
            Lexicon(
                pd.Index(
                    unpack_cells(read_partition("lexicon").toArrow()["cell"], 1)[0]
                )
            ),
            replace(smoothing, discounts=tuple(map(np.array, smoothing.discounts))),
            tuple(
                NgramTable(read_partition(f"counts{n}"), metadata["parts"], n, 1)
                for n in range(1, settings.order + 1)
            ),
            tuple(
                NgramTable(read_partition(f"contexts{n}"), metadata["parts"], n, 2)
                for n in range(1, settings.order)
            ),
        )

    def questions(self) -> list[NgramLookup]:
        """Return the lookups that ``Smoothing.probabilities`` needs for each n-gram."""
        lookups = [NgramLookup(self.counts[0], slice(-1, None))]
        for contexts, counts in zip(self.contexts, self.counts[1:], strict=True):
            lookups += [
                NgramLookup(contexts, slice(-counts.words, -1)),
                NgramLookup(counts, slice(-counts.words, None)),
            ]
        return lookups

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, returning doc_id, n_tokens, n_known, base_score and score.

        Texts are split on ASCII whitespace, with A to Z lowercased, and one end token is appended. ``n_known`` is
        the number of tokens seen in training. ``score`` is the text's log10 probability, which is always finite.
        ``base_score`` is the log10 probability under an add-one unigram baseline.

        A null or empty text consists of just the end token. Duplicate rows and rows with a null id are each scored
        separately. Other columns are ignored.
        """
        settings = self.settings
        lexicon = self.lexicon
        smoothing = self.smoothing

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches, settings.block_bytes):
                token_ids = lexicon.encode(batch[TEXT], settings.order - 1)
                doc_ids = to_list_array(batch[DOC_ID], np.array([0, batch.num_rows]))
                yield pa.record_batch(
                    {
                        "ids": doc_ids,
                        "size": [len(token_ids)],
                        "cell": pack_cells(token_ids[None]),
                    }
                )

        def extract_ngrams(block: pa.Table) -> np.ndarray:
            return ngrams(unpack_cells(block["cell"], 1)[0], settings.order)

        def score_block(block: pa.Table, lookup_results: list[np.ndarray]) -> pa.Table:
            (token_ids,), (counts,) = unpack_cells(block["cell"], 1), lookup_results[0]
            offsets = lengths_to_offsets(
                np.diff(
                    np.flatnonzero(token_ids[token_ids != START] == END), prepend=-1
                )
            )
            add_one_probs = (counts + 1) / (smoothing.tokens + smoothing.types + 1)
            return pa.table(
                {
                    DOC_ID: block["ids"][0].values,
                    "n_tokens": np.diff(offsets),
                    "n_known": sum_runs(counts > 0, offsets, np.int64),
                    "base_score": sum_runs(np.log10(add_one_probs), offsets),
                    "score": sum_runs(
                        np.log10(smoothing.probabilities(lookup_results)), offsets
                    ),
                }
            )

        texts = docs.select(F.col(DOC_ID).cast("long"), TEXT)
        encoded = texts.mapInArrow(
            encode_blocks, "ids array<long>, size long, cell binary"
        )
        blocks = staged(
            encoded.withColumn("block", F.monotonically_increasing_id()),
            "encoded-texts",
        )
        num_tokens = blocks.agg(F.sum("size")).first()[0] or 1
        num_replicas = ceil(
            num_tokens / (1.5 * self.counts[0].parts * settings.part_tokens)
        )
        return lookup_ngrams(
            blocks,
            extract_ngrams,
            self.questions(),
            score_block,
            _SCORES_SCHEMA,
            num_replicas,
        )


def _count_ngrams(
    docs: DataFrame, lexicon: Lexicon, num_parts: int, settings: KatzSettings
) -> DataFrame:
    """Count n-grams of all orders into materialized cells, each with total ``tokens`` and a ``frequencies`` histogram."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, settings.block_bytes):
            max_order_ngrams = ngrams(
                lexicon.encode(batch[TEXT], settings.order - 1), settings.order
            )
            for order in range(1, settings.order + 1):
                keys, inverse = factorize_rows(max_order_ngrams[-order:])
                yield partition_into_cells(
                    np.vstack([keys, np.bincount(inverse)]),
                    hash_rows(keys),
                    num_parts,
                    order=order,
                )

    def merge_counts(cells: pa.Table) -> pa.Table:
        rows = unpack_cells(cells["cell"], cells["order"][0].as_py() + 1)
        keys, inverse = factorize_rows(rows[:-1])
        counts = np.bincount(inverse, rows[-1]).astype(np.int64)
        overflow_bin = settings.discounted_up_to + 2
        return pa.table(
            {
                "part": cells["part"][:1],
                "cell": pack_cells(np.vstack([keys, counts])),
                "order": cells["order"][:1],
                "tokens": [counts.sum()],
                "frequencies": [
                    np.bincount(
                        np.minimum(counts, overflow_bin), minlength=overflow_bin + 1
                    )
                ],
            }
        )

    grouped = (
        docs.select(TEXT)
        .mapInArrow(count_blocks, f"{CELL_SCHEMA}, order long")
        .groupBy("order", "part")
    )
    return staged(
        grouped.applyInArrow(
            merge_counts,
            f"{CELL_SCHEMA}, order long, tokens long, frequencies array<long>",
        ),
        "ngrams",
    )


def _build_context_table(
    lower_order_model: KatzModel, counts: NgramTable
) -> NgramTable:
    """Compute the total count and backoff weight of each context in ``counts``, using the next lower-order model."""
    smoothing = lower_order_model.smoothing
    order = counts.words
    num_parts = counts.parts

    def extract_ngrams(block: pa.Table) -> np.ndarray:
        return unpack_cells(block["cell"], order + 1)[:-1]

    def sum_by_context(
        contexts: np.ndarray, *terms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        unique_contexts, inverse = factorize_rows(contexts)
        return unique_contexts, *(np.bincount(inverse, term) for term in terms)

    def compute_partial_sums(
        block: pa.Table, lookup_results: list[np.ndarray]
    ) -> pa.Table:
        rows = unpack_cells(block["cell"], order + 1)
        freed_counts = rows[-1] - _apply_discounts(
            rows[-1], smoothing.discounts[order - 1]
        )
        contexts, total, freed_mass, seen_prob = sum_by_context(
            rows[:-2], rows[-1], freed_counts, smoothing.probabilities(lookup_results)
        )
        sums = np.vstack(
            [
                contexts,
                total.astype(np.int64),
                freed_mass.view(np.int64),
                seen_prob.view(np.int64),
            ]
        )
        return pa.table(partition_into_cells(sums, hash_rows(contexts), num_parts))

    def compute_weights(cells: pa.Table) -> pa.Table:
        rows = unpack_cells(cells["cell"], order + 2)
        contexts, total, freed_mass, seen_prob = sum_by_context(
            rows[:-3], rows[-3], *rows[-2:].view(np.float64)
        )
        total, freed_mass = _reserve_unseen_mass(total.astype(np.int64), freed_mass)
        weights = freed_mass / total / (1 - seen_prob)
        return pa.table(
            {
                "part": cells["part"][:1],
                "cell": pack_cells(
                    np.vstack([contexts, total, weights.view(np.int64)])
                ),
            }
        )

    blocks = counts.cells.select(F.col("part").cast("long").alias("block"), "cell")
    sums = lookup_ngrams(
        blocks,
        extract_ngrams,
        lower_order_model.questions(),
        compute_partial_sums,
        CELL_SCHEMA,
    )
    return NgramTable(
        staged(
            sums.groupBy("part").applyInArrow(compute_weights, CELL_SCHEMA), "contexts"
        ),
        num_parts,
        order - 1,
        2,
    )


def fit_katz_model(
    docs: DataFrame, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Fit a Katz model on all n-grams in the ``text`` column and stage its tables in the shared directory.

    Null texts are treated as empty. If ``docs`` has no rows, every word is unknown and all scores are 0.
    """
    if settings.order < 1 or settings.discounted_up_to < 2:
        raise ValueError(
            "the order must be at least 1, and the highest discounted count at least 2"
        )
    lexicon, num_words = Lexicon.of(docs, settings.listed_words)
    num_parts = choose_partition_count(
        docs.sparkSession, num_words, settings.part_tokens
    )
    ngram_counts = _count_ngrams(docs, lexicon, num_parts, settings)

    agg_exprs = [
        F.sum("tokens"),
        *(
            F.sum(F.col("frequencies")[count])
            for count in range(settings.discounted_up_to + 3)
        ),
    ]
    totals = np.zeros((settings.order, len(agg_exprs)), np.int64)
    for order, *values in ngram_counts.groupBy("order").agg(*agg_exprs).collect():
        totals[order - 1] = values
    unigrams, *higher_order_tables = (
        NgramTable(
            ngram_counts.where(F.col("order") == order).select("part", "cell"),
            num_parts,
            order,
            1,
        )
        for order in range(1, settings.order + 1)
    )
    model = KatzModel(
        settings, lexicon, Smoothing.of(totals[:, 1:], int(totals[0, 0])), (unigrams,)
    )
    for counts in higher_order_tables:
        contexts = _build_context_table(model, counts)
        model = replace(
            model, counts=(*model.counts, counts), contexts=(*model.contexts, contexts)
        )
    return model
