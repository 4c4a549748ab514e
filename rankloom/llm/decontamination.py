"""Detect and remove benchmark contamination using one FM-index per corpus shard.

Each task splits its documents into size-bounded shards, indexes each shard, and searches it for all benchmark
phrases. The corpus is never shuffled. The benchmark is sent to the tasks in blocks sized by byte count, and each
block takes one pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_run_ids,
    concat_ranges,
    to_struct_array,
)
from rankloom.llm.fm_index import FmIndex
from rankloom.llm.staging import staged
from rankloom.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    TEXT,
    Words,
    concat_text_bytes,
    map_text_batches,
    columns_with_overrides,
    make_unique_column_name,
)

ITEM_ID = "item_id"

_SPANS_SCHEMA = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint,start_byte:bigint,end_byte:bigint>>"
_MATCHES_SCHEMA = f"struct<n_words:bigint,spans:{_SPANS_SCHEMA},item_ids:array<string>>"

# Index symbols: 0 terminates the shard, 1 terminates a document, and word codes start at 2.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class DecontaminationSettings:
    """Phrase length in words, corpus bytes per index shard, and benchmark bytes per pass."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class _Phrases:
    """The distinct word n-grams of benchmark items, as rows of vocabulary indices left-padded with -1.

    Phrase ``i`` occurs in the items ``holders[holder_bounds[i]:holder_bounds[i + 1]]``, which index ``item_ids``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        words = Words.split(items[TEXT].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        lengths = np.diff(words.bounds)
        window_counts = np.where(
            lengths > 0, np.maximum(lengths - window_words + 1, 1), 0
        )
        item_idx = offsets_to_run_ids(lengths_to_offsets(window_counts))
        positions = concat_ranges(words.bounds[1:] - window_counts, window_counts)[
            :, None
        ] + np.arange(1 - window_words, 1)
        windows = np.where(
            positions >= words.bounds[item_idx, None],
            words.codes[np.maximum(positions, 0)],
            -1,
        )
        unique_windows, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
        postings = item_idx[np.argsort(phrase_idx)]
        return cls(
            words.vocabulary,
            unique_windows,
            postings,
            lengths_to_offsets(np.bincount(phrase_idx)),
            items[ITEM_ID].combine_chunks(),
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index and search a shard. Return the phrase, document and first-word index of each match, in text order."""
        symbols = np.insert(
            words.codes + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT
        )
        oov_code = len(words.vocabulary)
        code_to_symbol = (
            pc.index_in(self.vocabulary, words.vocabulary)
            .fill_null(oov_code)
            .to_numpy()
            + _FIRST_WORD
        )
        phrase_idx, positions = FmIndex(symbols).find(
            np.append(code_to_symbol, np.int32(0))[self.words]
        )
        order = np.argsort(positions)
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)),
                positions[order],
                side="right",
            )
            - 1
        )
        return phrase_idx[order], doc_idx, positions[order] - doc_idx

    def items_by_document(
        self, phrase_idx: np.ndarray, doc_idx: np.ndarray, num_docs: int
    ) -> pa.Array:
        """Return the ids of the benchmark items matched in each document."""
        doc_idx, phrase_idx = np.divmod(
            np.unique(doc_idx * len(self.words) + phrase_idx), len(self.words)
        )
        counts = np.diff(self.holder_bounds)[phrase_idx]
        item_idx = self.holders[concat_ranges(self.holder_bounds[phrase_idx], counts)]
        num_items = len(self.item_ids)
        doc_idx, item_idx = np.divmod(
            np.unique(np.repeat(doc_idx, counts) * num_items + item_idx), num_items
        )
        return to_list_array(
            self.item_ids.take(item_idx),
            np.searchsorted(doc_idx, np.arange(num_docs + 1)),
        )


def _build_removal_spans(
    texts: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    """Merge sorted word ranges that overlap or are adjacent, and add their code point and byte offsets."""
    end_word = np.maximum.accumulate(end_word)
    is_span_start = np.ones(len(first_word), bool)
    is_span_start[1:] = (first_word[1:] > end_word[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    first_word = first_word[is_span_start]
    end_word = end_word[np.roll(is_span_start, -1)]

    data, text_offsets = concat_text_bytes(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    byte_offsets = np.stack(
        [text_offsets[doc_idx] + 1, words.starts[first_word], words.ends[end_word - 1]]
    )
    doc_start_char, start_char, end_char = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    doc_start_word = words.bounds[doc_idx]
    spans = to_struct_array(
        first_word=first_word - doc_start_word,
        end_word=end_word - doc_start_word,
        start=start_char - doc_start_char,
        end=end_char - doc_start_char,
        start_byte=byte_offsets[1] - byte_offsets[0],
        end_byte=byte_offsets[2] - byte_offsets[0],
    )
    return to_list_array(spans, np.searchsorted(doc_idx, np.arange(len(texts) + 1)))


def _find_contamination(phrases: _Phrases, shard_bytes: int) -> Column:
    phrase_lengths = (phrases.words >= 0).sum(axis=1)

    def search_shard(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, ASCII_NON_ALPHANUMERIC)
        phrase_idx, doc_idx, first_word = phrases.occurrences(words)
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=_build_removal_spans(
                texts,
                words,
                doc_idx,
                first_word,
                first_word + phrase_lengths[phrase_idx],
            ),
            item_ids=phrases.items_by_document(phrase_idx, doc_idx, len(texts)),
        )

    return map_text_batches(TEXT, search_shard, _MATCHES_SCHEMA, shard_bytes)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = (
        benchmark.select(F.col(ITEM_ID).cast("string"), TEXT)
        .filter(F.col(TEXT) != "")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", ITEM_ID, TEXT)))).first()[0] or 1
    )
    num_blocks = ceil(total_bytes / block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64(ITEM_ID, TEXT), F.lit(num_blocks)) == block
        ).toArrow()


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the match structs from two passes."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end", "end_byte"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(left["spans"], right["spans"])),
        F.array().cast(_SPANS_SCHEMA),
        merge_span,
    )
    return left.withField("spans", spans).withField(
        "item_ids", F.concat(left["item_ids"], right["item_ids"])
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "contamination",
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add a struct column ``output_col`` describing where each text matches an item of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each sliding window over
    an item's words is a phrase; an item shorter than the window is a single phrase. The struct contains ``n_words``;
    ``spans``, the merged matches as 0-based, end-exclusive ranges of words (``first_word``, ``end_word``), code
    points (``start``, ``end``) and UTF-8 bytes (``start_byte``, ``end_byte``); ``item_ids``, deduplicated and sorted
    as strings; and ``n_hit``, the number of words inside spans.

    Rows are processed independently. Null and empty texts in either table have no words, and an empty benchmark
    matches nothing. Items with a null id still match but are not listed. An existing ``output_col`` is replaced.
    """
    matches_col = make_unique_column_name(docs, "so_far")
    block_matches_col = make_unique_column_name(docs, "latest")
    matches, marked_df = F.col(matches_col), None
    for items in _iter_benchmark_blocks(benchmark, settings.block_bytes):
        block_matches = _find_contamination(
            _Phrases.of(items, settings.window_words), settings.shard_bytes
        )
        if marked_df is None:
            marked_df = docs.withColumn(matches_col, block_matches)
        else:
            marked_df = staged(marked_df, "contamination").withColumn(
                block_matches_col, block_matches
            )
            marked_df = marked_df.withColumn(
                matches_col, _merge_matches(matches, F.col(block_matches_col))
            ).drop(block_matches_col)
    n_hit = F.aggregate(
        matches["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact(matches["item_ids"])))
    result = matches.withField("item_ids", item_ids).withField("n_hit", n_hit)
    return marked_df.select(
        *columns_with_overrides(docs.drop(output_col)), result.alias(output_col)
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``spans`` from ``text``. Slices by byte, as locating a code point takes a linear scan."""
    starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start_byte"], F.octet_length(text).cast("long"))

    def slice_segments(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the text as a lambda argument so that it is cast to binary once rather than once per span.
    segments = F.transform(F.array(text.cast("binary")), slice_segments)[0]
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Remove the spans found by ``mark_contamination`` from ``text``, preserving all rows and columns.

    Only the original text is searched, so new matches formed by removing a span are not detected.
    """
    output_col = make_unique_column_name(docs, "contamination")
    marked_df = mark_contamination(docs, benchmark, output_col, settings)
    return marked_df.select(
        columns_with_overrides(
            docs, text=remove_spans(F.col(TEXT), F.col(output_col)["spans"])
        )
    )
