"""Exact Jaccard similarity join over the bounded number of sets in one task, using prefix filtering.

Under any consistent token ordering, two sufficiently similar sets share a token in their prefixes. A candidate pair
must pass this filter under each of several orderings before its full overlap is computed.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from rankloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mix_hash64,
)


def prefix_length(size, percent: int):
    """Return the prefix length that guarantees a shared token with any set that is at least ``percent`` similar."""
    return size * (100 - percent) // 100 + 1


def _dictionary_encode_lists(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column into each element's row index, its dictionary code, and the dictionary values."""
    lists = lists.combine_chunks()
    return offsets_to_run_ids(
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ), *pd.factorize(lists.flatten().to_numpy())


class OverlapIndex:
    """An inverted index for computing the intersection sizes between one set and the others.

    For a token that occurs in most sets, the posting list stores the sets that lack it instead. This preserves
    every symmetric difference and keeps posting lists short among near-duplicates.
    """

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray, num_sets: int):
        self._sizes = np.bincount(set_ids, minlength=num_sets)
        is_frequent = 2 * np.bincount(tokens) > num_sets
        frequent_tokens = np.flatnonzero(is_frequent)
        frequent_mask = is_frequent[tokens]
        is_missing = np.ones((num_sets, len(frequent_tokens)), bool)
        is_missing[
            set_ids[frequent_mask],
            np.searchsorted(frequent_tokens, tokens[frequent_mask]),
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.append(set_ids[~frequent_mask], missing_rows)
        tokens = np.append(tokens[~frequent_mask], frequent_tokens[missing_cols])

        self._listed = np.bincount(set_ids, minlength=num_sets)
        self._tokens, self._token_bounds = tokens[
            np.argsort(set_ids, kind="stable")
        ], lengths_to_offsets(self._listed)
        self._list_lengths = np.bincount(tokens)
        self._lists, self._list_bounds = set_ids[
            np.argsort(tokens)
        ], lengths_to_offsets(self._list_lengths)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens that set ``probe`` shares with each of ``candidates``."""
        tokens = self._tokens[self._token_bounds[probe] : self._token_bounds[probe + 1]]
        postings = self._lists[
            concat_ranges(self._list_bounds[tokens], self._list_lengths[tokens])
        ]
        match_counts = np.bincount(postings, minlength=len(self._sizes))[candidates]
        symmetric_diff_sizes = (
            self._listed[probe] + self._listed[candidates] - 2 * match_counts
        )
        return (
            self._sizes[probe] + self._sizes[candidates] - symmetric_diff_sizes
        ) // 2


class Tile:
    """A block of sets, each given by its ``size``, its ``shared`` tokens and their corpus ``frequency`` classes.

    Tokens unique to one set are only counted, and sort first in every ordering. The remaining tokens are sorted by
    frequency class, rarest first, and each ordering uses a different permutation within a class.
    """

    def __init__(self, sets: pa.Table, percent: int, orders: int):
        self._sizes = sets["size"].to_numpy()
        self._percent = percent
        set_ids, tokens, fingerprints = _dictionary_encode_lists(sets["shared"])
        lengths = np.bincount(set_ids, minlength=len(sets))
        frequency_classes = np.empty(len(fingerprints), np.int8)
        frequency_classes[tokens] = (
            sets["frequency"].combine_chunks().flatten().to_numpy()
        )

        in_prefix = (
            concat_ranges(self._sizes - lengths, lengths)
            < prefix_length(self._sizes, percent)[set_ids]
        )
        self._whole = OverlapIndex(set_ids, tokens, len(sets))
        self._prefixes = []
        for seed in range(orders):
            ranks = np.argsort(
                np.lexsort((mix_hash64(fingerprints + seed), frequency_classes))
            )
            sorted_ranks = np.sort(set_ids * len(ranks) + ranks[tokens]) % len(ranks)
            self._prefixes.append(
                OverlapIndex(set_ids[in_prefix], sorted_ranks[in_prefix], len(sets))
            )

    def partners(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to set ``probe`` meets the threshold."""
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(probe_size, candidate_sizes)
            >= self._percent * np.maximum(probe_size, candidate_sizes)
        ]
        for prefix_index in self._prefixes:
            if len(candidates):
                candidates = candidates[prefix_index.between(probe, candidates) > 0]
        if not len(candidates):
            return candidates
        overlaps = self._whole.between(probe, candidates)
        return candidates[
            100 * overlaps
            >= self._percent * (probe_size + self._sizes[candidates] - overlaps)
        ]

    def merged(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component, linking similar sets and equal ``labels``.

        Sets with the same label are never compared. Sets with the most frequent label can skip probing, because
        all other sets probe against them.
        """
        labels, unprobed = labels.copy(), np.ones(len(labels), bool)
        _, first_indices, counts = np.unique(
            labels, return_index=True, return_counts=True
        )
        anchor = first_indices[counts.argmax()]
        for probe in range(len(labels)):
            if labels[probe] != labels[anchor]:
                unprobed[probe] = False
                matches = self.partners(
                    probe, np.flatnonzero(unprobed & (labels != labels[probe]))
                )
                if len(matches):
                    linked_labels = np.append(labels[matches], labels[probe])
                    labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels

    def link_counts(
        self,
        copy_counts: np.ndarray,
        sides: np.ndarray,
        exclusion_keys: pa.ChunkedArray,
    ) -> np.ndarray:
        """For each set, sum the ``copy_counts`` of the sets similar to it.

        If there are two ``sides``, only cross-side pairs are counted. Pairs whose ``exclusion_keys`` lists overlap
        are handled elsewhere and are skipped.
        """
        exclusion_index = OverlapIndex(
            *_dictionary_encode_lists(exclusion_keys)[:2], len(copy_counts)
        )
        counts = np.zeros(len(copy_counts), np.int64)
        is_probe_side = sides == sides[0]
        for probe in np.flatnonzero(is_probe_side):
            candidates = (
                np.arange(probe)
                if is_probe_side.all()
                else np.flatnonzero(~is_probe_side)
            )
            matches = self.partners(
                probe, candidates[exclusion_index.between(probe, candidates) == 0]
            )
            counts[probe] += copy_counts[matches].sum()
            counts[matches] += copy_counts[probe]
        return counts
