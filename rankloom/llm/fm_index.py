"""A word-level FM-index over one shard (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from rankloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0.

    Each iteration sorts only the suffixes that are still tied. In natural text, few remain after two iterations.
    """
    size = len(symbols)
    ranks = lengths_to_offsets(np.bincount(symbols))[symbols]
    suffixes = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = (
            ranks[starts] * size + ranks[np.minimum(starts + prefix_length, size - 1)]
        )
        order = np.argsort(keys)
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        suffixes[tied] = starts = starts[order]
        ranks[starts] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length = 2 * prefix_length
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit. Each level orders all left children before right children."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(int(symbols.max()) + 1)
        self._levels = []
        for bit in range(int(alphabet[-1]).bit_length()):
            is_right = symbols & (1 << bit) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        # Partitioning from the least significant bit upwards is a radix sort, so the symbols are now sorted.
        self._leaf_starts = np.searchsorted(symbols, alphabet)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, (vector, left_size) in enumerate(self._levels):
            ones = vector.rank(positions)
            positions = np.where(symbols >> bit & 1, left_size + ones, positions - ones)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, (vector, left_size) in enumerate(self._levels):
            is_right = vector.at(positions)
            ones = vector.rank(positions)
            symbols |= is_right.astype(np.int64) << bit
            positions = np.where(is_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase index over a sequence of positive symbols that stores every ``sample_every``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. Short phrases must be left-padded with 0."""
        low, high = self._search(phrases)
        return np.repeat(np.arange(len(phrases)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array interval of each phrase, using backward search."""
        intervals = np.zeros((2, len(phrases)), np.int64)
        intervals[1, (phrases < len(self._smaller) - 1).all(axis=1)] = self._smaller[-1]
        for column in phrases.T[::-1]:
            active = np.flatnonzero((intervals[0] < intervals[1]) & (column > 0))
            symbols = column[active]
            intervals[:, active] = self._smaller[symbols] + self._preceding.rank(
                symbols, intervals[:, active]
            )
        return intervals

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until a sampled row is reached."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
