"""A per-shard FM-index (Ferragina and Manzini, 2000) with batched search."""

import numpy as np

from linentrace.llm.flat import lengths_to_offsets
from linentrace.llm.suffixes import compute_lcp_array, build_suffix_array_doubling


class WaveletTree:
    """Rank index over integers, with one packed bit vector per bit and a cumulative popcount every 64 bits.

    Uses the pointerless wavelet matrix layout: the nodes of a level are contiguous, with zero branches first.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in range((n_symbols - 1).bit_length()):
            is_one = symbols & (1 << bit) != 0
            packed = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(packed))
            self.levels.append((packed, ones_before, len(symbols) - ones_before[-1]))
            symbols = np.append(symbols.compress(~is_one), symbols.compress(is_one))
        self.leaf_starts = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (packed, ones_before, n_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            ones = ones_before[1:].take(word_idx) - np.bitwise_count(
                packed.take(word_idx) >> (positions & 63).view(np.uint64)
            )
            zeros = positions - ones
            positions = zeros + ((n_zeros + ones - zeros) & -(symbols >> bit & 1))
        return positions


class _RangeMinTable:
    """Sparse table for range minimum queries. Its power-of-two windows are truncated at the end of ``values``."""

    def __init__(self, values: np.ndarray) -> None:
        self.table = np.tile(
            values.astype(np.min_scalar_type(values.max())),
            (len(values).bit_length(), 1),
        )
        for level, (prev_row, row) in enumerate(
            zip(self.table, self.table[1:], strict=False)
        ):
            half = 1 << level
            row[:-half], row[-half:] = (
                np.minimum(prev_row[:-half], prev_row[half:]),
                prev_row[-half:],
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self.table[level, starts], self.table[level, ends - (1 << level)]
        )

    def nearest_below(
        self, lefts: np.ndarray, rights: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the nearest positions at or before ``lefts`` and at or after ``rights`` with a value below ``threshold``."""
        for level in reversed(range(len(self.table))):
            width = 1 << level
            lefts = lefts - width * (
                self.table[level].take(lefts - (width - 1), mode="clip") >= threshold
            )
            rights = rights + width * (self.table[level].take(rights) >= threshold)
        return lefts, rights


class FMIndex:
    """FM-index over flattened sequences of symbols in ``[0, n_symbols)``. ``ages`` orders them; smaller is older."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray, n_symbols: int
    ) -> None:
        # Terminate each sequence with a sentinel so that matches cannot cross sequence boundaries.
        text = np.insert(symbols.astype(np.int32), offsets[1:], n_symbols)
        suffix_array = build_suffix_array_doubling(text)
        self.size = len(text)
        self.starts = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffix_array - 1], n_symbols + 1)
        self.shared = _RangeMinTable(
            np.append(compute_lcp_array(text, suffix_array), 0)
        )
        self.ages = _RangeMinTable(np.repeat(ages, np.diff(offsets) + 1)[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an older indexed sequence, starting at each query position.

        Runs backward search on all query sequences in lockstep, tracking the suffix array interval of each
        current match. When a match cannot be extended to the left, it is shortened to its enclosing LCP interval
        and the symbol is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        full_interval = np.array([[0], [self.size]])
        start, cursor = offsets[:-1], offsets[1:] - 1
        interval, length = np.repeat(full_interval, len(cursor), axis=1), np.zeros(
            len(cursor), np.int64
        )
        while len(active := np.flatnonzero(cursor >= start)):
            start, cursor, ages, length, interval = (
                state.take(active, -1)
                for state in (start, cursor, ages, length, interval)
            )
            symbol = symbols[cursor].astype(np.int64)
            extended = self.starts[symbol] + self.transform.rank(symbol, interval)
            failed = np.flatnonzero(~self._has_older(extended, ages))
            can_retry = self._has_older(
                self.starts[symbol[failed] + [[0], [1]]], ages[failed]
            )
            retrying = failed[can_retry]

            length += 1
            extended[:, failed], length[failed] = full_interval, 0
            extended[:, retrying], length[retrying] = self._shorten(
                interval[:, retrying]
            )
            interval, match_lengths[cursor] = extended, length
            cursor -= 1
            cursor[retrying] += 1
        return match_lengths

    def _has_older(self, intervals: np.ndarray, ages: np.ndarray) -> np.ndarray:
        found = intervals[0] < intervals[1]
        found[found] = (
            self.ages.between(*intervals.compress(found, axis=1)) < ages[found]
        )
        return found

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the enclosing LCP interval of each interval and the length of its common prefix."""
        lcp_length = self.shared.table[0][intervals].max(axis=0)
        enclosing = self.shared.nearest_below(*intervals, np.maximum(lcp_length, 1))
        return np.where(lcp_length > 0, enclosing, [[0], [self.size]]), lcp_length
