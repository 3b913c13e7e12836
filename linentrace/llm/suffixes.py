"""Vectorised construction of suffix arrays and longest common prefix (LCP) arrays for a single shard."""

import numpy as np

from linentrace.llm.flat import lengths_to_offsets, sliding_uint64_view, concat_ranges

# Bits needed to encode a byte and its suffix type (S or L), with codes starting at 1.
_TYPED_BITS = 9


def build_suffix_array_two_stage(data: np.ndarray) -> np.ndarray:
    """Build a byte suffix array with the two-stage algorithm of Itoh and Tanaka (1999) and Ko and Aluru (2003).

    S-type suffixes (smaller than their successor) are sorted directly and placed at the end of the bucket for their
    first byte. L-type suffixes are placed by induced sorting: each sorts after its successor, so a single ascending
    scan of the buckets reaches the successor first and writes the suffix to the next free slot in its bucket.
    """
    s_suffixes = _sort_s_type_suffixes(data)
    bucket_starts = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bucket_starts[1:] - s_counts, s_counts)] = s_suffixes
    next_free = bucket_starts[:-1].copy()
    prev_bytes = np.append(np.int16(-1), data[:-1])

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(data[suffixes], minlength=256)
        order[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        next_free[:] += counts

    append_to_buckets(np.arange(len(data))[-1:])
    for byte in np.flatnonzero(np.diff(bucket_starts)).tolist():
        cursor = bucket_starts[byte]
        # Runs of this byte append to the bucket while it is being scanned.
        while cursor < next_free[byte]:
            pending = order[cursor : next_free[byte]]
            cursor = next_free[byte]
            induced = pending[prev_bytes[pending] == byte] - 1
            next_free[byte] += len(induced)
            order[cursor : next_free[byte]] = induced
        bucket = order[bucket_starts[byte] : bucket_starts[byte + 1]]
        append_to_buckets(bucket[prev_bytes[bucket] > byte] - 1)
    return order


def build_suffix_array_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array of non-negative integers by prefix doubling, for alphabets too large for a bucket scan."""
    ranking = _SuffixRanking(len(symbols))
    ranking.refine(symbols.astype(np.int64))
    return ranking.complete()


def compute_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of each entry in the suffix array ``order`` and the previous entry.

    If two adjacent suffixes are preceded by the same symbol, their match ends where that of the two longer suffixes
    does. Only the remaining (irreducible) pairs are compared, eight bytes at a time (Kärkkäinen, Manzini and
    Puglisi, 2009).
    """
    size = len(symbols)
    chunks = sliding_uint64_view(symbols)
    prev_symbols = np.where(order > 0, symbols[order - 1], np.int64(-1))
    irreducible = np.flatnonzero(prev_symbols[1:] != prev_symbols[:-1]) + 1
    starts = current_pos = order[irreducible]
    prev_pos = order[irreducible - 1]
    match_ends = np.arange(size)
    while len(starts):
        diff_bits = chunks[current_pos] ^ chunks[prev_pos]
        n_matching = np.bitwise_count(~diff_bits & (diff_bits - 1)) // (
            8 * symbols.itemsize
        )
        step = np.minimum(n_matching, size - np.maximum(current_pos, prev_pos))
        match_ends[starts] = current_pos = current_pos + step
        active = np.flatnonzero(step * symbols.itemsize == 8)
        starts = starts[active]
        current_pos = current_pos[active]
        prev_pos = (prev_pos + step)[active]
    return np.maximum.accumulate(match_ends)[order] - order


def _sort_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return the positions of the S-type suffixes (those smaller than their successor) in lexicographic order.

    The suffixes are first ranked by their bytes up to the next S-type position. Remaining ties are resolved by
    comparing the sequences of these ranks.
    """
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type = np.repeat(
        data[run_ends] < data[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    positions = np.flatnonzero(is_s_type)
    gaps = np.diff(positions, append=len(data))
    symbols_per_key = (63 - len(positions).bit_length()) // _TYPED_BITS
    typed_symbols = np.append(
        2 * data.astype(np.int16) + 1, np.zeros(symbols_per_key, np.int16)
    )
    typed_symbols[positions] += 1

    ranking, depth = _SuffixRanking(len(positions)), 0
    while len(pending := np.flatnonzero(gaps[ranking.tied] >= depth)):
        key_starts = positions[ranking.tied[pending]] + depth
        keys = np.zeros(len(key_starts), np.int64)
        for offset in range(symbols_per_key):
            keys = keys << _TYPED_BITS | typed_symbols[offset:].take(key_starts)
        ranking.refine(keys, pending)
        depth += symbols_per_key
    return positions[ranking.complete()]


class _SuffixRanking:
    """A partial order of the suffixes of a sequence.

    ``ranks`` holds, for each suffix, the number of suffixes known to be smaller. ``tied`` lists the suffixes that
    share a rank, sorted by rank.
    """

    def __init__(self, size: int) -> None:
        # The trailing -1 is the sentinel rank of the empty suffix.
        self.ranks = np.append(np.zeros(size, np.int64), -1)
        self.tied = np.arange(size)

    def refine(
        self, keys: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Break ties by ``keys``, one per entry of ``tied[indices]``. ``indices`` must cover whole tie groups."""
        old_ranks = self.ranks.take(self.tied[indices])
        keys, order = _sort_with_indices(
            old_ranks << int(keys.max(initial=0)).bit_length() | keys
        )
        self.tied[indices] = suffixes = self.tied[indices].take(order)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        positions = np.arange(len(keys))
        positions += np.maximum.accumulate(old_ranks - positions)
        self.ranks[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1])
        still_tied = np.ones(len(self.tied), bool)
        still_tied[indices] = ~(is_group_start[:-1] & is_group_start[1:])
        self.tied = self.tied.compress(still_tied)

    def complete(self) -> np.ndarray:
        """Resolve ties by prefix doubling and return the suffix array. Tied suffixes must share their first symbol."""
        offset = 1
        while len(self.tied):
            self.refine(self.ranks.take(self.tied + offset, mode="clip") + 1)
            offset *= 2
        order = np.empty(len(self.ranks) - 1, np.int64)
        order[self.ranks[:-1]] = np.arange(len(order))
        return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``keys`` and their original indices.

    The indices are packed into the keys when they fit, because a plain sort is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
