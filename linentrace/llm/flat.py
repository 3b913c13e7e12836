"""Vectorized operations on flattened sequences: text as bytes, code points, words and hashed n-grams.

Sequence ``i`` of a flat array is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sequence_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of numeric ``lists`` and their offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of ``flatten_bytes``. ``offsets`` are in bytes regardless of dtype."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning zero-based codes and the distinct values they index."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def build_hash_table(keys: np.ndarray) -> np.ndarray:
    """Map hash slots to positions in the 64-bit ``keys``. Empty slots hold 0 and collisions hold -1."""
    table = np.zeros(16 << len(keys).bit_length(), np.int32)
    slots = _hash_slots(keys, table)
    positions = np.arange(len(keys))
    table[slots] = positions
    table[slots[table[slots] != positions]] = -1
    return table


def lookup_sorted_keys(
    keys: np.ndarray, table: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Locate ``queries`` in the sorted ``keys`` using ``build_hash_table(keys)``. Misses get an arbitrary position."""
    positions = table.take(_hash_slots(queries, table)).astype(np.intp)
    collisions = np.flatnonzero(positions < 0)
    positions[collisions] = np.searchsorted(keys[:-1], queries[collisions])
    return positions


def _hash_slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    slots = keys.view(np.uint64) * _HASH_MULTIPLIER
    slots >>= 65 - len(table).bit_length()
    return slots.view(np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 starting at each element of ``data`` and at its end, padding with zeros."""
    return np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=(data.itemsize,)
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def translate(code_points: np.ndarray, map_char: Callable[[str], int]) -> np.ndarray:
    """Apply ``map_char`` to each code point via a lookup table, calling it once per distinct character."""
    non_ascii = pc.unique(code_points[code_points >= 128]).to_numpy()
    table = np.zeros(non_ascii.max(initial=127) + 1, np.uint32)
    alphabet = [*range(128), *non_ascii.tolist()]
    table[alphabet] = [map_char(chr(code_point)) for code_point in alphabet]
    return table.take(code_points)


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each byte of valid UTF-8 with the class of its character. Classes must be below 256."""
    ascii_table = bytes(classify_char(chr(byte)) for byte in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    classes[non_ascii] = translate(decode_code_points(data[non_ascii]), classify_char)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for shift in (32, 29):
        values = values ^ (values >> shift)
        values *= _HASH_MULTIPLIER
    return values ^ (values >> 32)


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes.

    ``combine(left, right, step)`` merges the results of two windows that start ``step`` apart and may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of ``width`` symbols."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        combined = left * pow(_HASH_MULTIPLIER, step, 1 << 64)
        combined += right
        return combined

    return rolling_reduce(
        np.multiply(symbols, _HASH_MULTIPLIER, dtype=np.uint64), width, combine_hashes
    )


class Words(NamedTuple):
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (chunks[positions] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * _HASH_MULTIPLIER
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        positions = self.starts[word_idx] + 8 * concat_ranges(1, n_extra_chunks)
        hashes[long_words] += np.add.reduceat(
            hash_chunks(positions, self.ends[word_idx] - positions),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def words_from_mask(
    word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Words:
    """Extract words as maximal runs of bytes selected by ``word_mask``, never crossing a text boundary."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts on ASCII whitespace: space and the five control characters from tab to carriage return."""
    return words_from_mask(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), data, offsets
    )
