"""Text shingling, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash value. Values shared by two sets cancel in the XOR of their
sketches, so its popcount measures only the symmetric difference and is most accurate for highly similar sets.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from linentrace.llm.flat import (
    lengths_to_offsets,
    flatten_bytes,
    ngram_hashes,
    mix64,
    split_words,
)

NUM_PERMUTATIONS = 252
SKETCH_BITS = 1024

# Maximum probability that two sets exactly at the similarity threshold share no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
_STDDEV_MARGIN = 5
# Number of shingles permuted at a time, chosen to fit in the CPU cache.
_CHUNK_SIZE = 512


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """

    def sorted_unique(hashes: np.ndarray) -> np.ndarray:
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    data, offsets = flatten_bytes(texts)
    words = split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_counts = np.diff(words.bounds)
    padding = (width - word_counts).clip(min=0) * (word_counts > 0)
    shingles = mix64(
        ngram_hashes(
            np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), width
        )
    )
    padded_ranges = pairwise(lengths_to_offsets(word_counts + padding).tolist())
    return [
        sorted_unique(shingles[start : max(start, end - width + 1)])
        for start, end in padded_ranges
    ]


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature per set, where each entry hashes a permutation's id with its minimum value."""
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    multipliers = mix64(permutation_ids).astype(np.uint32) | 1
    min_hashes = np.full(
        (len(sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row_mins, hashes in zip(min_hashes, sets, strict=True):
        elements = hashes.astype(np.uint32) | 1
        for start in range(0, len(elements), _CHUNK_SIZE):
            np.minimum(
                row_mins,
                np.einsum(
                    "i,j", multipliers, elements[start : start + _CHUNK_SIZE]
                ).min(axis=1),
                out=row_mins,
            )
    return mix64(permutation_ids << 32 | min_hashes)


def lsh_band_keys(signatures: np.ndarray, threshold: float) -> np.ndarray:
    """Return one key per LSH band, using the widest bands that meet the false negative limit at ``threshold``."""
    valid_widths = [
        width
        for width in range(1, NUM_PERMUTATIONS + 1)
        if (1 - threshold**width) ** (NUM_PERMUTATIONS // width)
        <= _MAX_FALSE_NEGATIVE_RATE
    ]
    width = max(valid_widths, default=1)
    return (
        signatures[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % width]
        .reshape(len(signatures), -1, width)
        .sum(axis=2)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature's values into ``SKETCH_BITS`` buckets and return the bit-packed parity of the counts."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parity = (
        np.bincount(
            bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
        ).astype(np.uint8)
        & 1
    )
    return np.packbits(parity).view(np.uint64).reshape(len(signatures), -1)


def estimate_similarities(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> np.ndarray:
    """Estimate the pairwise Jaccard similarities between two arrays of odd sketches."""
    hamming_distances = np.zeros((len(left_sketches), len(right_sketches)), np.uint16)
    for left, right in zip(left_sketches.T, right_sketches.T, strict=True):
        hamming_distances += np.bitwise_count(left[:, None] ^ right)
    symmetric_diff_sizes = (
        -SKETCH_BITS / 2 * np.log1p(-2 / SKETCH_BITS * np.arange(SKETCH_BITS // 2))
    )
    return (
        (1 - symmetric_diff_sizes / (2 * NUM_PERMUTATIONS))
        .clip(min=0)
        .take(hamming_distances, mode="clip")
    )


def similarity_lower_bound(threshold: float) -> float:
    """Return the lowest plausible estimate for a pair at ``threshold``, given sampling error and bit collisions."""
    load_factor = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    collision_variance = (
        SKETCH_BITS
        * (np.expm1(4 * load_factor) - 4 * load_factor)
        / (4 * NUM_PERMUTATIONS) ** 2
    )
    return threshold - _STDDEV_MARGIN * np.sqrt(
        threshold * (1 - threshold) / NUM_PERMUTATIONS + collision_variance
    )
