"""Brute-force reference implementations of the exact operators, over lists of (doc_id, text) tuples."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby


def kept_bytes(rows: list[tuple], length: int) -> dict[int, tuple[bytes, int]]:
    """Map each doc ID to the bytes not covered by any repeated window and the number of removed spans."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts.values()
        for i in range(len(text) - length + 1)
    )
    result = {}
    for doc_id, text in texts.items():
        mask = _build_coverage_mask(
            len(text),
            length,
            lambda i, text=text: window_counts[hash(text[i : i + length])] > 1,
        )
        retained = bytes(
            byte for byte, is_removed in zip(text, mask, strict=True) if not is_removed
        )
        result[doc_id] = retained, sum(is_removed for is_removed, _ in groupby(mask))
    return result


def kept_words(rows: list[tuple], length: int) -> dict[int, list[bytes]]:
    """Map each doc ID to the words not covered by any window that also occurs in a document with a smaller ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        windows = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        mask = _build_coverage_mask(
            len(words), length, lambda i, windows=windows: windows[i] in seen
        )
        result[doc_id] = [
            word for word, is_removed in zip(words, mask, strict=True) if not is_removed
        ]
        seen.update(windows)
    return result


def deduplicate_lines(rows: list[tuple], threshold: str) -> dict[int, str | None]:
    """Map each doc ID to its text after removing lines that are near duplicates of an earlier line."""
    lines = [
        (doc_id, line)
        for doc_id, text in sorted(rows)
        for line in (text or "").split("\n")
    ]
    duplicate_indices = {
        j
        for _, j in _find_similar_pairs(
            [set(line.lower().encode().split()) for _, line in lines], threshold
        )
    }
    retained_lines = defaultdict(list)
    for i, (doc_id, line) in enumerate(lines):
        retained_lines[doc_id] += [] if i in duplicate_indices else [line]
    return {doc_id: text and "\n".join(retained_lines[doc_id]) for doc_id, text in rows}


def find_connected_components(
    rows: list[tuple], shingle_size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Map each doc ID to its shingle count and the smallest ID in its connected component."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
                if words
            }
        )
    labels = list(ids)
    for i, j in _find_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return dict(zip(ids, zip(map(len, shingle_sets), labels, strict=True), strict=True))


def _build_coverage_mask(size: int, length: int, is_repeat_start) -> list[bool]:
    mask, span_end = [], 0
    for i in range(size):
        span_end = i + length if i + length <= size and is_repeat_start(i) else span_end
        mask.append(i < span_end)
    return mask


def _find_similar_pairs(sets: list[set], threshold: str):
    """Yield index pairs (i, j), i < j, whose sets overlap with a Jaccard similarity of at least ``threshold``."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    inverted_index = defaultdict(list)
    for j, elements in enumerate(sets):
        overlaps = Counter()
        for element in elements:
            overlaps.update(inverted_index[element])
            inverted_index[element].append(j)
        for i, overlap in overlaps.items():
            if (
                overlap * denominator
                >= (len(elements) + len(sets[i]) - overlap) * numerator
            ):
                yield i, j
