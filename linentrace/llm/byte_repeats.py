"""Exact substring deduplication with suffix arrays: remove every long byte string that occurs more than once.

The ``passages`` module routes identical substrings to the same shard. They are adjacent in that shard's suffix
array, so duplicates are the runs of entries whose longest common prefix (LCP) is at least the window length.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from linentrace.llm.batches import MEGABYTE
from linentrace.llm.flat import concat_ranges
from linentrace.llm.passages import (
    MAX_ANCHOR_GROUP_SIZE,
    ByteSpans,
    RepeatSpec,
    SymbolSequences,
    remove_repeats,
)
from linentrace.llm.suffixes import compute_lcp_array, build_suffix_array_two_stage


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, max_crowd: int = MAX_ANCHOR_GROUP_SIZE
) -> DataFrame:
    """Add the ``spans`` removed from the UTF-8 bytes of ``text``, and the remaining bytes as ``kept``.

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs at another position, in
    the same row or a different one. All occurrences are removed, including the first. Substrings never cross rows
    and are matched against the original input. A span may split a multi-byte character, so ``kept`` is binary.

    Null and empty texts yield no bytes and no spans. Duplicate rows are treated like any other repeat. Rows with
    a null id keep all their bytes and do not affect other rows. Existing columns with these names are replaced.
    """
    find_spans = partial(_find_repeated_spans, length=length)
    return remove_repeats(
        docs,
        RepeatSpec(
            length, _byte_symbols, find_spans, MEGABYTE // 8, spares_first=False
        ),
        max_crowd,
    )


def _byte_symbols(data: np.ndarray, offsets: np.ndarray) -> SymbolSequences:
    return SymbolSequences(data, offsets, lambda starts, ends: (starts, ends))


def _find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, _doc_ids: np.ndarray, length: int
) -> ByteSpans:
    suffix_array = build_suffix_array_two_stage(data)
    window_group_ids = np.cumsum(compute_lcp_array(data, suffix_array) < length)
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[
        concat_ranges(offsets[:-1], (np.diff(offsets) - length + 1).clip(min=0))
    ] = True
    valid_entries = np.flatnonzero(is_valid_start[suffix_array])
    duplicates = np.flatnonzero(np.diff(window_group_ids[valid_entries]) == 0)

    is_repeat_start = np.zeros(len(data), bool)
    is_repeat_start[suffix_array[valid_entries[duplicates]]] = is_repeat_start[
        suffix_array[valid_entries[duplicates + 1]]
    ] = True
    run_edges = np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
    return run_edges[::2], run_edges[1::2] - 1 + length
