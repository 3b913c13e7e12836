"""Deduplicate long word sequences across documents using FM-indexes.

``passages`` co-locates identical sequences in one shard. The shard's passages are streamed through an FM-index of
their words to find the longest match in an earlier document starting at each word. Long matches are removed.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.llm.batches import MEGABYTE
from linentrace.llm.flat import factorize, split_words
from linentrace.llm.fm_index import FMIndex
from linentrace.llm.passages import (
    MAX_ANCHOR_GROUP_SIZE,
    ByteSpans,
    RepeatSpec,
    SymbolSequences,
    remove_repeats,
)


def remove_repeated_words(
    docs: DataFrame, length: int = 50, max_crowd: int = MAX_ANCHOR_GROUP_SIZE
) -> DataFrame:
    """Remove repeated word sequences, adding ``spans`` (removed UTF-8 byte ranges) and ``kept`` (remaining text).

    ``text`` is split on ASCII whitespace without normalisation. A word is removed if it is part of ``length``
    consecutive words that also occur in the original text of a document with a smaller ``doc_id``. Whitespace
    around a removed span is preserved.

    Null and empty texts produce an empty string and no spans. Repeats within a row or between rows with the same id
    are ignored. Rows with a null id are kept in full and never cause removals from other rows.
    Existing ``spans`` and ``kept`` columns are overwritten.
    """
    find_spans = partial(_find_matched_spans, length=length)
    deduplicated_df = remove_repeats(
        docs,
        RepeatSpec(
            length, _tokenize_words, find_spans, 2 * MEGABYTE, spares_first=True
        ),
        max_crowd,
    )
    return deduplicated_df.withColumn("kept", F.col("kept").cast("string"))


def _tokenize_words(data: np.ndarray, bounds: np.ndarray) -> SymbolSequences:
    words = split_words(data, bounds)
    return SymbolSequences(
        words.hashes(),
        words.bounds,
        lambda starts, stops: (words.starts[starts], words.ends[stops - 1]),
    )


def _find_matched_spans(
    data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, length: int
) -> ByteSpans:
    words = split_words(data, bounds)
    symbols, vocabulary = factorize(words.spelled())
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    match_lengths = FMIndex(
        symbols, words.bounds, doc_ranks, len(vocabulary)
    ).matching_statistics(symbols, words.bounds, doc_ranks)
    # Skip matches shorter than the previous one, since they are just suffixes of it.
    match_starts = np.flatnonzero(
        (match_lengths >= length) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    return (
        words.starts[match_starts],
        words.ends[match_starts + match_lengths[match_starts] - 1],
    )
