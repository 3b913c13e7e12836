"""Repeated passage removal that partitions a corpus into small shards, co-locating identical windows.

A window's anchor (its minimizer) is the smallest hash among its n-grams, so identical windows have the same anchor.
Consecutive windows with the same anchor form a chunk, and chunks are partitioned by anchor. Most chunks are never
shuffled: a chunk whose anchor occurs only once contains no repeats, and only the first of several identical chunks
is searched. Chunks with a skewed anchor are split again using longer n-grams, and finally using whole windows.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.functions.evaluation import bind_once
from linentrace.llm.batches import MEGABYTE, ColumnBatch, map_groups, map_rows
from linentrace.llm.documents import (
    DOCUMENT,
    hint_shuffle_hash,
    select_comparable_docs,
    stash,
    temporary_stash,
    join_doc_results,
)
from linentrace.llm.flat import (
    flatten_bytes,
    ngram_hashes,
    find_sequence_indices,
    concat_ranges,
    rolling_reduce,
)
from linentrace.operators.keyed import aggregate_by_key

# Maximum number of chunks that a single anchor contributes to a shard.
MAX_ANCHOR_GROUP_SIZE = 512

# Anchor n-gram length for each pass, as a fraction of the window length.
_NGRAM_FRACTIONS = (1 / 4, 7 / 8, 1)
_CHUNK_KEY = [*DOCUMENT, "offset"]
_SPAN_COLUMNS = [*DOCUMENT, "start", "end"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_LOCATION_SCHEMA = (
    "doc_id long, version long, offset int, start int, end int, anchor long, recurs boolean, "
    "digest_high long, digest_low long"
)

ByteSpans = tuple[np.ndarray, np.ndarray]


class SymbolSequences(NamedTuple):
    """Texts encoded as sequences of unsigned integers. ``locate`` maps symbol ranges to byte spans."""

    values: np.ndarray
    bounds: np.ndarray
    locate: Callable[[np.ndarray, np.ndarray], ByteSpans]


class RepeatSpec(NamedTuple):
    """Configuration that defines a repeat and how to search a shard for repeats.

    ``symbols`` tokenizes flattened texts, and a window is ``length`` consecutive symbols. ``search`` takes about
    ``shard_bytes`` of flattened chunks with their ``doc_id`` values and returns the spans to remove. If
    ``spares_first`` is set, a repeat is kept in the document with the smallest id.
    """

    length: int
    symbols: Callable[[np.ndarray, np.ndarray], SymbolSequences]
    search: Callable[[np.ndarray, np.ndarray, np.ndarray], ByteSpans]
    shard_bytes: int
    spares_first: bool


def remove_repeats(
    docs: DataFrame, repeats: RepeatSpec, max_group_size: int
) -> DataFrame:
    """Add ``spans`` (maximal removed byte ranges, as ``start`` and ``end``) and ``kept`` (the remaining bytes)."""
    if repeats.length < 2:
        raise ValueError("a window needs at least two symbols")
    texts = select_comparable_docs(docs).select(
        *DOCUMENT, F.lit(0).alias("offset"), F.col("text").cast("binary").alias("data")
    )
    duplicate_spans, chunks_to_search = [], []
    for fraction in _NGRAM_FRACTIONS:
        locations = _find_shared_chunks(
            texts, repeats, max(1, int(repeats.length * fraction))
        )
        is_first_doc = F.col("doc_id") == F.col("first_doc_id")
        if repeats.spares_first:
            is_duplicate = ~is_first_doc
            is_representative = is_first_doc
        else:
            is_duplicate = F.col("n_copies") > 1
            is_representative = is_first_doc & (
                F.col("start") == F.col("example_start")
            )
        duplicate_spans.append(locations.filter(is_duplicate).select(_SPAN_COLUMNS))
        chunks = _attach_chunk_bytes(
            locations.filter(F.col("contested") & is_representative), texts
        )
        is_skewed = (F.col("crowd") > max_group_size) & F.lit(fraction < 1)
        chunks_to_search.append(chunks.filter(~is_skewed).drop("crowd"))
        texts = chunks.filter(is_skewed).select(texts.columns)
        if texts.isEmpty():
            break

    matched_spans = map_groups(
        reduce(DataFrame.unionByName, chunks_to_search),
        "anchor",
        partial(_search_shard, repeats=repeats),
        "doc_id long, version long, start int, end int",
        repeats.shard_bytes,
    )
    spans = stash(
        _merge_spans(reduce(DataFrame.unionByName, duplicate_spans, matched_spans)),
        "spans",
    )
    with_spans = join_doc_results(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.withColumn(
        "kept",
        _remove_spans(F.coalesce("text", F.lit("")).cast("binary"), F.col("spans")),
    )


def _find_shared_chunks(texts: DataFrame, repeats: RepeatSpec, gram: int) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once.

    A chunk is ``contested`` if its anchor recurs within a chunk or in a chunk with different content. ``n_copies``
    counts the identical chunks, ``first_doc_id`` is the smallest document id among them, and ``example_start`` is
    the start offset of one copy in that document.
    """
    needs_search = (
        F.bool_or("recurs") | (F.min("digest_high") != F.max("digest_high"))
    ).alias("contested")
    with temporary_stash(
        map_rows(
            texts,
            partial(_split_into_chunks, repeats=repeats, gram=gram),
            _CHUNK_LOCATION_SCHEMA,
            MEGABYTE // 4,
        )
    ) as locations:
        repeated_anchors = aggregate_by_key(
            locations, ["anchor"], F.count("*").alias("n"), needs_search
        ).filter("n > 1 OR contested")
        shared_chunks = stash(
            locations.join(repeated_anchors.drop("n"), "anchor"), "shared-places"
        )
    first_occurrence_aggs = F.min("doc_id").alias("first_doc_id"), F.min_by(
        "start", "doc_id"
    ).alias("example_start")
    digest_stats = aggregate_by_key(
        shared_chunks,
        _DIGEST_COLUMNS,
        F.count("*").alias("n_copies"),
        *first_occurrence_aggs
    )
    return stash(shared_chunks.join(digest_stats, _DIGEST_COLUMNS), "shared-places")


def _attach_chunk_bytes(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each chunk in ``locations`` as a text row, with its ``anchor`` and chunks per anchor (``crowd``)."""
    with_counts = locations.join(
        aggregate_by_key(locations, ["anchor"], F.count("*").alias("crowd")), "anchor"
    )
    locations_by_text = with_counts.groupBy(_CHUNK_KEY).agg(
        F.collect_set(F.struct("start", "end", "anchor", "crowd")).alias("places")
    )

    def extract_chunk(location: Column) -> Column:
        data = F.substring(
            "data",
            location["start"] - F.col("offset") + 1,
            location["end"] - location["start"],
        )
        return F.struct(
            location["start"].alias("offset"),
            data.alias("data"),
            location["anchor"],
            location["crowd"],
        )

    chunks = texts.join(hint_shuffle_hash(locations_by_text), _CHUNK_KEY).select(
        *DOCUMENT, F.inline(F.transform("places", extract_chunk))
    )
    return stash(chunks, "pieces")


def _split_into_chunks(
    batch: pa.RecordBatch, repeats: RepeatSpec, gram: int
) -> ColumnBatch:
    data, byte_offsets = flatten_bytes(batch["data"])
    values, offsets, to_byte_spans = repeats.symbols(data, byte_offsets)
    window_length = repeats.length
    gram_hashes = ngram_hashes(values, gram)
    anchors = rolling_reduce(
        gram_hashes,
        window_length - gram + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    past_last_window = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = find_sequence_indices(boundaries[:-1], offsets)

    # Periodic text can keep the same anchor indefinitely, so cap each chunk at window_length windows.
    n_chunks = np.where(
        boundaries[:-1] < past_last_window[row_indices],
        -(-np.diff(boundaries) // window_length),
        0,
    )
    row_indices = np.repeat(row_indices, n_chunks)
    starts = np.repeat(boundaries[:-1], n_chunks) + window_length * concat_ranges(
        0, n_chunks
    )
    ends = (
        np.minimum(starts + window_length, np.repeat(boundaries[1:], n_chunks))
        + window_length
        - 1
    )
    contents = map(
        memoryview(values).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64)
    # If a window starts with its anchor and is not the last in its chunk, the anchor must recur in the next window.
    leading_anchor_positions = np.flatnonzero(gram_hashes[: len(anchors)] == anchors)
    return _to_document_spans(batch, byte_offsets, to_byte_spans(starts, ends)) | {
        "offset": batch["offset"].take(row_indices),
        "anchor": anchors[starts].view(np.int64),
        "recurs": np.searchsorted(leading_anchor_positions, starts)
        < np.searchsorted(leading_anchor_positions, ends - window_length),
        "digest_high": digests[::2],
        "digest_low": digests[1::2],
    }


def _search_shard(batch: pa.RecordBatch, repeats: RepeatSpec) -> ColumnBatch:
    data, offsets = flatten_bytes(batch["data"])
    return _to_document_spans(
        batch, offsets, repeats.search(data, offsets, batch["doc_id"].to_numpy())
    )


def _to_document_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, spans: ByteSpans
) -> dict:
    """Convert spans over the flattened bytes of ``batch`` to spans relative to their source documents."""
    starts, ends = spans
    row_indices = find_sequence_indices(starts, offsets)
    shift = batch["offset"].to_numpy()[row_indices] - offsets[row_indices]
    return {name: batch[name].take(row_indices) for name in DOCUMENT} | {
        "start": starts + shift,
        "end": ends + shift,
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted ``spans`` array per document."""
    window_spec = Window.partitionBy(DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    runs = with_gaps.withColumn(
        "run", F.count_if("after_gap").over(window_spec)
    ).groupBy(*DOCUMENT, "run")
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(DOCUMENT).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``. ``array_join`` needs strings; the casts preserve the bytes."""

    def concat_remaining(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    return bind_once(data, concat_remaining)
