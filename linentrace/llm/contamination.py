"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

Each benchmark item's rare word n-grams serve as its seeds. The corpus scan uses a bounded-size Bloom filter of all
seeds to extract only the passages around candidate hits. Passages are joined to items on seed, and each pair is
scored by word-level Smith-Waterman alignment. Words are lowercased runs of letters and digits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.llm.batches import MEGABYTE, ColumnBatch, map_rows
from linentrace.llm.documents import (
    DOCUMENT,
    select_versioned_docs,
    stash,
    join_doc_results,
)
from linentrace.llm.flat import (
    lengths_to_offsets,
    classify_bytes,
    flatten_bytes,
    flatten_lists,
    ngram_hashes,
    find_sequence_indices,
    concat_ranges,
    to_list_array,
    words_from_mask,
)
from linentrace.operators.keyed import aggregate_by_key

# Alignment scores for a matching word, a substituted word, and an inserted or deleted word.
MATCH, MISMATCH, GAP = 2, -1, -1

# Number of hash buckets for word counts, enough to distinguish common words from rare ones.
_WORD_BUCKETS = 1 << 14
# Fraction of an item's n-grams that are eligible as seeds, rarest first by word frequency.
_SEED_FRACTION = 0.75
# The Bloom filter has at most 2**21 8-byte cells. The 6-bit hash fields at these shifts select the bits a seed sets.
_MAX_BLOOM_INDEX_BITS = 21
_BLOOM_BIT_SHIFTS = (0, 6, 12)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    sure_words: int = 13,
    min_words: int = 5,
    seed_words: int = 3,
    max_sharing_items: int = 20,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that leaked into it.

    The output columns are ``doc_id``, ``version``, ``item_id``, ``score`` and ``end_word``, the word offset in the
    document at which the match ends. ``score`` is the best alignment score divided by that of an exact copy.
    An item counts as leaked if its alignment scores at least as much as matching a ``threshold`` fraction of its
    non-template words or ``sure_words`` of them, whichever is fewer. The cutoff is never below ``min_words``
    words, because shorter matches occur by chance.

    N-grams of ``seed_words`` words that occur in more than ``max_sharing_items`` items are treated as template
    text, such as a shared instruction or a prompt with placeholders. Items are aligned in full, but all template
    words combined weigh less than one non-template word, and a copy may omit them. If an item has fewer than
    ``min_words`` non-template words, all of its words count as non-template. Items with identical words are
    deduplicated and reported under their smallest id.
    """
    items = _prepare_benchmark_items(
        benchmark,
        _word_frequencies(docs),
        seed_words,
        max(min_words, seed_words),
        max_sharing_items,
    )
    n_seeds, max_item_length = (
        items.agg(F.sum(F.size("seeds")), F.max(F.size("item"))).fillna(0).first()
    )
    seeds = items.select("item_key", F.explode("seeds").alias("seed"))
    extract_passages = partial(
        _extract_candidate_passages,
        cells=_build_seed_bloom_filter(seeds, n_seeds),
        seed_words=seed_words,
        reach=2 * max_item_length,
    )
    passages = map_rows(
        select_versioned_docs(docs).withColumn("text", F.make_valid_utf8("text")),
        extract_passages,
        "doc_id long, version long, start long, passage array<long>, seeds array<long>, places array<int>",
    )
    alignments = _align_pairs(stash(passages, "passages"), seeds, items)
    required_words = F.greatest(
        F.least(F.col("n_own") * threshold, F.lit(sure_words)), F.lit(min_words)
    )
    best_match = F.max(F.struct("score", "end_word")).alias("best")
    leaks = (
        alignments.filter(F.col("points") >= MATCH * required_words)
        .groupBy(*DOCUMENT, "item_key")
        .agg(best_match)
    )
    return leaks.join(items.select("item_key", "item_id"), "item_key").select(
        *DOCUMENT, "item_id", "best.*"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, the leaked item count ``n_items``, and the ``item_id`` and ``score`` of the best match.

    ``options`` are passed to ``find_leaks``. Ties are broken by the smallest item id. Clean documents get a null
    ``item_id`` and a score of 0; null or empty texts are always clean, as is every document if the benchmark is
    empty. Each row is evaluated on its own text, regardless of its id. Existing columns with these names are replaced.
    """
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy(*DOCUMENT)
    doc_results = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("score"), "item_id")).alias("item_id"),
        F.max("score").alias("score"),
    )
    flagged = join_doc_results(docs, stash(doc_results, "leaks")).fillna(
        0, ["n_items", "score"]
    )
    return flagged.withColumn("contaminated", F.col("n_items") > 0)


def smith_waterman(
    passages: pa.Array, items: pa.Array, weights: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its end offset in the passage for each pair of non-empty word lists.

    ``weights`` holds a positive integer score multiplier per item word. Deleting a word that weighs less than the
    item's maximum is free, and a word inserted by the passage takes the lower weight of the adjacent item words.

    The computation is vectorized across pairs, one item word per step. Gaps within a row are resolved with a running
    maximum: once the gap cost from the start of the row is added, the best cell so far is the best start for a gap.
    """
    item_words, item_offsets = flatten_lists(items)
    word_weights = (
        np.ones(len(item_words), np.int64)
        if weights is None
        else flatten_lists(weights)[0]
    )
    max_weights = np.repeat(
        np.maximum.reduceat(word_weights, item_offsets[:-1]), np.diff(item_offsets)
    )
    next_weights = np.roll(word_weights, -1)
    next_weights[item_offsets[1:] - 1] = word_weights[item_offsets[1:] - 1]
    deletion_scores = GAP * word_weights * (word_weights == max_weights)
    insertion_scores = GAP * np.minimum(word_weights, next_weights)
    scoring_table = np.stack(
        [
            item_words,
            MATCH * word_weights,
            MISMATCH * word_weights,
            deletion_scores,
            insertion_scores,
        ]
    )

    longest_first = np.argsort(-np.diff(item_offsets), kind="stable")
    item_starts = item_offsets[longest_first]
    item_lengths = np.diff(item_offsets)[longest_first]
    words, offsets = flatten_lists(passages.take(longest_first))
    lengths = np.diff(offsets)
    positions = concat_ranges(1, lengths)
    # Baselines differ by more than any alignment score plus gap costs, so the running maximum never crosses pairs.
    baselines = np.repeat(
        np.arange(len(lengths))
        * word_weights.max()
        * (MATCH * item_lengths[0] - GAP * positions.max()),
        lengths,
    )
    row, best = np.zeros((2, len(words)), np.int64)
    for step in range(item_lengths[0]):
        n_active = np.count_nonzero(item_lengths > step)
        width = offsets[n_active]
        item_word, match, mismatch, deletion, insertion = np.repeat(
            scoring_table[:, item_starts[:n_active] + step], lengths[:n_active], axis=1
        )
        diagonal = np.roll(row[:width], 1)
        diagonal[offsets[:n_active]] = 0
        row = np.maximum(
            diagonal + np.where(words[:width] == item_word, match, mismatch),
            row[:width] + deletion,
        ).clip(min=0)
        gap_offsets = baselines[:width] - insertion * positions[:width]
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        np.maximum(best[:width], row, out=best[:width])
    scores = np.maximum.reduceat(best, offsets[:-1])
    ends = np.maximum.reduceat(
        positions * (best == np.repeat(scores, lengths)), offsets[:-1]
    )
    input_order = np.argsort(longest_first)
    return scores[input_order], ends[input_order]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = words_from_mask(classify_bytes(data, str.isalnum).view(bool), data, offsets)
    return words.hashes(), words.bounds


def _word_bucket(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _word_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the words in each hash bucket across the whole corpus."""

    def count_words(batch: pa.RecordBatch) -> ColumnBatch:
        counts = np.bincount(_word_bucket(_hash_words(batch["text"])[0]))
        return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_rows(
        docs.select(F.make_valid_utf8("text").alias("text")),
        count_words,
        "bucket long, n long",
        2 * MEGABYTE,
    )
    return _to_dense_array(partial_counts.groupBy("bucket").sum("n"), _WORD_BUCKETS)


def _to_dense_array(entries: DataFrame, size: int) -> np.ndarray:
    """Collect (index, value) rows into a dense array of length ``size``."""
    indices, values = entries.toArrow().columns
    array = np.zeros(size, np.int64)
    array[indices.to_numpy()] = values.to_numpy()
    return array


def _prepare_benchmark_items(
    benchmark: DataFrame,
    frequencies: np.ndarray,
    seed_words: int,
    min_words: int,
    max_sharing_items: int,
) -> DataFrame:
    """Return key, id, word hashes (``item``), ``weights`` and ``seeds`` per distinct item of at least ``min_words``."""

    def tokenize(batch: pa.RecordBatch) -> ColumnBatch:
        words, offsets = _hash_words(batch["text"])
        ngrams = [
            ngram_hashes(item, seed_words).view(np.int64)
            for item in np.split(words, offsets[1:-1])
        ]
        return {
            "item_id": batch["item_id"],
            "item": to_list_array(words.view(np.int64), offsets),
            "grams": ngrams,
        }

    def non_template_mask(item: np.ndarray, template: np.ndarray) -> np.ndarray:
        mask = ~np.convolve(
            np.isin(ngram_hashes(item, seed_words), template), np.ones(seed_words, bool)
        )
        return mask if np.count_nonzero(mask) >= min_words else np.ones_like(mask)

    def select_seeds(item: np.ndarray, is_non_template: np.ndarray) -> np.ndarray:
        """Select the rarest non-template n-grams, plus all that mix template and non-template words.

        The mixed n-grams may be the only ones that cover a short placeholder value.
        """
        n_non_template = np.convolve(is_non_template, np.ones(seed_words, int), "valid")
        log_frequency = np.convolve(
            np.log1p(frequencies[_word_bucket(item)]), np.ones(seed_words), "valid"
        ).round(6)
        is_seed = n_non_template > 0
        is_template_free = n_non_template == seed_words
        if is_template_free.any():
            is_seed[is_template_free] = log_frequency[is_template_free] <= np.quantile(
                log_frequency[is_template_free], _SEED_FRACTION
            )
        return np.unique(ngram_hashes(item, seed_words)[is_seed])

    def add_weights_and_seeds(batch: pa.RecordBatch) -> ColumnBatch:
        flattened = (flatten_lists(batch[name]) for name in ("item", "template"))
        items, templates = (
            np.split(hashes.view(np.uint64), offsets[1:-1])
            for hashes, offsets in flattened
        )
        masks = list(map(non_template_mask, items, templates))
        return {name: batch[name] for name in ("item_key", "item_id", "item")} | {
            "weights": [1 + mask * np.count_nonzero(~mask) for mask in masks],
            "seeds": [
                ngrams.view(np.int64) for ngrams in map(select_seeds, items, masks)
            ],
        }

    item_schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item array<long>"
    texts = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    tokenized = map_rows(texts, tokenize, f"{item_schema}, grams array<long>").filter(
        F.size("item") >= min_words
    )
    grouped_items = tokenized.groupBy(
        F.xxhash64("item").alias("item_key"), "item", "grams"
    )
    distinct_items = stash(
        grouped_items.agg(F.min("item_id").alias("item_id")), "items"
    )
    ngrams = distinct_items.select(
        "item_key", F.explode(F.array_distinct("grams")).alias("gram")
    )
    common_ngrams = aggregate_by_key(ngrams, ["gram"], F.count("*").alias("n")).filter(
        F.col("n") > max_sharing_items
    )
    templates = (
        ngrams.join(common_ngrams, "gram")
        .groupBy("item_key")
        .agg(F.collect_list("gram").alias("template"))
    )
    items_with_templates = distinct_items.drop("grams").join(
        templates, "item_key", "left"
    )
    return stash(
        map_rows(
            items_with_templates,
            add_weights_and_seeds,
            f"item_key long, {item_schema}, weights array<long>, seeds array<long>",
        ),
        "items",
    )


def _build_seed_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter indexed by each seed's leading bits. Saturation costs time, but not recall."""
    index_bits = min(n_seeds.bit_length() + 4, _MAX_BLOOM_INDEX_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    cells = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(bitmask)
    )
    return _to_dense_array(cells, 1 << index_bits).view(np.uint64)


def _extract_candidate_passages(
    batch: pa.RecordBatch, cells: np.ndarray, seed_words: int, reach: int
) -> ColumnBatch:
    """Extract the passages within ``reach`` words of Bloom filter hits, with the hit n-grams and their positions."""
    words, offsets = _hash_words(batch["text"])
    ngrams = ngram_hashes(words, seed_words)
    ngram_cells = cells.take((ngrams >> (65 - len(cells).bit_length())).view(np.int64))
    hits = np.flatnonzero(ngram_cells)
    for shift in _BLOOM_BIT_SHIFTS:
        hits = hits[ngram_cells[hits] >> (ngrams[hits] >> shift & 63) & 1 == 1]

    doc_indices = find_sequence_indices(hits, offsets)
    window_starts = np.maximum(hits - reach, offsets[doc_indices])
    window_ends = np.minimum(hits + reach, offsets[doc_indices + 1])
    is_passage_start = window_starts >= np.append(0, window_ends)[:-1]
    starts = window_starts[is_passage_start]
    ends = window_ends[np.roll(is_passage_start, -1)]
    hit_offsets = np.append(np.flatnonzero(is_passage_start), len(hits))
    return {
        "doc_id": batch["doc_id"].take(doc_indices[is_passage_start]),
        "version": batch["version"].take(doc_indices[is_passage_start]),
        "start": starts - offsets[doc_indices[is_passage_start]],
        "passage": to_list_array(
            words.view(np.int64)[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ),
        "seeds": to_list_array(ngrams[hits].view(np.int64), hit_offsets),
        "places": to_list_array(
            hits - np.repeat(starts, np.diff(hit_offsets)), hit_offsets
        ),
    }


def _align_pairs(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Align each passage with every item it shares a seed with, within two item lengths of the shared seeds.

    ``points`` is the alignment score, scaled so that each of the item's ``n_own`` non-template words has weight 1.
    """

    def align_batch(batch: pa.RecordBatch) -> ColumnBatch:
        raw_scores, ends = smith_waterman(
            batch["passage"], batch["item"], batch["weights"]
        )
        weights, offsets = flatten_lists(batch["weights"])
        non_template_weight = np.maximum.reduceat(weights, offsets[:-1])
        results = {
            "points": raw_scores / non_template_weight,
            "score": raw_scores / (MATCH * np.add.reduceat(weights, offsets[:-1])),
            "end_word": batch["start"].to_numpy() + ends,
            "n_own": np.add.reduceat(
                weights == np.repeat(non_template_weight, np.diff(offsets)),
                offsets[:-1],
            ),
        }
        return {
            name: batch[name] for name in ("doc_id", "version", "item_key")
        } | results

    passages = passages.withColumn("passage_key", F.xxhash64(*DOCUMENT, "start"))
    hits = passages.select(
        "passage_key", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place")
    )
    hit_range_aggs = F.min("place").alias("first"), F.max("place").alias("last")
    pairs = aggregate_by_key(
        hits.join(seeds, "seed"), ["passage_key", "item_key"], *hit_range_aggs
    )
    pairs = pairs.join(items.select("item_key", "item", "weights"), "item_key").join(
        passages, "passage_key"
    )
    margin = 2 * F.size("item")
    slice_offset = F.greatest(F.col("first") - margin, F.lit(0))
    trimmed_pairs = pairs.select(
        *DOCUMENT,
        "item_key",
        "item",
        "weights",
        (F.col("start") + slice_offset).alias("start"),
        F.slice(
            "passage", slice_offset + 1, F.col("last") + margin - slice_offset
        ).alias("passage"),
    )
    schema = "doc_id long, version long, item_key long, points double, score double, end_word long, n_own long"
    return map_rows(trimmed_pairs, align_batch, schema)
