"""Language identification with one interpolated Kneser-Ney character model per language.

Training counts the character n-grams of all labelled texts in a single aggregation and estimates every order from
the full counts. The lower orders and the most frequent highest-order n-grams are shipped to every task as sorted
hash arrays. Each text is assigned the language with the lowest per-character cross-entropy, and is rejected if that
value exceeds a threshold calibrated on holdout texts of the language.
"""

import unicodedata
from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.llm.batches import MEGABYTE, ColumnBatch, map_column, map_rows
from linentrace.llm.documents import stash, with_struct_fields
from linentrace.llm.flat import (
    lengths_to_offsets,
    decode_code_points,
    flatten_bytes,
    ngram_hashes,
    mix64,
    factorize,
    to_binary_array,
    translate,
)
from linentrace.operators.keyed import aggregate_by_key

UNDETERMINED = "und"

# Reserved symbols: padding before a text, and a word break that replaces each run of non-word characters.
_PADDING, _BREAK = 0, 1
# Added to the symbols of combining marks, which are part of words but do not count as letters.
_COMBINING_MARK_OFFSET = 1 << 21
_DISCOUNT = 0.75
# Alphabet size of the uniform distribution that the lowest order backs off to.
_ALPHABET_SIZE = 1 << 16
# One in this many labelled texts is held out for calibration.
_HOLDOUT_MODULUS = 10
# Text length in characters at which sampling noise affects cross-entropy as much as writing style does.
_MIN_STABLE_LENGTH = 100
# Minimum tolerance in bits per character, which guards against a small, homogeneous calibration set.
_MIN_TOLERANCE = 1.0


class _HashLookup(NamedTuple):
    """Lookup table from sorted ``hashes`` to numeric ``values``."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, queries: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(queries), default)
        positions = np.searchsorted(self.hashes[:-1], queries)
        return np.where(
            self.hashes[positions] == queries, self.values[positions], default
        )


class _NgramOrder(NamedTuple):
    """One model order: discounted n-gram probabilities (``grams``) and per-context backoff weights (``reserves``)."""

    grams: _HashLookup
    reserves: _HashLookup


class LanguageModels(NamedTuple):
    """Per-language n-gram orders (unigrams first) and median bits per character, plus the rejection tolerance."""

    order: int
    orders: dict[str, list[_NgramOrder]]
    usual_bits: dict[str, float]
    tolerance: float


def fit_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    false_rejection_rate: float = 0.002,
) -> LanguageModels:
    """Fit one model per language on the rows that have a non-null ``lang`` and a ``text`` containing words.

    All texts are counted, including duplicates. Context totals and lower orders are computed before pruning, and
    only the highest order is pruned: ``max_grams`` is split evenly across languages, each keeps its most frequent
    n-grams, and the pruned probability mass goes to the lower orders. The tolerance is calibrated so that about
    ``false_rejection_rate`` of the holdout texts would be rejected.
    """
    samples = labelled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        (F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0).alias("held_back"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = "lang string, gram binary, n long, n_fit long"
    partial_counts = map_rows(
        samples, partial(_count_ngrams, order=order), schema, 4 * MEGABYTE
    )
    counts = stash(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("n_fit").alias("n_fit")
        ),
        "grams",
    )
    with_context = counts.withColumn("context", F.substring("gram", 1, 4 * (order - 1)))
    totals = aggregate_by_key(
        with_context,
        ["lang", "context"],
        *[F.sum(name).alias(f"total_{name}") for name in ("n", "n_fit")],
    )
    top_ngrams = (
        _select_top_ngrams(with_context, max_grams)
        .join(totals, ["lang", "context"])
        .drop("context")
        .toArrow()
    )
    by_suffix = counts.groupBy(
        "lang", F.substring("gram", 5, 4 * (order - 1)).alias("gram")
    )
    continuation_counts = by_suffix.agg(
        *[F.count_if(F.col(name) > 0).alias(name) for name in ("n", "n_fit")]
    ).toArrow()
    estimate = partial(_estimate_models, top_ngrams, continuation_counts, order=order)
    median_bits, tolerance = _calibrate(
        samples.filter("held_back"), estimate("n_fit"), false_rejection_rate
    )
    return estimate("n")._replace(usual_bits=median_bits, tolerance=tolerance)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_char``, ``n_scored`` and ``rejected`` to ``docs``, using only ``text``.

    ``score`` is the confidence, from 0 to 1, relative to the other languages; ties are broken alphabetically.
    ``rejected`` flags texts that fit no trained language, in which case ``lang_pred`` is still the closest match.
    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If ``models`` has no languages,
    every text is labelled ``und`` but only null and letterless texts are rejected. Rows are scored independently,
    and existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, bits_per_char double, n_scored long, rejected boolean"
    kernel = partial(_predict_languages, models=models)
    return with_struct_fields(
        docs, map_column(docs, F.make_valid_utf8("text"), kernel, schema, 2 * MEGABYTE)
    )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, splitting ``max_grams`` evenly and redistributing unused quota."""
    sizes = sorted(
        (size, lang) for lang, size in counts.groupBy("lang").count().collect()
    )
    pruned = {}
    for i, (size, lang) in enumerate(sizes):
        quota = min(size, max_grams // (len(sizes) - i))
        max_grams -= quota
        if quota < size:
            pruned[lang] = (
                counts.filter(F.col("lang") == lang)
                .orderBy(F.desc("n"), "gram")
                .limit(quota)
            )
    return reduce(
        DataFrame.unionByName,
        pruned.values(),
        counts.filter(~F.col("lang").isin(list(pruned))),
    )


def _calibrate(
    holdout_df: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Compute each language's median bits per character and the tolerance from texts ``models`` was not fit on."""

    def quantile(value: Column, probability: float) -> Column:
        # Round to reduce cardinality so that the exact percentile needs little memory.
        return F.percentile(F.round(value, 2), probability)

    scored = identify_language(holdout_df, models).filter(
        (F.col("lang") == F.col("lang_pred")) & ~F.col("rejected")
    )
    scored = stash(scored.select("lang", "bits_per_char", "n_scored"), "calibration")
    medians = scored.groupBy("lang").agg(
        quantile(F.col("bits_per_char"), 0.5).alias("usual")
    )
    excess = _excess_bits(F.col("bits_per_char"), F.col("usual"), F.col("n_scored"))
    (tolerance,) = (
        scored.join(medians, "lang")
        .agg(quantile(excess, 1 - false_rejection_rate))
        .first()
    )
    return dict(medians.collect()), max(tolerance or 0, _MIN_TOLERANCE)


def _excess_bits(
    bits: Column | np.ndarray,
    baseline: Column | np.ndarray,
    length: Column | np.ndarray,
) -> Column | np.ndarray:
    """Return the bits per character above ``baseline``, scaled down for short texts, whose cross-entropy is noisy."""
    return (bits - baseline) * (length / (length + _MIN_STABLE_LENGTH)) ** 0.5


def _char_to_symbol(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return ord(character.lower()[0])
    return ord(character) + _COMBINING_MARK_OFFSET if category == "M" else _BREAK


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: ``distinct`` holds rows of symbols and ``numbers`` the row index at each position."""

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _Ngrams:
    """Extract one n-gram per symbol of each text, plus ``order`` zero-weight n-grams that end in padding."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), " ", ""
    )
    symbols = translate(
        decode_code_points(flatten_bytes(terminated)[0]), _char_to_symbol
    )
    in_word = symbols != _BREAK
    keep_mask = in_word | np.roll(in_word, 1)
    starts = lengths_to_offsets(pc.utf8_length(terminated).to_numpy())[:-1]
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int32))
    symbols = np.insert(symbols[keep_mask], np.repeat(offsets, order), _PADDING)[1:]

    codes, hashes = factorize(ngram_hashes(symbols, order))
    gram_starts = np.empty(len(hashes), np.int32)
    gram_starts[codes] = np.arange(len(codes), dtype=np.int32)
    return _Ngrams(
        symbols[gram_starts[:, None] + np.arange(order)],
        codes,
        offsets + order * np.arange(len(offsets)),
    )


def _count_ngrams(batch: pa.RecordBatch, order: int) -> ColumnBatch:
    rows_by_key = defaultdict(list)
    for row, key in enumerate(
        zip(batch["lang"].to_pylist(), batch["held_back"].to_pylist(), strict=True)
    ):
        rows_by_key[key].append(row)
    batches = []
    for (lang, is_holdout), rows in rows_by_key.items():
        grams = _extract_ngrams(batch["text"].take(rows), order)
        is_valid = grams.distinct[:, -1] != _PADDING
        counts = np.bincount(grams.numbers)[is_valid]
        gram_bytes = to_binary_array(
            grams.distinct[is_valid], 4 * order * np.arange(len(counts) + 1)
        )
        columns = {
            "lang": pa.repeat(lang, len(counts)),
            "gram": gram_bytes,
            "n": counts,
            "n_fit": counts * (not is_holdout),
        }
        batches.append(pa.record_batch(columns))
    combined = pa.concat_batches(batches)
    return dict(zip(combined.column_names, combined.columns, strict=True))


def _hash_rows(grams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(grams), np.uint64)
    for column in grams.T:
        hashes = mix64(hashes + column)
    return hashes


def _estimate_models(
    top_ngrams: pa.Table, continuation_counts: pa.Table, column: str, order: int
) -> LanguageModels:
    """Estimate uncalibrated models from ``column`` of the highest-order counts and the continuation counts."""

    def select_language(
        counts: pa.Table, lang: str, length: int, *columns: str
    ) -> list[np.ndarray]:
        lang_counts = counts.filter((pc.field("lang") == lang) & (pc.field(column) > 0))
        grams = (
            flatten_bytes(lang_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(len(lang_counts), length)
        )
        return [grams, *(lang_counts[name].to_numpy() for name in columns)]

    orders = {}
    for lang in sorted(
        continuation_counts.filter(pc.field(column) > 0)["lang"].unique().to_pylist()
    ):
        lower_orders = _fit_kneser_ney(
            *select_language(continuation_counts, lang, order - 1, column)
        )
        orders[lang] = [
            *lower_orders,
            _build_discounted_order(
                *select_language(top_ngrams, lang, order, column, f"total_{column}")
            ),
        ]
    return LanguageModels(order, orders, {}, np.inf)


def _fit_kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[_NgramOrder]:
    """Fit all orders up to that of ``grams``. Lower orders use continuation counts (distinct preceding symbols)."""
    orders = []
    while grams.shape[1]:
        orders.insert(0, _build_discounted_order(grams, counts))
        _, first_idx, counts = np.unique(
            _hash_rows(grams[:, 1:]), return_index=True, return_counts=True
        )
        grams = grams[first_idx, 1:]
    return orders


def _build_discounted_order(
    grams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray | None = None
) -> _NgramOrder:
    """Build one order. If pruned, pass each n-gram's unpruned context total; the pruned mass goes to the backoff weight."""
    context_hashes, first_idx, context_idx, n_successors = np.unique(
        _hash_rows(grams[:, :-1]),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    retained_totals = np.bincount(context_idx, counts)
    totals = retained_totals if context_totals is None else context_totals[first_idx]
    hashes, sort_idx = np.unique(_hash_rows(grams), return_index=True)
    discounted = _HashLookup(
        hashes, ((counts - _DISCOUNT) / totals[context_idx])[sort_idx]
    )
    return _NgramOrder(
        discounted,
        _HashLookup(
            context_hashes,
            (totals - retained_totals + _DISCOUNT * n_successors) / totals,
        ),
    )


def _predict_languages(texts: pa.Array, models: LanguageModels) -> pa.Array:
    grams = _extract_ngrams(texts, models.order)
    last_symbols = grams.distinct[:, -1]
    codes = grams.numbers.astype(np.intp)
    lengths = np.diff(grams.bounds) - models.order
    has_letter = np.logical_or.reduceat(
        ((last_symbols > _BREAK) & (last_symbols < _COMBINING_MARK_OFFSET)).take(codes),
        grams.bounds[:-1],
    )
    suffixes = [grams.distinct[:, -length:] for length in range(1, models.order + 1)]
    # Many n-grams share a suffix, and the per-language lookups are fastest on deduplicated, sorted hashes.
    queries = [
        [np.unique_inverse(_hash_rows(rows)) for rows in (suffix, suffix[:, :-1])]
        for suffix in suffixes
    ]

    def cross_entropy(orders: list[_NgramOrder]) -> np.ndarray:
        probability = np.full(len(last_symbols), 1 / _ALPHABET_SIZE)
        for order, (gram, context) in zip(orders, queries, strict=False):
            backoff_weight = order.reserves.get(context.values, 1).take(
                context.inverse_indices
            )
            probability = (
                order.grams.get(gram.values, 0).take(gram.inverse_indices)
                + backoff_weight * probability
            )
        surprisal = np.where(last_symbols == _PADDING, 0, -np.log2(probability))
        return np.add.reduceat(surprisal.take(codes), grams.bounds[:-1]) / np.maximum(
            lengths, 1
        )

    languages = models.orders or {UNDETERMINED: []}
    bits = np.array([cross_entropy(orders) for orders in languages.values()])
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    # Scale by the square root of the length, because the characters of a text are far from independent.
    score = 1 / np.exp2((min_bits - bits) * np.sqrt(lengths)).sum(axis=0)
    # Languages without calibration texts fall back to a lenient baseline: the entropy of the uniform distribution.
    baselines = np.array(
        [models.usual_bits.get(lang, np.log2(_ALPHABET_SIZE)) for lang in languages]
    )
    columns = {
        "lang_pred": pc.if_else(
            has_letter, pa.array(list(languages)).take(best_idx), UNDETERMINED
        ),
        "score": score * (has_letter & bool(models.orders)),
        "bits_per_char": pa.array(min_bits, mask=~has_letter),
        "n_scored": lengths,
        "rejected": ~has_letter
        | (_excess_bits(min_bits, baselines[best_idx], lengths) > models.tolerance),
    }
    return pa.record_batch(columns).to_struct_array()
