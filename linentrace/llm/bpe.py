"""Vectorized byte-level BPE encoding and decoding of a corpus.

Each task pre-tokenizes a few megabytes of text into words and concatenates the distinct words into one symbol
array. Each merge round looks up the ranks of newly adjacent pairs in the sorted pair keys, using a hash table with
a binary search fallback for collisions, and merges the lowest-ranked pair in every word. Fully merged words are
removed from the array. No shuffle is required.
"""

import json
import re
import unicodedata
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.llm.batches import MEGABYTE, map_column
from linentrace.llm.flat import (
    lengths_to_offsets,
    classify_bytes,
    flatten_bytes,
    flatten_lists,
    factorize,
    lookup_sorted_keys,
    build_hash_table,
    to_binary_array,
    to_list_array,
)

# Code point ranges of the letters and numbers added in Unicode 16.0, which Python's 15.1 tables lack.
_NEWER_LETTERS = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    "\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0]"
)
_NEWER_NUMBERS = re.compile(
    "[\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    "\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)
# Contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Sentinels for the end-of-word symbol and for the rank of a pair with no merge rule.
_END = _NEVER = np.iinfo(np.int32).max
_JUST_MERGED = -1


class Vocabulary(NamedTuple):
    """Array representation of a tokenizer. ``pair_keys`` is sorted and ends with a sentinel that matches no pair."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_slots: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]
    spellings: pa.Array


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file. Raise ``ValueError`` for other tokenizers."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without further options"
        )
    ids = spec["model"]["vocab"]
    alphabet = _byte_to_unicode()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    keys = np.array(
        [ids[left] << 32 | ids[right] for left, right in merges]
        + [np.iinfo(np.int64).max]
    )
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
    id_to_bytes |= {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token_id not in id_to_bytes
    }
    return Vocabulary(
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        pair_keys=np.sort(keys),
        pair_slots=build_hash_table(np.sort(keys)),
        pair_ranks=np.argsort(keys, kind="stable").astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
        spellings=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation and add the result as ``token_ids``.

    Special tokens that appear in the text map to their ids, but none are inserted. Null or empty text yields no
    tokens. Rows are encoded independently, so document ids and duplicates have no effect. An existing
    ``token_ids`` column is replaced.
    """
    kernel = partial(_encode_texts, vocabulary=vocabulary)
    return docs.withColumn(
        "token_ids",
        map_column(docs, F.make_valid_utf8("text"), kernel, "array<int>", 6 * MEGABYTE),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and add the resulting text as ``decoded``.

    Special tokens are included in the output, null and unknown ids are skipped, and a null list decodes to an
    empty string. Incomplete UTF-8 sequences decode to U+FFFD.
    """
    kernel = partial(_decode_ids, spellings=vocabulary.spellings)
    return encoded_df.withColumn(
        "decoded", map_column(encoded_df, F.col("token_ids"), kernel, "string")
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    special_tokens = _find_special_tokens(data, offsets, vocabulary.special_ids)
    is_word_start = _word_start_mask(data, np.append(offsets, special_tokens[:, :2]))
    for start, end, _ in special_tokens:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    word_indices, distinct_words = factorize(to_binary_array(data, word_offsets))

    special_id_lists = to_list_array(
        special_tokens[:, 2].astype(np.int32), np.arange(len(special_tokens) + 1)
    )
    word_indices = word_indices.copy()
    word_indices[np.searchsorted(word_offsets, special_tokens[:, 0])] = len(
        distinct_words
    ) + np.arange(len(special_tokens))
    ids_per_word = pa.concat_arrays(
        [_apply_bpe_merges(distinct_words, vocabulary), special_id_lists]
    ).take(word_indices)
    ids, id_offsets = flatten_lists(ids_per_word)
    return to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_ids: dict[bytes, int]
) -> np.ndarray:
    """Return the start, end and id of each special token occurrence. Matches never cross text boundaries."""
    raw = data.tobytes()
    present_tokens = sorted(
        (content for content in special_ids if content in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = pairwise(offsets.tolist()) if present_tokens else ()
    matches = [
        (*match.span(), special_ids[match[0]])
        for span in text_spans
        for match in pattern.finditer(raw, *span)
    ]
    return np.array(matches, np.int64).reshape(-1, 3)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category == "L" or _NEWER_LETTERS.match(char):
        return _LETTER
    if category == "N" or _NEWER_NUMBERS.match(char):
        return _NUMBER
    return _SPACE if category == "Z" or char in "\t\n\v\f\r\x85" else _OTHER


def _word_start_mask(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word, plus a trailing true. Words never cross ``boundaries``.

    A word is a contraction or a run of characters of the same class. The last whitespace character before a
    non-whitespace run is split from its own run and, if it is an ASCII space, attached to the following run.
    """
    classes = classify_bytes(data, _classify_char)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_word_start[last_space + 1] = data[last_space] != 0x20
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_word_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _apply_bpe_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merge rules and return a list of token ids for each word."""

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = lookup_sorted_keys(vocabulary.pair_keys, vocabulary.pair_slots, keys)
        return np.where(
            vocabulary.pair_keys.take(indices) == keys,
            vocabulary.pair_ranks.take(indices),
            _NEVER,
        )

    data, offsets = flatten_bytes(words)
    symbols = np.insert(vocabulary.byte_ids[data], offsets[1:], _END)
    ranks = lookup_ranks(symbols, np.roll(symbols, -1))
    active_words = np.arange(len(words))
    finished_words = [active_words[:0]]
    finished_symbols = [symbols[:0]]
    while len(active_words):
        ends = np.flatnonzero(symbols == _END) + 1
        lengths = np.diff(ends, prepend=0)
        min_ranks = np.minimum.reduceat(ranks, ends - lengths)
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != _NEVER
        finished_words.append(active_words[min_ranks == _NEVER])
        finished_symbols.append(symbols[~keep_mask])

        merge_positions = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == target_ranks))
        )
        symbols[merge_positions] = vocabulary.merged_ids[ranks[merge_positions]]
        ranks[merge_positions] = _JUST_MERGED
        keep_mask[merge_positions + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        active_words = active_words[min_ranks != _NEVER]
        symbols = symbols.take(keep_indices)
        ranks = ranks.take(keep_indices)
        merged = np.flatnonzero(ranks == _JUST_MERGED)
        for left in (merged - 1, merged):
            ranks[left] = lookup_ranks(symbols[left], symbols[left + 1])

    symbols = np.concatenate(finished_symbols)
    lengths = np.diff(np.flatnonzero(symbols == _END), prepend=-1) - 1
    return to_list_array(symbols[symbols != _END], lengths_to_offsets(lengths)).take(
        np.argsort(np.concatenate(finished_words))
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _decode_ids(id_lists: pa.Array, spellings: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, token_offsets = flatten_bytes(
        spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
    )
    texts = to_binary_array(
        data,
        token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
