"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linentrace.llm import bpe
from linentrace.llm.flat import flatten_bytes
from linentrace.llm.queries import load_default_vocabulary
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "l",
    "e",
    " ",
    "  ",
    "\n",
    "\t",
    "　",
    "\x85",
    "\x1c",
    "\xa0",
    "a",
    "aaaa",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "é",
    "9",
    "²",
    "!",
    "===",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "日本",
    "🙂",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference(vocabulary, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe._encode_texts(pa.array(texts), vocabulary).to_pylist() == expected


def test_pre_tokenization_matches_reference_across_unicode(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32500),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(map(chr, code_points))
    data, offsets = flatten_bytes(pa.array([text]))
    word_starts = bpe._word_start_mask(data, offsets).nonzero()[0]
    assert (word_starts[1:] - word_starts[:-1]).tolist() == [
        len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    long_texts = [
        " ".join(generate_words(rng, 200_000)),
        "".join(generate_words(rng, 5_000)),
        "a" * 100_001,
    ]
    rows = [
        *enumerate([None, "", " ", "It's<|endoftext|> over ", *long_texts]),
        (None, "no id"),
        (1, ""),
    ]
    encoded = bpe.encode(
        add_conflicting_columns(make_corpus(spark, rows), "token_ids", "decoded"),
        vocabulary,
    )
    result = bpe.decode(encoded, vocabulary)
    actual = collect_rows(result, "text", "token_ids", "decoded")
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert_columns_preserved(result)


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, vocabulary, library
):
    truncated_ids = library.encode("🙂").ids[:1]
    rows = [(1, None), (2, []), (3, [64, None, -1, 999_999, 65]), (4, truncated_ids)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert collect_rows(decoded, "doc_id", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, library.decode(truncated_ids)),
    ]


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert (
        collect_rows(
            bpe.decode(bpe.encode(make_corpus(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_texts_are_encoded_once_and_not_shuffled(spark, vocabulary):
    docs = spark.range(3).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).selectExpr(
            "size(token_ids)", "*"
        )
    )
    assert plan.count("makeValid") == 1
    assert "Exchange" not in plan


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_most_pair_lookups_skip_binary_search(vocabulary, library, monkeypatch):
    words = generate_words(random.Random(2), 2000)
    lookup_counts = []
    original_searchsorted = np.searchsorted

    def spy_searchsorted(keys, values):
        lookup_counts.append(len(values))
        return original_searchsorted(keys, values)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    ids = bpe._apply_bpe_merges(pa.array(words), vocabulary).to_pylist()
    assert ids == [library.encode(word, add_special_tokens=False).ids for word in words]
    assert sum(lookup_counts) < sum(map(len, words)) / 2
