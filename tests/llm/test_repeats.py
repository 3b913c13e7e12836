"""Tests for suffix arrays, the FM-index, and byte- and word-level deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linentrace.llm.byte_repeats import remove_repeated_bytes
from linentrace.llm.flat import lengths_to_offsets
from linentrace.llm.fm_index import FMIndex, WaveletTree
from linentrace.llm.suffixes import (
    compute_lcp_array,
    build_suffix_array_doubling,
    build_suffix_array_two_stage,
)
from linentrace.llm.word_repeats import remove_repeated_words
from tests.llm.brute_force import kept_bytes, kept_words
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    generate_texts_with_duplicates,
    add_conflicting_columns,
)
from tests.support import collect_rows

byte_runs = st.tuples(
    st.sampled_from([b"\x00", b"a", b"b", b"ab", b"cba", b"\xff"]), st.integers(1, 20)
)
repetitive_bytes = st.lists(byte_runs, min_size=1, max_size=12).map(
    lambda parts: b"".join(run * n for run, n in parts)
)
sequences = st.lists(
    st.tuples(st.integers(0, 3), st.lists(st.integers(0, 2), min_size=1, max_size=25)),
    min_size=1,
    max_size=6,
)


@settings(max_examples=300, deadline=None)
@given(repetitive_bytes | st.binary(min_size=1))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [0] + [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:], strict=False)
    ]
    data = np.frombuffer(text, np.uint8)
    assert (
        build_suffix_array_two_stage(data).tolist()
        == build_suffix_array_doubling(data).tolist()
        == expected
    )
    for symbols in (data, data.astype(np.int32)):
        assert compute_lcp_array(symbols, np.array(expected)).tolist() == expected_lcp


@given(st.lists(st.integers(0, 10), min_size=1, max_size=200), st.integers(0, 10))
def test_wavelet_tree_rank_matches_brute_force(symbols, symbol):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols), 11).rank(
        np.full(len(positions), symbol), positions
    )
    assert ranks.tolist() == [symbols[:pos].count(symbol) for pos in positions]


@settings(max_examples=200, deadline=None)
@given(sequences, sequences)
def test_matching_statistics_match_brute_force(indexed, unindexed):
    def flatten(aged_sequences):
        ages, symbol_lists = zip(*aged_sequences, strict=True)
        return (
            np.concatenate(symbol_lists),
            lengths_to_offsets(list(map(len, symbol_lists))),
            np.array(ages),
        )

    def longest_match_length(age, suffix):
        older_texts = [
            bytes(symbols) for other_age, symbols in indexed if other_age < age
        ]
        return sum(
            any(bytes(suffix[:n]) in text for text in older_texts)
            for n in range(1, len(suffix) + 1)
        )

    queries = indexed + unindexed
    actual = FMIndex(*flatten(indexed), 3).matching_statistics(*flatten(queries))
    assert actual.tolist() == [
        longest_match_length(age, symbols[pos:])
        for age, symbols in queries
        for pos in range(len(symbols))
    ]


@pytest.mark.parametrize(("length", "max_crowd"), [(40, 512), (64, 2)])
def test_remove_repeated_bytes_matches_brute_force(spark, length, max_crowd):
    rows = generate_texts_with_duplicates(length, 150, 60)
    result = remove_repeated_bytes(make_corpus(spark, rows), length, max_crowd)
    actual = {
        doc_id: (deduped, len(spans))
        for doc_id, deduped, spans in result.select("doc_id", "kept", "spans").collect()
    }
    assert actual == kept_bytes(rows, length)


@pytest.mark.parametrize(("length", "max_crowd"), [(8, 512), (16, 2)])
def test_remove_repeated_words_matches_brute_force(spark, length, max_crowd):
    rows = generate_texts_with_duplicates(length, 150, 60)
    result = remove_repeated_words(make_corpus(spark, rows), length, max_crowd)
    actual = {
        doc_id: deduped.encode().split()
        for doc_id, deduped in collect_rows(result, "doc_id", "kept")
    }
    assert actual == kept_words(rows, length)


def test_overlapping_repeats_in_periodic_texts_match_brute_force(spark):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 30)))
        for _ in range(2000)
    ]
    rows = [
        (doc_id, f"{doc_id}{(pattern * 99)[: rng.randint(20, 70)]}{doc_id}")
        for doc_id, pattern in enumerate(patterns)
    ]
    actual = collect_rows(
        remove_repeated_bytes(make_corpus(spark, rows), 24), "doc_id", "kept"
    )
    assert actual == [
        (doc_id, deduped) for doc_id, (deduped, _) in kept_bytes(rows, 24).items()
    ]


def test_remove_repeated_bytes_handles_edge_case_rows(spark):
    rows = [
        (None, "0123456789"),
        (1, "0123456789"),
        (2, "abcdefghij"),
        (2, "abcdefghij"),
        (2, "another one"),
    ]
    rows += [(3, None), (4, ""), (5, "éLMNOPQRSé"), (6, "ĩLMNOPQRSè")]
    result = remove_repeated_bytes(
        add_conflicting_columns(make_corpus(spark, rows), "spans", "kept"), 8
    )
    assert [
        deduped for _, _, deduped in collect_rows(result, "doc_id", "text", "kept")
    ] == [
        *[b"0123456789", b"0123456789", b"", b"", b"another one"],
        *[b"", b"", b"\xc3\xa9", b"\xc4\xa8"],
    ]
    assert_columns_preserved(result)


def test_remove_repeated_words_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, "x a\tb  c\ny"),
        (2, "x y z"),
        (3, None),
        (4, ""),
    ]
    result = remove_repeated_words(
        add_conflicting_columns(make_corpus(spark, rows), "spans", "kept"), 3
    )
    actual = [
        deduped for _, _, deduped in collect_rows(result, "doc_id", "text", "kept")
    ]
    assert actual == ["a b c", "a b c a b c", "a b c a b c", "x \ny", "x y z", "", ""]
    assert_columns_preserved(result)


def test_detects_duplicates_at_end_of_long_text(spark):
    words = generate_words(random.Random(1), 300_000)
    docs = make_corpus(
        spark, [(1, " ".join(["first", *words[-100:]])), (2, " ".join(words))]
    )
    for deduplicate, first_doc_word_count in (
        (remove_repeated_bytes, 1),
        (remove_repeated_words, 101),
    ):
        word_counts = Counter(
            {
                doc_id: len(deduped.split())
                for doc_id, deduped in collect_rows(deduplicate(docs), "doc_id", "kept")
            }
        )
        assert word_counts == {1: first_doc_word_count, 2: len(words) - 100}


def test_handles_long_run_of_single_word(spark):
    docs = make_corpus(spark, [(1, "a " * 100_000 + "b"), (2, "c" + " a" * 500)])
    assert collect_rows(remove_repeated_bytes(docs), "kept") == [(b"b",), (b"c",)]
    assert collect_rows(remove_repeated_words(docs).selectExpr("length(kept)")) == [
        (2,),
        (200_001,),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_corpus(spark, [])).collect() == []
