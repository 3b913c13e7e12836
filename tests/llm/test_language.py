"""Tests for language identification, using the Kneser-Ney formula and held-out texts in synthetic languages."""

import math
import random
import re
from collections import Counter

import pytest

from linentrace.llm.language import fit_language_models, identify_language
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "north": "ka lo mi su té ra",
    "south": "ka lo ven dor ish ra",
    "east": "да ли мо ст ве",
}


def generate_text(rng, syllables, num_words=60):
    return " ".join(generate_words(rng, num_words, syllables))


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 100
    ]
    return fit_language_models(
        make_corpus(
            spark,
            [*rows, (0, None, "void"), (0, "12", "void"), (0, "qqq", None)],
            LABELLED_SCHEMA,
        )
    )


def test_cross_entropy_matches_kneser_ney_formula(spark):
    def extract_ngrams(text):
        padded = "^^" + "".join(
            f"{word} " for word in re.findall(r"[a-z]+", text.lower())
        )
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    def probability(ngram, counts):
        if not ngram:
            return 1 / 65536
        lower_order_prob = probability(
            ngram[1:], Counter(observed[1:] for observed in counts)
        )
        context_counts = [
            n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
        ]
        return (
            (
                max(counts[ngram] - 0.75, 0)
                + 0.75 * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    train_texts = ["The cat, the hat.", "that is that", "at a chat"]
    test_texts = ["the chat", " A  zebra!", "t"]
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    models = fit_language_models(
        make_corpus(spark, [(0, text, "en") for text in train_texts], LABELLED_SCHEMA),
        order=3,
    )
    for text, bits_per_char in collect_rows(
        identify_language(make_corpus(spark, enumerate(test_texts)), models),
        "text",
        "bits_per_char",
    ):
        assert bits_per_char == pytest.approx(
            -sum(
                math.log2(probability(ngram, counts)) for ngram in extract_ngrams(text)
            )
            / len(extract_ngrams(text))
        )


@pytest.mark.parametrize("order", [1, 3])
def test_pruned_ngrams_back_off_to_unpruned_lower_orders(spark, order):
    def extract_ngrams(text):
        padded = "^" * (order - 1) + f"{text} "
        return [padded[i : i + order] for i in range(len(text) + 1)]

    def probability(ngram, counts, retained):
        if not ngram:
            return 1 / 65536
        continuation_counts = Counter(observed[1:] for observed in counts)
        total = sum(n for observed, n in counts.items() if observed[:-1] == ngram[:-1])
        discounted_probs = {
            observed: (counts[observed] - 0.75) / total
            for observed in retained
            if observed[:-1] == ngram[:-1]
        }
        return discounted_probs.get(ngram, 0) + (
            1 - sum(discounted_probs.values())
        ) * probability(ngram[1:], continuation_counts, continuation_counts)

    train_texts = ["the cat the hat", "that is that", "at a chat", "a zebra"]
    test_texts = ["the chat", "a zebra", "this"]
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    retained = [ngram for ngram, n in counts.items() if n > 2]
    train_df = make_corpus(
        spark, [(0, text, "en") for text in train_texts], LABELLED_SCHEMA
    )
    models = fit_language_models(train_df, order=order, max_grams=len(retained))
    for text, bits_per_char in collect_rows(
        identify_language(make_corpus(spark, enumerate(test_texts)), models),
        "text",
        "bits_per_char",
    ):
        assert bits_per_char == pytest.approx(
            -sum(
                math.log2(probability(ngram, counts, retained))
                for ngram in extract_ngrams(text)
            )
            / len(extract_ngrams(text))
        )


@pytest.mark.parametrize(
    ("max_grams", "sizes"), [(1, [0, 1]), (6, [3, 3]), (100, [6, 94])]
)
def test_large_alphabet_language_gets_fair_share_of_ngram_budget(
    spark, max_grams, sizes
):
    rng = random.Random(4)
    cjk_chars = " ".join(map(chr, range(0x4E00, 0x4F00)))
    rows = [
        (0, "ab " * 5, "narrow"),
        *[(0, generate_text(rng, cjk_chars), "wide") for _ in range(30)],
    ]
    models = fit_language_models(
        make_corpus(spark, rows, LABELLED_SCHEMA), max_grams=max_grams
    )
    result = identify_language(
        make_corpus(spark, enumerate(["ab ab", generate_text(rng, cjk_chars)])), models
    )
    assert collect_rows(result, "doc_id", "lang_pred", "rejected") == [
        (0, "narrow", False),
        (1, "wide", False),
    ]
    assert [len(orders[-1].grams.hashes) for orders in models.orders.values()] == sizes


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    rng = random.Random(2)
    known = [
        (0, generate_text(rng, SYLLABLES[lang], rng.randint(8, 200)), lang)
        for lang in [*SYLLABLES] * 50
    ]
    unknown = [
        (0, generate_text(rng, syllables), None)
        for syllables in ("qu ix wop ka", "山 川 の は", "ak ol im us")
    ]
    result = identify_language(
        make_corpus(spark, known + unknown, LABELLED_SCHEMA), models
    )
    for lang, predicted, score, rejected in collect_rows(
        result, "lang", "lang_pred", "score", "rejected"
    ):
        assert predicted in SYLLABLES and 0 < score <= 1
        assert (
            (predicted == lang and score > 0.9 and not rejected) if lang else rejected
        )


def test_edge_case_rows(spark, models):
    rng = random.Random(3)
    mostly_east = f"{generate_text(rng, SYLLABLES['north'], 20_000)} {generate_text(rng, SYLLABLES['east'], 300_000)}"
    rows = [
        (None, "misu téra"),
        (1, None),
        (2, ""),
        (3, "12 ́ ?!"),
        (4, "VENDOR ish"),
        (4, "VENDOR ish"),
        (5, mostly_east),
    ]
    result = identify_language(
        add_conflicting_columns(make_corpus(spark, rows), "score", "lang_pred"), models
    )
    expected = ["north", "und", "und", "und", "south", "south", "east"]
    assert [lang for _, lang in collect_rows(result, "doc_id", "lang_pred")] == expected
    assert (
        collect_rows(
            result.filter("lang_pred = 'und'"), "score", "bits_per_char", "rejected"
        )
        == [(0, None, True)] * 3
    )
    assert_columns_preserved(result)


def test_ties_break_alphabetically_and_model_size_is_capped(spark):
    identical_docs = make_corpus(
        spark, [(1, "same old text", "b"), (2, "same old text", "a")], LABELLED_SCHEMA
    )
    assert (
        collect_rows(
            identify_language(identical_docs, fit_language_models(identical_docs)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
    assert (
        sum(
            len(orders[-1].grams.hashes)
            for orders in fit_language_models(
                identical_docs, max_grams=5
            ).orders.values()
        )
        == 5
    )


def test_empty_inputs(spark, models):
    assert identify_language(make_corpus(spark, []), models).collect() == []
    result = identify_language(
        make_corpus(spark, [(1, "words"), (2, "1")]),
        fit_language_models(make_corpus(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_rows(result, "doc_id", "lang_pred", "score", "rejected") == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]
