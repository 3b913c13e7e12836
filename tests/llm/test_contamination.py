"""Tests for Smith-Waterman alignment and for detecting benchmark items injected into a corpus."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linentrace.llm.contamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
word_lists = st.lists(st.integers(0, 3), min_size=1, max_size=15)
# This template, its placeholder values and the edits applied to its copies are all synthetic test data.
QUESTION_TEMPLATE = (
    "A train leaves the station at {} km per hour and travels for {} minutes before it stops for {} minutes "
    "and then goes on at {} km per hour for another {} minutes so how far does it get"
)


@settings(deadline=None)
@given(st.lists(st.tuples(word_lists, word_lists), min_size=1, max_size=5))
def test_alignment_matches_reference(pairs):
    def reference_align(passage, item):
        dp = {}
        for i, item_word in enumerate(item, 1):
            for j, passage_word in enumerate(passage, 1):
                diagonal = dp.get((i - 1, j - 1), 0) + (
                    MATCH if passage_word == item_word else MISMATCH
                )
                dp[i, j] = max(
                    0,
                    diagonal,
                    dp.get((i - 1, j), 0) + GAP,
                    dp.get((i, j - 1), 0) + GAP,
                )
        return max((score, j) for (_, j), score in dp.items())

    scores, ends = smith_waterman(*map(pa.array, zip(*pairs, strict=True)))
    assert list(zip(scores, ends, strict=True)) == [
        reference_align(*pair) for pair in pairs
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(word_lists, word_lists, st.integers(1, 20)), min_size=1, max_size=5
    ),
    st.randoms(),
)
def test_weighted_alignment_matches_reference(cases, rng):
    def reference_align(passage, item, weights):
        dp = {}
        for i, (item_word, weight) in enumerate(zip(item, weights, strict=True), 1):
            for j, passage_word in enumerate(passage, 1):
                diagonal = dp.get((i - 1, j - 1), 0) + weight * (
                    MATCH if passage_word == item_word else MISMATCH
                )
                deletion = dp.get((i - 1, j), 0) + GAP * weight * (
                    weight == max(weights)
                )
                insertion = dp.get((i, j - 1), 0) + GAP * min(weights[i - 1 : i + 1])
                dp[i, j] = max(0, diagonal, deletion, insertion)
        return max((score, j) for (_, j), score in dp.items())

    cases = [
        (passage, item, [rng.choice([1, max_weight]) for _ in item])
        for passage, item, max_weight in cases
    ]
    scores, ends = smith_waterman(*map(pa.array, zip(*cases, strict=True)))
    assert list(zip(scores, ends, strict=True)) == [
        reference_align(*case) for case in cases
    ]


def test_flags_exact_edited_and_reordered_copies_without_false_positives(spark):
    rng = random.Random(1)
    template = "read the passage below with care and then choose which one of the following answers fits best".split()
    items = [generate_words(rng, rng.randint(20, 50)) for _ in range(60)]
    perturbations = [
        lambda words: words,
        lambda words: [f"{word.upper()}—" for word in words],
        lambda words: ["other" if i % 5 == 4 else word for i, word in enumerate(words)],
        lambda words: [
            f"{word} well" if i % 6 == 5 else word for i, word in enumerate(words)
        ],
        lambda words: words[len(words) // 2 :] + words[: len(words) // 2],
        lambda words: words[3:18],
    ]
    positives = [perturbations[i % 6](item) for i, item in enumerate(items)]
    negatives = [item[:4] for item in items] + [template] * 20 + [[]] * 100
    texts = [
        " ".join(generate_words(rng, 300) + words + generate_words(rng, 50))
        for words in positives + negatives
    ]
    benchmark = make_corpus(
        spark,
        enumerate(" ".join(template * (len(item) > 30) + item) for item in items),
        BENCHMARK_SCHEMA,
    )
    flagged = flag_contaminated(make_corpus(spark, enumerate(texts)), benchmark)
    assert collect_rows(flagged.filter("contaminated"), "doc_id", "item_id") == [
        (i, i) for i in range(60)
    ]


def test_finds_copies_of_items_that_share_a_template(spark):
    items = [
        QUESTION_TEMPLATE.format(*range(100 + 5 * i, 105 + 5 * i)) for i in range(30)
    ]
    reworded = [
        item.replace("travels", "runs").replace(" km", " whole km").replace("then ", "")
        for item in items
    ]
    negatives = [
        QUESTION_TEMPLATE.format(*range(900, 905)),
        QUESTION_TEMPLATE.format(100, *range(900, 904)),
        QUESTION_TEMPLATE.format(*[""] * 5),
    ]
    docs = make_corpus(
        spark,
        enumerate(
            f"some words before {text} and after"
            for text in items + reworded + negatives
        ),
    )
    leaks = find_leaks(docs, make_corpus(spark, enumerate(items), BENCHMARK_SCHEMA))
    actual = collect_rows(leaks, "doc_id", "item_id", "score", "end_word")
    assert [row[:2] for row in actual] == [(i, i % 30) for i in range(60)]
    assert {row[2:] for row in actual[:30]} == {
        (1.0, 3 + len(QUESTION_TEMPLATE.split()))
    }
    assert all(0.9 < score < 1 for _, _, score, _ in actual[30:])


def test_long_template_inside_item_causes_no_false_positives_or_negatives(spark):
    rng = random.Random(4)
    templates = [" ".join(generate_words(rng, 200)) for _ in range(2)]
    format_item = "a{0} b{0} c{0} {1} d{0} e{0} f{0}".format
    items = [format_item(i, template) for template in templates for i in range(25)]
    texts = [
        items[3],
        items[28],
        format_item(3, ""),
        f"{templates[0]} d3 e3 f3",
        templates[1],
    ]
    flagged = flag_contaminated(
        make_corpus(spark, enumerate(texts)),
        make_corpus(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert collect_rows(flagged.filter("contaminated"), "doc_id", "item_id") == [
        (0, 3),
        (1, 28),
        (2, 3),
    ]


def test_finds_item_with_high_document_frequency(spark):
    item = " ".join(generate_words(random.Random(2), 20))
    docs = make_corpus(spark, [(i, f"{i} {item}") for i in range(500)])
    leaks = find_leaks(docs, make_corpus(spark, [(7, item)], BENCHMARK_SCHEMA))
    assert collect_rows(leaks, "doc_id", "item_id", "score", "end_word") == [
        (i, 7, 1.0, 21) for i in range(500)
    ]


def test_edge_case_rows(spark):
    rng = random.Random(3)
    first, second = (" ".join(generate_words(rng, 15)) for _ in range(2))
    benchmark = make_corpus(
        spark,
        [(3, first), (2, first), (4, second), (5, None), (6, ""), (None, "Yes.")],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (None, first),
        (1, None),
        (2, ""),
        (3, f"{second} {first}"),
        (3, f"{second} {first}"),
        (3, "Yes."),
    ]
    rows += [(4, " ".join([*generate_words(rng, 300_000, "xa xe xi"), second]))]
    flagged = flag_contaminated(
        add_conflicting_columns(make_corpus(spark, rows), "score", "item_id"),
        add_conflicting_columns(benchmark),
    )
    assert collect_rows(
        flagged, "doc_id", "contaminated", "n_items", "item_id", "score"
    ) == [
        (None, True, 1, 2, 1.0),
        *[(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3)],
        *[(3, True, 2, 2, 1.0)] * 2,
        (4, True, 1, 4, 1.0),
    ]
    assert_columns_preserved(flagged)


def test_empty_inputs(spark):
    rows = [(1, "one two three four five six")]
    assert (
        flag_contaminated(
            make_corpus(spark, []), make_corpus(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert collect_rows(
        flag_contaminated(
            make_corpus(spark, rows), make_corpus(spark, [], BENCHMARK_SCHEMA)
        ),
        "contaminated",
    ) == [(False,)]
