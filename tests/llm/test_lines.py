"""Tests for near-duplicate line removal, using a brute-force reference."""

import random
from fractions import Fraction

import pytest

from linentrace.llm import documents, lines
from linentrace.llm.lines import remove_similar_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    apply_random_edits,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, capture_row_metrics


@pytest.fixture
def stashed(monkeypatch):
    """Capture the query plan and row count of every materialized intermediate table."""
    captured, original_write = [], documents._written

    def spy_write(df, path):
        plan = df._jdf.queryExecution().toString()
        materialized_df = original_write(df, path)
        captured.append((plan, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(documents, "_written", spy_write)
    return captured


@pytest.mark.parametrize(
    ("threshold", "rarity_bits"), [("0.8", 12), ("0.5", 2), ("1", 8)]
)
def test_result_matches_brute_force(spark, threshold, rarity_bits):
    rng = random.Random(rarity_bits)
    word_lists = [
        generate_words(rng, size, "a É c d")
        for size in (1, 2, 3, 4, 5, 8, 9, 10, 15, 20, 40, 150, 600) * 3
    ]
    for _ in range(700):
        words = apply_random_edits(
            rng, rng.choice(word_lists), rng.choice([0, 1, 2, 4, 9])
        )
        word_lists.append(
            rng.choice(
                [words, rng.sample(words, len(words)), [word.upper() for word in words]]
            )
        )
    line_texts = [
        rng.choice([" ", "\t", " \r"]).join(words)
        for words in rng.sample(word_lists, len(word_lists))
    ]
    rows = [
        (rng.getrandbits(62) - i * 2**52, "\n".join(line_texts[i : i + 5]))
        for i in range(0, len(line_texts), 5)
    ]
    result = remove_similar_lines(
        make_corpus(spark, rows), float(threshold), rarity_bits
    )
    assert dict(collect_rows(result, "doc_id", "text")) == deduplicate_lines(
        rows, threshold
    )


def test_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (None, "a b"),
        (1, "a b\n\n \nB a\n"),
        (1, "a b\n\n \nB a\n"),
        (2, "a b\nc"),
        (2, "d\ne"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, long_line), (6, f"start {long_line} end\nf")]
    result = remove_similar_lines(
        add_conflicting_columns(make_corpus(spark, rows), "n_lines", "line_no"),
        rarity_bits=8,
    )
    assert collect_rows(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "a b", 1, 0),
        *[(1, "a b\n\n \n", 5, 1)] * 2,
        (2, "c", 2, 1),
        (2, "d\ne", 2, 0),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, long_line, 1, 0),
        (6, "f", 2, 1),
    ]
    assert_columns_preserved(result)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    words = (
        spark.range(300_000)
        .selectExpr("concat('word', id) AS word")
        .selectExpr("word", "hash(word) AS token")
    )
    _, colliding_words = (
        words.groupBy("token")
        .agg({"word": "collect_list"})
        .toDF("token", "twins")
        .where("size(twins) > 1")
        .first()
    )
    assert collect_rows(
        remove_similar_lines(
            make_corpus(spark, enumerate(colliding_words)), rarity_bits=8
        ),
        "n_removed",
    ) == [(0,), (0,)]


def test_templated_lines_avoid_pair_explosion_and_python_udfs(spark, stashed):
    template = "this page was made for visitor {} by one of our many tireless and friendly little robots"
    result = remove_similar_lines(
        make_corpus(spark, [(i, template.format(i)) for i in range(2000)]), 0.8, 8
    )
    assert collect_rows(result.where("n_removed = 0"), "doc_id") == [(0,)]
    plans, row_counts = zip(*stashed, strict=True)
    assert max(row_counts) <= 4 * 2000
    for plan in (get_physical_plan(result), *plans):
        assert not any(
            node in plan
            for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )


def test_empty_input_returns_empty_result(spark):
    assert remove_similar_lines(make_corpus(spark, []), rarity_bits=8).collect() == []


def test_prefix_join_prunes_pairs_with_incompatible_sizes(spark):
    common_token = "array(9000L << 32) AS prefix"
    sketches = spark.range(1, 201).selectExpr(
        "int(id * id) AS size", "false AS settled", common_token
    )
    probe_df, index_df = lines._prefix_entries(sketches, Fraction(4, 5), wave=0)
    candidate_pairs = set(
        collect_rows(probe_df.join(index_df, "key"), "x.size", "y.size")
    )
    sizes = [i * i for i in range(1, 201)]
    assert candidate_pairs >= {
        (x, y) for x in sizes for y in sizes if 4 * x <= 5 * y <= 5 * x
    }
    assert len(candidate_pairs) < len(sizes) ** 2 / 5


def test_finds_similar_pairs_across_size_buckets(spark):
    rng, word_lists = random.Random(3), []
    for group_id, size in enumerate([*range(1, 60)] * 2):
        words = [f"f{group_id}w{i}" for i in range(2 * size + 1)]
        max_similar_size = size * 5 // 4
        word_lists += [
            words[:length]
            for length in (
                size,
                max_similar_size,
                max_similar_size + 1,
                max_similar_size + 2,
                max_similar_size * 5 // 4,
            )
        ]
        word_lists += [
            rng.sample(words[-length:], length) for length in (size, max_similar_size)
        ]
    rows = list(enumerate(map(" ".join, rng.sample(word_lists, len(word_lists)))))
    result = remove_similar_lines(make_corpus(spark, rows), rarity_bits=1)
    assert dict(collect_rows(result, "doc_id", "text")) == deduplicate_lines(
        rows, "0.8"
    )


def test_rare_leader_keys_are_shuffled_only_for_counting(spark):
    leads_expr = "array(id, -id, if(id <= 10, 0, id + 5000)) AS leads"
    distinct_lines = spark.range(1, 1001).selectExpr(
        "named_struct('doc_id', id, 'line_no', 0) AS first", leads_expr
    )
    with capture_row_metrics(spark) as metrics:
        pairs = collect_rows(
            lines._leader_pairs(distinct_lines), "later.doc_id", "earlier.doc_id"
        )
    assert sorted(pairs) == [(later_id, 1) for later_id in range(2, 11)]
    assert metrics["shuffled"] < 4000


def test_lines_sharing_only_leading_words_are_pruned_before_verification(
    spark, monkeypatch
):
    compared_pairs = []
    original_verify = lines._verify

    def spy_verify(pairs, *args):
        compared_pairs.extend(collect_rows(pairs, "later.doc_id", "earlier.doc_id"))
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines, "_verify", spy_verify)
    rows = [
        (doc_id, "once upon a time " + " ".join(f"d{doc_id}w{i}" for i in range(20)))
        for doc_id in range(200)
    ]
    rows.append((200, f"{rows[0][1]} again"))
    result = remove_similar_lines(make_corpus(spark, rows), rarity_bits=8)
    assert collect_rows(result.where("n_removed > 0"), "doc_id") == [(200,)]
    assert compared_pairs == [(200, 0)]
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


def test_parity_bitmaps_cover_all_tokens_of_short_and_long_lines(spark):
    rows = [(size, " ".join(f"w{i}" for i in range(size))) for size in range(200)]
    tokenized_lines = lines._tokenize_lines(
        documents.select_comparable_docs(make_corpus(spark, rows))
    ).collect()
    assert sorted(
        (line.doc_id, line.size, len(line.tokens)) for line in tokenized_lines
    ) == [(size,) * 3 for size in range(200)]
    for line in tokenized_lines:
        bitmaps = [0, 0]
        for token in line.tokens:
            bitmaps[token >= 0] ^= 1 << token % 64
        assert [line.low_bits % 2**64, line.high_bits % 2**64] == bitmaps


def test_long_lines_with_low_overlap_are_pruned_before_verification(spark, monkeypatch):
    compared_pairs = []
    original_verify = lines._verify

    def spy_verify(pairs, *args):
        compared_pairs.extend(collect_rows(pairs, "later.doc_id", "earlier.doc_id"))
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines, "_verify", spy_verify)
    # Any two of these lines have exactly one word in common.
    rows = [
        (i, " ".join(f"{min(i, j)}-{max(i, j)}" for j in range(400)))
        for i in range(400)
    ]
    rows.append((400, f"{rows[0][1]} again"))
    result = remove_similar_lines(make_corpus(spark, rows), rarity_bits=8)
    assert collect_rows(result.where("n_removed > 0"), "doc_id") == [(400,)]
    assert compared_pairs == [(400, 0)]


def test_finds_similar_long_lines_at_threshold_boundary(spark):
    word_lists = []
    for num_shared in (127, 128, 144, 159, 160, 161, 256, 288, 319, 320, 480):
        for num_unshared in (num_shared // 4, num_shared // 4 + 1):
            for num_left_only in (0, 1, num_unshared // 2, num_unshared):
                words = [
                    f"f{len(word_lists)}w{i}" for i in range(num_shared + num_unshared)
                ]
                word_lists += [
                    words[: num_left_only + num_shared],
                    words[num_left_only:],
                ]
    rows = list(enumerate(map(" ".join, word_lists)))
    result = dict(
        collect_rows(remove_similar_lines(make_corpus(spark, rows)), "doc_id", "text")
    )
    assert result == deduplicate_lines(rows, "0.8")
    assert sum(not text for text in result.values()) == len(rows) // 4


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_leader_pass_deduplicates_template_with_variable_prefix_and_suffix(
    spark, stashed, monkeypatch, max_broadcast
):
    monkeypatch.setattr(lines, "_MAX_BROADCAST_PLACES", max_broadcast)
    template = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"a{i} b{i} {template} c{i} d{i}") for i in range(500)]
    rows += [(-(2**63), "twice\ntwice"), (2**63 - 1, "twice")]
    result = remove_similar_lines(make_corpus(spark, rows), rarity_bits=8)
    assert dict(collect_rows(result.where("text != ''"), "doc_id", "text")) == {
        -(2**63): "twice",
        0: rows[0][1],
    }
    assert max(row_count for _, row_count in stashed) <= 4 * 500
