"""Tests for Odd Sketch similarity estimates and for near-duplicate grouping, using a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linentrace.llm import minhash, near_duplicates
from linentrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.brute_force import find_connected_components
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    generate_words,
    generate_texts_with_duplicates,
    add_conflicting_columns,
)
from tests.support import collect_rows


@pytest.mark.parametrize(("shared", "deviation"), [(160, 0.035), (190, 0.02)])
def test_odd_sketches_estimate_high_similarities_accurately(shared, deviation):
    num_unique = (200 - shared) // 2
    texts = [
        " ".join(
            f"{pair_id}-{word_id}"
            for word_id in range(start, start + num_unique + shared)
        )
        for start in (0, num_unique)
        for pair_id in range(300)
    ]
    signatures = minhash.minhash_signatures(minhash.shingle_sets(pa.array(texts), 1))
    estimates = minhash.estimate_similarities(
        *np.split(minhash.odd_sketches(signatures), 2)
    )
    assert estimates.diagonal().mean() == pytest.approx(shared / 200, abs=0.01)
    assert estimates.diagonal().std() < deviation
    assert (estimates >= minhash.similarity_lower_bound(0.8)).tolist() == np.eye(
        300, dtype=bool
    ).tolist()
    assert (
        np.equal(*np.split(minhash.lsh_band_keys(signatures, 0.8), 2)).any(axis=1).all()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_docs"), [(4, "0.8", 256), (2, "0.7", 4)]
)
def test_groups_match_brute_force(spark, width, threshold, block_docs):
    rows = generate_texts_with_duplicates(width, 500, 60)
    result = collect_rows(
        near_duplicate_groups(
            make_corpus(spark, rows), width, float(threshold), block_docs
        ).drop("text")
    )
    assert {
        doc_id: (n_shingles, component_id)
        for doc_id, n_shingles, component_id, _ in result
    } == find_connected_components(rows, width, threshold)
    assert all(
        is_kept == (doc_id == component_id)
        for doc_id, _, component_id, is_kept in result
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (None, "a b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    rows += [(7, "É"), (8, "é"), (9, long_text), (10, f"{long_text} more")]
    result = near_duplicate_groups(
        add_conflicting_columns(make_corpus(spark, rows), "kept", "component_id"),
        shingle_words=1,
    )
    assert collect_rows(result, "doc_id", "n_shingles", "component_id", "kept") == [
        (None, 4, None, True),
        *[(1, 4, 1, True)] * 2,
        (2, 5, 1, False),
        (3, 3, 3, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (4, 5, 6)],
        *[(doc_id, 1, doc_id, True) for doc_id in (7, 8)],
        (9, 300_000, 9, True),
        (10, 300_001, 9, False),
    ]
    assert_columns_preserved(result)


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    tile_dfs = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    text = " ".join(generate_words(random.Random(1), 80))
    rows = [(i, f"{text} {i}") for i in range(1500)] + [
        (0, f"{text} 0"),
        (None, text),
        (None, text),
    ]
    assert collect_rows(
        drop_near_duplicates(make_corpus(spark, rows), block_docs=16), "doc_id"
    ) == [(None,), (None,), (0,)]
    leader_pass_count, residual_pass_count = (df.count() for df in tile_dfs)
    assert leader_pass_count < 5 * 1500 and residual_pass_count == 0


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
