"""Brute-force checks of the minimum-cost flow solver and round-trip tests for resharding."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from linentrace.llm.sharding import (
    ROW_OVERHEAD,
    ShardLayout,
    _assign_blocks,
    infer_shard_layout,
    read_shards,
    reshard,
)
from linentrace.llm.transfers import min_cost_flow
from tests.llm.support import (
    assert_columns_preserved,
    make_corpus,
    add_conflicting_columns,
)
from tests.support import collect_rows


def amount_arrays(shape, max_value):
    return arrays(
        np.int64, shape, elements=st.integers(0, max_value), fill=st.nothing()
    )


def to_flow_matrix(transfers, shape):
    flow = np.zeros(shape, np.int64)
    for source, target, size in transfers:
        flow[source, target] += size
    return flow


@settings(deadline=None)
@given(amount_arrays(3, 2), amount_arrays(3, 4), amount_arrays((3, 3), 9))
def test_min_cost_flow_matches_brute_force(supplies, capacities, costs):
    assume(supplies.sum() <= capacities.sum())
    unit_sources = np.repeat(range(3), supplies)
    assignments = [
        list(targets) for targets in product(range(3), repeat=len(unit_sources))
    ]
    min_cost = min(
        costs[unit_sources, targets].sum()
        for targets in assignments
        if all(targets.count(j) <= capacities[j] for j in range(3))
    )
    flow = to_flow_matrix(min_cost_flow(supplies, capacities, costs), costs.shape)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min_cost


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=6), st.lists(st.integers(0, 20), max_size=6)
)
def test_default_costs_move_only_overflow(sizes, capacities):
    assume(sum(sizes) <= sum(capacities))
    flow = to_flow_matrix(
        min_cost_flow(sizes, capacities), (len(sizes), len(capacities))
    )
    assert (
        (flow >= 0).all()
        and flow.sum(axis=1).tolist() == sizes
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert flow.diagonal().tolist() == list(map(min, sizes, capacities))


def test_overflow_moves_to_fewest_shards():
    assert [
        transfer
        for transfer in min_cost_flow([16, 8, 8, 2], [10] * 4)
        if transfer.source != transfer.target
    ] == [(0, 3, 6)]


def test_transfer_count_is_linear_in_shard_count():
    sizes = np.random.default_rng(1).integers(1 << 30, size=20_000)
    capacity = sizes.sum() // 25_000 + 1
    transfers = min_cost_flow(sizes, [capacity] * 25_000)
    assert len(transfers) < 2 * 25_000
    assert (
        sum(
            transfer.size
            for transfer in transfers
            if transfer.source != transfer.target
        )
        == (sizes - capacity).clip(min=0).sum()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 3)), min_size=1, max_size=30),
    st.integers(1, 6),
)
def test_assigns_every_block_even_if_planned_transfers_are_full(blocks, n_shards):
    sizes, sources = zip(*sorted(blocks, reverse=True), strict=True)
    capacities = [sum(sizes) // n_shards + 1] * n_shards
    targets, _ = _assign_blocks(
        min_cost_flow(np.bincount(sources, sizes), capacities),
        capacities,
        sources,
        sizes,
    )
    assert np.bincount(targets, sizes).max() < capacities[0] + max(sizes)


@pytest.fixture
def layout_of(spark, tmp_path):
    """Return a factory that writes each DataFrame as one shard, under a path that needs escaping."""

    def write_shards(*dfs):
        shard_dirs = [
            str(tmp_path / "old 100%" / str(shard)) for shard in range(len(dfs))
        ]
        for df, shard_dir in zip(dfs, shard_dirs, strict=True):
            df.coalesce(1).write.parquet(shard_dir)
        return infer_shard_layout(spark.read.parquet(*shard_dirs))

    return write_shards


def get_shard_sizes(spark, layout):
    sizes, row_counts = Counter(), Counter()
    for shard, slot, text in collect_rows(
        read_shards(spark, layout), "shard", "slot", "text"
    ):
        assert slot == row_counts[shard]
        row_counts[shard] += 1
        sizes[shard] += len((text or "").encode()) + ROW_OVERHEAD
    return [sizes[shard] for shard in range(len(layout.files))]


def make_hundred_byte_rows(spark, start_id, count):
    return make_corpus(
        spark,
        [(doc_id, f"{doc_id:084d}") for doc_id in range(start_id, start_id + count)],
    )


def test_reshard_moves_only_overflow_and_rewrites_only_changed_shards(
    spark, layout_of, tmp_path
):
    old_layout = layout_of(
        make_hundred_byte_rows(spark, 0, 700),
        make_hundred_byte_rows(spark, 1000, 400),
        make_hundred_byte_rows(spark, 2000, 100),
    )
    new_layout, transfers = reshard(
        spark, old_layout, 3, str(tmp_path / "new"), file_bytes=15_000
    )
    assert [transfer[:2] for transfer in transfers] == [(0, 2)]
    assert transfers[0].size == pytest.approx(30_000, abs=200)
    assert get_shard_sizes(spark, new_layout) == pytest.approx([40_000] * 3, abs=200)
    assert new_layout.files[1] == old_layout.files[1] and len(new_layout.files[0]) == 3
    assert collect_rows(
        read_shards(spark, new_layout), "doc_id", "text"
    ) == collect_rows(read_shards(spark, old_layout), "doc_id", "text")
    assert reshard(spark, new_layout, [41_000] * 3, str(tmp_path / "unused")) == (
        new_layout,
        [],
    )


def test_removed_shard_is_redistributed_at_minimum_cost(spark, layout_of, tmp_path):
    old_layout = layout_of(
        *[make_hundred_byte_rows(spark, 1000 * shard, 100) for shard in range(3)]
    )
    costs = np.array([[1, 1], [1, 1], [5, 1]])
    new_layout, _ = reshard(
        spark, old_layout, [20_000, 16_000], str(tmp_path / "new"), costs
    )
    assert get_shard_sizes(spark, new_layout) == [14_000, 16_000]
    with pytest.raises(ValueError, match="do not fit"):
        reshard(spark, old_layout, [100, 100], str(tmp_path / "unused"))


def test_reshard_handles_edge_case_rows_and_skew(spark, layout_of, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "é" * rng.randrange(200) + str(doc_id % 900)) for doc_id in range(1000)
    ]
    rows += [(None, "common " * 30)] * 1000
    rows += [(None, None), (None, ""), (7, "twice"), (7, "twice")]
    old_layout = layout_of(
        add_conflicting_columns(
            make_corpus(spark, rows),
            "shard",
            "slot",
            "size",
            "target",
            "part",
            "_metadata",
        )
    )
    new_layout, _ = reshard(spark, old_layout, 8, str(tmp_path / "new"))
    sizes = get_shard_sizes(spark, new_layout)
    assert max(sizes) < 1.02 * min(sizes)
    resharded_df = read_shards(spark, new_layout)
    assert Counter(collect_rows(resharded_df, "doc_id", "text")) == Counter(rows)
    assert len(set(collect_rows(resharded_df.filter("text = 'twice'"), "shard"))) == 1
    assert_columns_preserved(resharded_df)


def test_oversized_text_gets_its_own_shard(spark, layout_of, tmp_path):
    old_layout = layout_of(
        make_corpus(spark, [(1, "x" * 2_000_000), (2, "a"), (3, "b")])
    )
    assert sorted(
        get_shard_sizes(spark, reshard(spark, old_layout, 4, str(tmp_path / "new"))[0])
    ) == [0, 17, 17, 2_000_016]


def test_empty_input_produces_empty_shards(spark, layout_of, tmp_path):
    old_layout = layout_of(make_corpus(spark, []))
    for layout in (old_layout, ShardLayout([], old_layout.schema)):
        assert get_shard_sizes(
            spark, reshard(spark, layout, 3, str(tmp_path / "unused"))[0]
        ) == [0, 0, 0]
