"""Tests for per-key reductions, merges and connected components."""

from random import Random

from pyspark.sql import functions as F

from linentrace.operators import keyed
from linentrace.operators.components import connected_components
from tests.support import make_df, get_physical_plan, collect_rows, collect_values


def test_update_matched_overwrites_with_null_and_never_inserts(spark):
    schema = "key string, value string"
    target_df = make_df(
        spark, schema, ("a", "old"), ("a", "older"), ("b", "old"), (None, "old")
    )
    source_df = make_df(spark, schema, ("a", None), ("z", "new"), (None, "new"))
    merged_df = keyed.update_matched(
        target_df, source_df, ["key"], {"value": F.col("new.value")}
    )
    assert collect_rows(merged_df) == [
        (None, "old"),
        ("a", None),
        ("a", None),
        ("b", "old"),
    ]


def test_nulls_sort_first_and_null_keys_form_a_group(spark):
    df = make_df(
        spark,
        "key string, time int, id int",
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 1, 2),
        (None, 5, 3),
    )
    assert collect_values(
        keyed.get_last_per_key(df, ["key"], ["time", "id"]), "id"
    ) == [2, 3]
    assert collect_values(
        keyed.get_first_per_key(df, ["key"], ["time", "id"]), "id"
    ) == [3, 9]


def test_prefilter_uses_keys_for_small_batch_and_key_range_for_large_batch(spark):
    history_df = make_df(spark, "key string", ("a",), ("b",), ("c",), ("d",), (None,))
    batch_df = make_df(spark, "key string", ("a",), ("c",), (None,))
    assert collect_values(
        keyed.prefilter_by_batch_keys(history_df, batch_df, ["key"]), "key"
    ) == [None, "a", "c"]
    assert (
        collect_values(
            keyed.prefilter_by_batch_keys(history_df, batch_df.limit(0), ["key"]), "key"
        )
        == []
    )
    range_filtered_df = keyed.prefilter_by_batch_keys(
        history_df, batch_df, ["key"], max_keys=1
    )
    assert collect_values(range_filtered_df, "key") == [None, "a", "b", "c"]
    assert "Broadcast" not in get_physical_plan(range_filtered_df)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(0).sample(range(10_000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(max(star), node) for node in star],
    ]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]], strict=True)] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_rows(
        connected_components(make_df(spark, "a int, b int", *edges), "a", "b")
    ) == sorted(expected)
