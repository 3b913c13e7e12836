"""Property-based tests of invariants across inputs and partitionings, plus pushdown and column pruning checks."""

import re
from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from linentrace.domain import DONE_MARK, FLOWS, INBOUND, OUTBOUND, SKU_IDS
from linentrace.operators import stock
from linentrace.operators.items import (
    collapse_updates_per_tag,
    merge_items,
    to_item_updates,
)
from linentrace.operators.ledger import get_pending_logs, split_valid_logs
from linentrace.sources.tables import (
    LEDGER,
    STOCK_TABLE,
    TAG_ITEMS,
    TAG_LOG,
    scan_table,
)
from tests.support import STOCK_FORM, at, make_df, collect_rows, collect_values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

LOG_ROW_STRATEGY = st.fixed_dictionaries(
    {
        "flow": st.sampled_from(FLOWS),
        "log_id": st.sampled_from(["s1", "s2", None]),
        "rfid_id": st.sampled_from(["A", "B", "unknown", ""]),
        "listing_id": st.sampled_from(["L1", "L2", " ", None]),
        "warehouse_name": st.just("Place"),
        "received_at": st.sampled_from([at("09:00"), at("10:00"), None]),
    }
)
STOCK_ENTRY_STRATEGY = st.fixed_dictionaries(
    {
        "warehouse_id": st.sampled_from(["D1", "D2", None]),
        "category": st.sampled_from([*INBOUND, *OUTBOUND, "other"]),
        "bathmat": st.integers(-50, 50).map(str),
        "done": st.sampled_from([None, "", DONE_MARK]),
    }
)


def make_log_df(spark, rows):
    return make_df(
        spark, TAG_LOG, *[row | {"seq": seq} for seq, row in enumerate(rows)]
    )


@few_examples
@given(st.lists(LOG_ROW_STRATEGY, min_size=10, max_size=40))
def test_merge_preserves_items_and_is_idempotent_after_repartitioning(spark, rows):
    items_df = make_df(spark, TAG_ITEMS, ("A", None, "OLD"), ("B",), ("C",))
    valid_df, invalid_df = split_valid_logs(make_log_df(spark, rows))
    merged_df = merge_items(items_df, valid_df)
    assert collect_values(
        valid_df.unionByName(invalid_df.drop("reason")), "seq"
    ) == list(range(len(rows)))
    assert collect_values(merged_df, "rfid_id") == ["A", "B", "C"]
    assert collect_rows(
        merge_items(merged_df, valid_df.repartition(5))
    ) == collect_rows(merged_df)


@few_examples
@given(st.lists(LOG_ROW_STRATEGY, min_size=10, max_size=40), st.integers(1, 9))
def test_collapsing_updates_in_batches_matches_single_pass(spark, rows, split_seq):
    updates_df = to_item_updates(make_log_df(spark, rows))
    partially_collapsed_df = collapse_updates_per_tag(
        updates_df.filter(f"seq >= {split_seq}")
    ).unionByName(updates_df.filter(f"seq < {split_seq}"))
    assert collect_rows(
        collapse_updates_per_tag(partially_collapsed_df)
    ) == collect_rows(collapse_updates_per_tag(updates_df))


@few_examples
@given(st.lists(STOCK_ENTRY_STRATEGY, min_size=10, max_size=40))
def test_balances_change_by_net_of_open_movements(spark, entries):
    signs = dict.fromkeys(INBOUND, 1) | dict.fromkeys(OUTBOUND, -1)
    expected_deltas = Counter()
    for entry in entries:
        if entry["done"] != DONE_MARK:
            expected_deltas[entry["warehouse_id"]] += signs.get(
                entry["category"], 0
            ) * int(entry["bathmat"])
    form_df = make_df(spark, STOCK_FORM, *entries)
    stock_df = make_df(
        spark,
        STOCK_TABLE,
        *[(0, warehouse_id, SKU_IDS["bathmat"], 100) for warehouse_id in ("D1", "D2")],
    )
    updated_df = stock.apply_table_deltas(
        stock_df,
        stock.compute_net_stock_deltas(stock.get_open_movements(form_df)),
        date(2025, 6, 1),
    )
    assert collect_rows(updated_df, "listing_id", "current_quantity") == [
        (warehouse_id, 100 + expected_deltas[warehouse_id])
        for warehouse_id in ("D1", "D2")
    ]
    assert stock.get_open_movements(stock.mark_entries_done(form_df)).isEmpty()


def test_get_pending_logs_pushes_down_filters_and_prunes_columns(
    spark, odd_dir, capsys
):
    pending_df = get_pending_logs(
        scan_table(spark, odd_dir, TAG_LOG),
        scan_table(spark, odd_dir, LEDGER),
        ["gate"],
    )
    pending_df.select("seq").explain("formatted")
    plan = capsys.readouterr().out
    for pushed_filter in (
        "EqualTo(flow,gate)",
        "Not(EqualTo(processed,true))",
        "EqualTo(log_type,receiving)",
    ):
        assert pushed_filter in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "seq:bigint,flow:string,log_id:string,processed:boolean",
        "log_id:string,log_type:string",
    ]
