"""Tests for incremental runs: cost scales with the new rows, and streaming and batch jobs do not duplicate work."""

from dataclasses import replace
from pathlib import Path

import pytest

from linentrace.analytics.readers import estimate_distinct_tags
from linentrace.operators.items import merge_items
from linentrace.plans import cycle
from linentrace.plans.inventory import register_tags, update_inventory
from linentrace.queries import RUN_TIME
from linentrace.sources.tables import (
    API_REQUESTS,
    CLEANING_TOURS,
    GATE_READERS,
    GATE_STAGING,
    HANDHELD_STAGING,
    LEDGER,
    PICK_STAGING,
    TAG_ITEMS,
    TAG_LOG,
)
from tests.gate_rows import read
from tests.support import (
    append_rows,
    at,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
    capture_row_metrics,
)

HISTORY_SIZE = 3000


def make_log_row(seq, flow, log_id, tag, time_of_day="09:00"):
    return (seq, flow, log_id, tag, "Dock", "W1", None, None, at(time_of_day), False)


def test_incremental_cycle_does_not_reprocess_history(store_of):
    def make_rows_by_table(seq):
        return {
            HANDHELD_STAGING: (seq, f"h{seq:05}", "A", "Dock", "W1", False),
            PICK_STAGING: (seq, f"p{seq:05}", f"c{seq:05}", "END", "B", False, False),
            CLEANING_TOURS: (seq, f"c{seq:05}", "L1", "Room"),
        }

    def run_incremental_cycle(seq):
        for table, row in make_rows_by_table(seq).items():
            append_rows(store, table, row)
        with capture_row_metrics(store.spark) as metrics:
            assert [
                report.n_done for report in cycle.run_full_update(store, RUN_TIME)
            ] == [1, 1, 0, 1, 1]
        return metrics

    backlog = {
        table: [make_rows_by_table(seq)[table] for seq in range(HISTORY_SIZE)]
        for table in make_rows_by_table(0)
    }
    store = store_of(backlog | {TAG_ITEMS: [("A",), ("B",)]})
    cycle.run_full_update(store, RUN_TIME)
    run_incremental_cycle(HISTORY_SIZE)
    metrics = run_incremental_cycle(HISTORY_SIZE + 1)
    assert (
        0 < max(metrics["read"], metrics["shuffled"]) < 100
        and 0 < metrics["written"] < 20
    )


def test_merge_items_shuffles_each_side_once(store_of):
    store = store_of(
        {TAG_LOG: [make_log_row(1, "gate", "g1", "A")], TAG_ITEMS: [("A",)]}
    )
    with override_spark_conf(store.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            get_physical_plan(
                merge_items(store.read(TAG_ITEMS), store.read(TAG_LOG))
            ).count("Exchange")
            == 2
        )


def test_new_tag_is_registered_once_and_receives_later_updates(store_of):
    existing_tag, new_tag = "A" * 24, "A" * 23 + "0"
    store = store_of(
        {
            TAG_ITEMS: [(existing_tag,)],
            TAG_LOG: [make_log_row(1, "gate", "g1", new_tag)],
            PICK_STAGING: [],
        }
    )
    assert [register_tags(store).n_done for _ in range(2)] == [1, 0]
    append_rows(store, TAG_LOG, make_log_row(2, "shipping", "s1", new_tag))
    assert update_inventory(store, RUN_TIME, "shipping").matched_items == 1
    assert collect_rows(store.read(TAG_ITEMS), "rfid_id", "status") == [
        (new_tag, "Shipping"),
        (existing_tag, None),
    ]


def test_update_inventory_matches_nothing_when_items_table_is_empty(store_of):
    store = store_of({TAG_ITEMS: [], TAG_LOG: [make_log_row(1, "gate", "g1", "A")]})
    with override_spark_conf(store.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert update_inventory(store, RUN_TIME, "gate").matched_items == 0
