"""Tests for the tables written by the stock jobs."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from linentrace.domain import (
    DEFECTIVE,
    DONE_MARK,
    REGULAR_ISSUE,
    REGULAR_RECEIPT,
    SKU_IDS,
)
from linentrace.operators.stock import get_open_movements, unpivot_stock_entries
from linentrace.plans import stock
from linentrace.sources.sheets import STOCK_LONG_FORM
from linentrace.sources.tables import STOCK_BALANCES, STOCK_ENTRIES, STOCK_TABLE
from tests.support import STOCK_FORM, make_df, collect_rows, collect_values

NOW = datetime(2025, 6, 1, 15, tzinfo=UTC)


def make_stock_entry(row_no, category, stockroom="D1", **cells):
    return {"row_no": row_no, "warehouse_id": stockroom, "category": category, **cells}


def make_stock_balance(row_no, sku, quantity):
    return {
        "row_no": row_no,
        "warehouse_id": "D1",
        "sku_id": SKU_IDS[sku],
        "quantity": quantity,
    }


def test_sync_updates_balances_and_stock_table_once_and_marks_entries_done(store_of):
    entries = [
        make_stock_entry(
            1,
            REGULAR_RECEIPT,
            bathmat="5",
            bathtowel="abc",
            handtowel="2",
            bathrobe="2",
        ),
        make_stock_entry(2, REGULAR_ISSUE, bathmat="3", bathtowel="4"),
        make_stock_entry(3, REGULAR_RECEIPT, bathmat="100", done=DONE_MARK),
        make_stock_entry(4, "other", bathmat="7"),
        make_stock_entry(5, DEFECTIVE, "D9", bathmat="1"),
    ]
    balances = [
        make_stock_balance(1, "bathmat", "10"),
        make_stock_balance(2, "bathtowel", ""),
        make_stock_balance(3, "handtowel", "many"),
    ]
    store = store_of(
        {
            STOCK_FORM: entries,
            STOCK_BALANCES: [*balances, make_stock_balance(4, "bathmat", "50")],
        }
    )

    assert [stock.sync_stockhouse(store, NOW).n_done for _ in range(2)] == [3, 0]

    assert collect_rows(
        store.read(STOCK_BALANCES), "row_no", "quantity", "updated_on"
    ) == [
        (1, "12", "2025-06-02"),
        (2, "-4", "2025-06-02"),
        (3, "many", None),
        (4, "50", None),
    ]
    assert collect_rows(store.read(STOCK_TABLE), "row_no", "current_quantity") == [
        (1, 12),
        (2, -4),
        (3, 2),
        (4, 52),
    ]
    assert set(collect_values(store.read(STOCK_TABLE), "recorded_at")) == {
        date(2025, 6, 2)
    }
    assert collect_values(
        store.read(STOCK_ENTRIES).filter("done IS NULL"), "row_no"
    ) == [4]
    assert collect_rows(
        store.read(stock.UNAPPLIED_DELTAS), "quantity", "net_delta"
    ) == [("many", 2)]
    assert collect_rows(store.read(stock.STOCK_SYNC_TOTALS)) == [(NOW, 3, 1, 7)]
    assert store.read(STOCK_LONG_FORM).count() == 7


def test_incremental_sync_applies_only_new_entries(store_of):
    initial_entries = [make_stock_entry(1, REGULAR_RECEIPT, bathmat="5")]
    store = store_of(
        {
            STOCK_FORM: initial_entries,
            STOCK_BALANCES: [make_stock_balance(1, "bathmat", "")],
        }
    )
    stock.sync_stockhouse(store, NOW)
    with store.step("arrivals") as step:
        step.append(
            STOCK_ENTRIES,
            make_df(
                store.spark,
                STOCK_FORM,
                make_stock_entry(2, REGULAR_ISSUE, bathmat="-1"),
            ),
        )
    stock.sync_stockhouse(store, NOW)
    assert collect_values(store.read(STOCK_BALANCES), "quantity") == ["6"]
    assert collect_values(store.read(STOCK_TABLE), "current_quantity") == [6]


def test_quantity_overflow_does_not_fail_sync(store_of):
    entries = [
        make_stock_entry(row_no, REGULAR_ISSUE, bathmat=str(-(2**63)))
        for row_no in (1, 2)
    ]
    store = store_of(
        {STOCK_FORM: entries, STOCK_BALANCES: [make_stock_balance(1, "bathmat", "0")]}
    )
    stock.sync_stockhouse(store, NOW)
    assert collect_values(store.read(STOCK_BALANCES), "quantity") == [str(2**64)]
    assert collect_values(store.read(STOCK_TABLE), "current_quantity") == [None]


@pytest.mark.parametrize("column", ["pillowcase", "done"])
def test_form_missing_required_column_is_rejected(spark, column):
    with pytest.raises(ValueError, match=column):
        get_open_movements(make_df(spark, STOCK_FORM).drop(column))


def test_unpivot_picks_up_new_sku_columns(spark):
    form_df = make_df(
        spark, STOCK_FORM, make_stock_entry(1, DEFECTIVE, bathrobe="2")
    ).withColumnRenamed("bathrobe", "robe no. 2")
    assert collect_rows(unpivot_stock_entries(form_df), "sku_name", "qty") == [
        ("robe no. 2", 2)
    ]


def test_empty_long_form_is_written_with_header(store_of):
    store = store_of({STOCK_FORM: [make_stock_entry(1, "other", bathmat="1")]})
    stock.publish_long_form(store)
    (csv_path,) = Path(store.paths(STOCK_LONG_FORM)[0]).glob("*.csv")
    assert (
        csv_path.read_text(encoding="utf-8")
        == "transaction_id,日付,ユーザー,倉庫ID,倉庫名,区分,SKU名,数量\n"
    )


def test_entries_with_unparseable_dates_are_quarantined_unchanged(store_of):
    raw_dates = ["2025/6/1", "2025/6/31", None]
    store = store_of(
        {
            STOCK_FORM: [
                make_stock_entry(row_no, "", entry_date=raw_date)
                for row_no, raw_date in enumerate(raw_dates)
            ]
        }
    )
    stock.quarantine_undated_entries(store)
    assert collect_rows(store.read(stock.UNDATED_ENTRIES)) == collect_rows(
        store.read(STOCK_ENTRIES).filter("row_no > 0")
    )
