"""Tests that worksheet imports and tag log archiving are idempotent."""

from dataclasses import replace

import pytest

from linentrace.domain import DONE_MARK, REGULAR_RECEIPT, SKU_IDS
from linentrace.operators.gate import unprocessed_reads
from linentrace.operators.stock import unpivot_stock_entries
from linentrace.plans import exchange
from linentrace.plans.stock import sync_stockhouse
from linentrace.sources.archive import read_archive
from linentrace.sources.sheets import BALANCE_SHEET
from linentrace.sources.tables import (
    GATE_STAGING,
    STOCK_BALANCES,
    STOCK_ENTRIES,
    STOCK_TABLE,
    TAG_LOG,
)
from tests.support import (
    STOCK_FORM,
    append_rows,
    at,
    make_df,
    collect_rows,
    collect_values,
)

FORM_HEADER = (
    "row_no,区分,"
    + ",".join(SKU_IDS)
    + ",transaction_id,日付,ユーザー,倉庫ID,倉庫名,処理済"
)


def test_stock_form_import_handles_new_columns_and_adds_only_new_rows(
    store_of, tmp_path
):
    store = store_of({STOCK_BALANCES: []})
    first_line = f"1,{REGULAR_RECEIPT},5"
    (tmp_path / "may.csv").write_text(
        f"{FORM_HEADER}\n{first_line}\n", encoding="utf-8"
    )
    june_csv = f"robe no. 2,{FORM_HEADER}\n,{first_line}\n7,2,{REGULAR_RECEIPT}\n"
    (tmp_path / "june.csv").write_text(june_csv, encoding="utf-8")

    exchange.import_stock_form(store, str(tmp_path / "may.csv"))
    sync_stockhouse(store, at("09:00"))
    assert [
        exchange.import_stock_form(store, str(tmp_path / "june.csv")).n_done
        for _ in range(2)
    ] == [1, 0]

    entries_df = store.read(STOCK_ENTRIES)
    assert collect_rows(entries_df, "row_no", "done") == [(1, DONE_MARK), (2, "")]
    assert collect_rows(unpivot_stock_entries(entries_df), "sku_name", "qty") == [
        ("bathmat", 5),
        ("robe no. 2", 7),
    ]


def test_reimport_applies_corrections_once_and_ignores_done_entries(store_of, tmp_path):
    store = store_of({STOCK_BALANCES: [(1, "D1", None, SKU_IDS["bathmat"], None, "0")]})
    results = []
    for i, (first_qty, category) in enumerate(
        [(5, "typo"), (500, REGULAR_RECEIPT), (500, REGULAR_RECEIPT)]
    ):
        lines = [
            f"1,{REGULAR_RECEIPT},{first_qty}",
            f"2,{category},20",
            "3,unknown,100",
        ]
        form_path = tmp_path / f"{i}.csv"
        form_path.write_text(
            "\n".join([FORM_HEADER, *[f"{line}{',' * 11}D1" for line in lines]]),
            encoding="utf-8",
        )
        n_imported = exchange.import_stock_form(store, str(form_path)).n_done
        sync_stockhouse(store, at("09:00"))
        results.append(
            (n_imported, *collect_values(store.read(STOCK_BALANCES), "quantity"))
        )
    assert results == [(3, "5"), (1, "25"), (0, "25")]
    assert collect_values(store.read(STOCK_TABLE), "current_quantity") == [25]
    assert collect_rows(store.read(STOCK_ENTRIES), "row_no", "done") == [
        (1, DONE_MARK),
        (2, DONE_MARK),
        (3, ""),
    ]


def test_edited_balances_are_imported_and_used_by_later_syncs(store_of, tmp_path):
    sku_id = SKU_IDS["bathmat"]
    balances = [
        (row_no, f"D{row_no}", None, sku_id, None, quantity)
        for row_no, quantity in enumerate(["many", " 07", "1"])
    ]
    store = store_of({STOCK_FORM: [], STOCK_BALANCES: balances})
    sync_stockhouse(store, at("09:00"))
    exchange.export_balances(store, str(tmp_path / "export"))
    (export_path,) = (tmp_path / "export").glob("*.csv")
    edited_path = tmp_path / "edited.csv"
    edited_path.write_bytes(
        export_path.read_bytes()
        .replace(b"many", b"10")
        .replace(b"2,D2", b"9,D9")
        .replace(b"row_no", b"#")
    )

    assert [
        exchange.import_balances(store, str(edited_path)).n_done for _ in range(2)
    ] == [3, 0]
    stored_rows = collect_rows(
        store.read(exchange.EDITED_BALANCES), "row_no", "quantity", "change"
    )
    assert stored_rows == [(0, "10", "repaired"), (1, " 07", "kept"), (9, "1", "added")]
    entries = [
        {
            "row_no": row_no,
            "category": REGULAR_RECEIPT,
            "warehouse_id": f"D{row_no}",
            "bathmat": "2",
        }
        for row_no in (0, 9)
    ]
    append_rows(store, STOCK_FORM, *entries)
    sync_stockhouse(store, at("09:00"))
    assert collect_rows(store.read(BALANCE_SHEET), "row_no", "quantity") == [
        (0, "12"),
        (1, " 07"),
        (9, "3"),
    ]
    assert collect_rows(store.read(STOCK_TABLE), "row_no", "current_quantity") == [
        (0, 12),
        (1, 7),
        (9, 3),
    ]


def test_gate_sheet_import_stages_reads(store_of, tmp_path):
    store = store_of({})
    lines = [
        "header",
        "1,r1,2025-06-01T09:00:00.000001,G1,A,,,,,, false",
        "2,r2,,G1,A,,,,,,0",
    ]
    (tmp_path / "gate.csv").write_text("\n".join(lines))
    assert [
        exchange.import_gate_sheet(store, str(tmp_path / "gate.csv")).n_done
        for _ in range(2)
    ] == [2, 0]
    assert collect_values(
        unprocessed_reads(store.read(GATE_STAGING)), "read_timestamp"
    ) == [at("09:00:00.000001")]


def test_import_rejects_duplicate_row_numbers(store_of, tmp_path):
    (tmp_path / "gate.csv").write_text("header\n1,r1\n1,r2\n")
    with pytest.raises(ValueError, match="row_no"):
        exchange.import_gate_sheet(store_of({}), str(tmp_path / "gate.csv"))


def test_archiving_is_incremental_and_idempotent(store_of, tmp_path):
    store = store_of({TAG_LOG: [(1, "gate")]})
    archive_path = str(tmp_path / "archive")
    exchange.archive_tag_log(store, archive_path)
    with store.step("arrivals") as step:
        step.append(TAG_LOG, make_df(store.spark, TAG_LOG, (2, "gate")))
    for _ in range(2):
        exchange.archive_tag_log(store, archive_path)
    assert collect_values(read_archive(store.spark, archive_path), "seq") == [1, 2]
