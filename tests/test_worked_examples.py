"""Test reports against hand-computed results on small inputs with ties, nulls and boundary values."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from linentrace.domain import (
    DEFECTIVE,
    DONE_MARK,
    EXTRA_RECEIPT,
    REGULAR_ISSUE,
    REGULAR_RECEIPT,
    TRANSFER_OUT,
)
from linentrace.plans.reports import PICKING_LOG_HEADERS, refresh_picking_lists
from linentrace.queries.catalog import QUERIES
from linentrace.sources.tables import (
    API_REQUESTS,
    CLEANING_TOURS,
    GATE_READERS,
    GATE_STAGING,
    HANDHELD_STAGING,
    LEDGER,
    PICK_STAGING,
    ROOM_KITS,
    SKIP_LOG,
    STOCK_BALANCES,
    TAG_ITEMS,
    TAG_LOG,
)
from tests.support import STOCK_FORM, at, collect_rows

MAT, TOWEL = "537545", "847415"
ONE_MICROSECOND = timedelta(microseconds=1)
NINE = at("09:00")
TEN = at("10:00")
NOON = at("12:00")


@pytest.fixture
def answer(store_of):
    """Return a function that runs a query on the given tables and collects sorted rows, optionally selecting columns."""

    def run_query(query_name, tables, *columns):
        store = store_of(tables)
        return collect_rows(QUERIES[query_name](store.spark, store.data_dir), *columns)

    return run_query


def make_log_row(seq, tag, place, received_at, flow="gate", **overrides):
    location_fields = {
        "listing_id": place,
        "warehouse_name": place,
        "received_at": received_at,
    }
    return (
        {
            "seq": seq,
            "flow": flow,
            "log_id": f"s{seq}",
            "rfid_id": tag,
            "processed": False,
        }
        | location_fields
        | overrides
    )


def make_item(tag, sku=None, **overrides):
    return {"rfid_id": tag, "sku_id": sku} | overrides


def make_handheld_scan(
    seq, log_id, tags, received_at=NINE, place="W1", processed=False
):
    return (seq, log_id, tags, place, place, processed, received_at)


def make_pick_row(seq, cleaning_id, sku, tags, formatted=False):
    return (seq, None, cleaning_id, sku, tags, formatted, False)


def make_stock_entry(row_no, category, entry_date=None, stockroom="D1", **cells):
    return {
        "row_no": row_no,
        "category": category,
        "entry_date": entry_date,
        "warehouse_id": stockroom,
    } | cells


def test_skip_reasons(answer):
    tables = {
        HANDHELD_STAGING: [
            make_handheld_scan(1, "h", " ,"),
            make_handheld_scan(2, "h", None, processed=None),
            make_handheld_scan(3, "h", "A"),
        ],
        PICK_STAGING: [
            make_pick_row(1, None, "END", ""),
            make_pick_row(2, "c1", "END", "A"),
            make_pick_row(3, "c1", "end", "A"),
            make_pick_row(4, "x", MAT, ""),
        ],
        CLEANING_TOURS: [(1, "c1"), (2, None)],
        TAG_LOG: [
            make_log_row(1, "", None, None),
            make_log_row(2, " ", " ", None),
            make_log_row(3, None, "W1", None, processed=None),
        ],
    }
    assert answer("skip_reasons", tables, "skipped_by", "seq", "reason") == [
        ("handheld_sync", 1, "empty tag list"),
        (
            "inventory_update",
            1,
            "missing rfid_id; missing listing_id; missing warehouse_name",
        ),
        ("picking_sync", 1, "empty tag list; unknown cleaning_id"),
        ("picking_sync", 3, "invalid sku"),
    ]


def test_skip_alerts(answer):
    window_start = datetime(2025, 6, 1, 9, tzinfo=UTC)
    reasons = [None] * 3 + ["unspecified"] * 2 + ["worse"] * 5
    skips = [("s1", None, "picking", reason, None, window_start) for reason in reasons]
    skips += [
        (
            None,
            None,
            "picking",
            "rare",
            None,
            window_start + timedelta(hours=1) - ONE_MICROSECOND,
        )
    ]
    skips += [
        ("s2", None, "picking", "rare", None, window_start + timedelta(hours=1))
    ] * 10
    assert answer("skip_alerts", {SKIP_LOG: skips}) == [
        ("picking", window_start, 11, 1, "unspecified")
    ]


def test_skip_log_retention(answer):
    cutoff = datetime(2025, 5, 31, 15, tzinfo=UTC)
    cases = [
        ("old", cutoff - ONE_MICROSECOND),
        ("edge", cutoff),
        ("edge", cutoff),
        ("future", cutoff + timedelta(days=99)),
    ]
    skips = [
        (log_id, None, "picking", None, None, timestamp) for log_id, timestamp in cases
    ]
    assert answer("skip_log_retention", {SKIP_LOG: skips}, "log_id") == [
        ("edge",),
        ("edge",),
        ("future",),
    ]


def test_submission_batches(answer):
    scans = [make_handheld_scan(10 * seq, "s", "A,A") for seq in range(10, 0, -1)]
    scans += [
        make_handheld_scan(5, "s", None),
        make_handheld_scan(1, "s", "A", processed=None),
    ]
    picks = [
        make_pick_row(7, None, "END", "A, ,B"),
        make_pick_row(8, "c", MAT, "A"),
        make_pick_row(9, "c", "END", "A", formatted=None),
    ]
    assert answer(
        "submission_batches", {HANDHELD_STAGING: scans, PICK_STAGING: picks}
    ) == [
        ("handheld", 1, 5, 90, 10, 18),
        ("handheld", 2, 100, 100, 1, 2),
        ("picking", 1, 7, 7, 1, 2),
    ]


def test_ledger_gap_audit(answer):
    log = [
        make_log_row(seq, tag, location, None, log_id="s")
        for seq, (tag, location) in enumerate(["AW", "AW", "BW", ("C", "")])
    ]
    log += [make_log_row(8, "A", "W", None), make_log_row(9, "A", "W", None)]
    ledger = [("s", tag, "receiving") for tag in ("A", "A", "C", "")]
    ledger += [("s8", "A", "receiving"), (None, "A", "picking")]
    assert answer("ledger_gap_audit", {TAG_LOG: log, LEDGER: ledger}) == [
        ("receiving", "s", 2, 2, 1, 1)
    ]


def test_staging_log_reconciliation(answer):
    submissions = [("s1", "A,A,B"), ("s1", "A"), ("s2", " A "), ("s3", "A"), ("", "A")]
    scans = [
        make_handheld_scan(seq, log_id, tags, processed=True)
        for seq, (log_id, tags) in enumerate(submissions)
    ]
    log_entries = [
        ("s1", "A", "handheld"),
        ("s1", None, "handheld"),
        ("s2", "A", "handheld"),
        ("s3", "A", "gate"),
    ]
    log = [
        (seq, flow, log_id, tag) for seq, (log_id, tag, flow) in enumerate(log_entries)
    ]
    assert answer(
        "staging_log_reconciliation", {HANDHELD_STAGING: scans, TAG_LOG: log}
    ) == [
        ("s1", 3, 2, 2, 1, "both"),
        ("s2", 1, 1, 0, 0, "ok"),
        ("s3", 1, 0, 1, 0, "missing"),
    ]


def test_double_submissions(answer):
    scans = [
        make_handheld_scan(1, "", "A,B", place=None),
        make_handheld_scan(2, "", "B, A,A", place=None),
        make_handheld_scan(3, "s", "A,B", at("09:10")),
    ]
    scans += [
        make_handheld_scan(4, "s", "A,B", at("09:20") + ONE_MICROSECOND),
        make_handheld_scan(5, "s", "a,B"),
        make_handheld_scan(6, "s", "A,B", None),
    ]
    assert answer("double_submissions", {HANDHELD_STAGING: scans}) == [
        (2, 1, 2, False, True),
        (3, 2, 2, False, False),
    ]


def test_unregistered_tags(answer):
    registered_tag = "A" * 24
    well_formed_tag = "B" * 24
    log = [
        make_log_row(1, registered_tag, "W1", NINE),
        make_log_row(2, registered_tag.lower(), "", None),
        make_log_row(3, f"{well_formed_tag}\n", "W1", NINE),
        make_log_row(4, "", "W1", NINE),
    ]
    log += [
        make_log_row(5, well_formed_tag, "W1", TEN),
        make_log_row(6, well_formed_tag, "W1", NINE),
        make_log_row(7, well_formed_tag, "W2", None),
    ]
    assert answer(
        "unregistered_tags", {TAG_LOG: log, TAG_ITEMS: [make_item(registered_tag)]}
    ) == [
        (well_formed_tag, "well_formed", 3, 2, NINE, TEN),
        (f"{well_formed_tag}\n", "malformed", 1, 1, NINE, NINE),
        (registered_tag.lower(), "wrong_case", 1, 0, None, None),
    ]


def test_tag_registration(answer):
    registered_tag = "A" * 24
    new_tag = "A" * 8 + "0" * 16
    foreign_tag = "B" * 24
    log = [
        make_log_row(1, new_tag, "L1", NINE, "picking", source="form"),
        make_log_row(2, new_tag, "W1", None),
        make_log_row(3, new_tag, "", TEN),
    ]
    log += [
        make_log_row(4, foreign_tag, "W1", NINE),
        make_log_row(5, registered_tag, "W1", NINE),
        make_log_row(6, new_tag[:-1], "W1", NINE),
    ]
    picks = [
        make_pick_row(1, "c", TOWEL, f"{new_tag},{new_tag}"),
        make_pick_row(2, "c", MAT, new_tag),
        make_pick_row(3, "c", "END", new_tag),
        make_pick_row(4, "c", "END", new_tag),
    ]
    assert answer(
        "tag_registration",
        {TAG_LOG: log, TAG_ITEMS: [make_item(registered_tag)], PICK_STAGING: picks},
    ) == [
        (
            new_tag,
            "Picking",
            new_tag,
            "form",
            "2025-06-01 09:00:00.000000",
            "L1",
            "L1",
            MAT,
            True,
        ),
        (registered_tag, *[None] * 7, False),
    ]


def test_latest_sighting_per_tag(answer):
    log = [
        make_log_row(1, "A", "W1", TEN),
        make_log_row(2, "A", "", TEN),
        make_log_row(3, "A", "W3", NINE),
        make_log_row(4, "A", "W4", None),
    ]
    log += [make_log_row(5, "A", None, NOON), make_log_row(6, "", "W1", None)]
    assert answer(
        "latest_sighting_per_tag", {TAG_LOG: log}, "rfid_id", "seq", "n_rows"
    ) == [("", 6, 1), ("A", 2, 4)]


def test_inventory_as_of(answer):
    midnight = at("00:00")
    log = [
        make_log_row(1, "A", "W1", midnight),
        make_log_row(2, "A", "W2", midnight, "shipping"),
        make_log_row(3, "A", "", midnight),
    ]
    log += [
        make_log_row(4, "A", "W4", midnight, "repair"),
        make_log_row(5, "B", "W1", midnight + ONE_MICROSECOND),
        make_log_row(6, "C", "W1", midnight),
    ]
    items = [make_item("A", MAT), make_item("B", status="Picking", listing_id="L1")]
    assert answer("inventory_as_of", {TAG_LOG: log, TAG_ITEMS: items}) == [
        ("A", MAT, 2, "Shipping", "W2", "W2", midnight),
        ("B", *[None] * 6),
    ]


def test_inventory_drift_audit(answer):
    log = [
        make_log_row(1, "A", "W1", NINE),
        make_log_row(2, "A", "W2", TEN),
        make_log_row(3, "B", "L1", None, "picking"),
        make_log_row(4, "C", "W1", NINE),
    ]
    ledger = [
        ("s1", "A", "receiving"),
        ("s2", "A", "picking"),
        ("s3", "B", "picking"),
        *[("s4", "C", "receiving")] * 2,
    ]
    items = [
        make_item("A", status="receiving", listing_id="W1"),
        make_item("B", status="picking", listing_id="L1"),
        make_item("C"),
        make_item("D"),
    ]
    assert answer(
        "inventory_drift_audit", {TAG_LOG: log, LEDGER: ledger, TAG_ITEMS: items}
    ) == [
        ("B", "picking", "Picking", "L1", "L1", 3),
        ("C", None, "receiving", None, "W1", 4),
    ]


def test_overdue_linen(answer):
    cutoff = at("00:00", "2025-06-17")
    log = [
        make_log_row(1, "A", None, cutoff - ONE_MICROSECOND, "picking"),
        make_log_row(2, "A", "W1", at("00:00", "2025-07-01") + ONE_MICROSECOND),
    ]
    log += [
        make_log_row(3, "B", "L1", cutoff, "picking"),
        make_log_row(4, "C", "L1", NINE, "picking"),
        make_log_row(5, "C", "W1", NINE),
    ]
    tables = {TAG_LOG: log, TAG_ITEMS: [make_item(tag, MAT) for tag in "ABC"]}
    assert answer("overdue_linen", tables) == [
        ("A", MAT, "s1", None, None, cutoff - ONE_MICROSECOND, 14)
    ]


def test_stocktake_reconciliation(answer):
    scans = [
        make_handheld_scan(1, "s", "X,Y,Z", TEN),
        make_handheld_scan(2, "s", "A,B,C", TEN),
        make_handheld_scan(3, "s", "A,A,A,A", TEN),
    ]
    log = [
        make_log_row(1, "A", "W1", NINE),
        make_log_row(2, "B", "W2", NINE),
        make_log_row(3, "C", "W1", TEN),
        make_log_row(4, "D", "W2", NINE),
    ]
    log += [make_log_row(5, "D", "W1", NINE), make_log_row(6, "D", "W2", TEN)]
    assert answer(
        "stocktake_reconciliation", {HANDHELD_STAGING: scans, TAG_LOG: log}
    ) == [
        ("W1", "A", 2, "W1", "found"),
        ("W1", "B", 2, "W2", "unexpected"),
        ("W1", "C", 2, None, "unexpected"),
        ("W1", "D", 2, "W1", "missing"),
    ]


ROUND_TRIP_LOG_ROWS = [
    make_log_row(1, "A", "W1", NINE),
    make_log_row(9, "A", "W1", at("09:30")),
    make_log_row(3, "A", "L1", TEN, "picking"),
]
ROUND_TRIP_LOG_ROWS += [
    make_log_row(4, "A", "W1", TEN, "handheld"),
    make_log_row(5, "A", " ", NOON),
    make_log_row(6, "A", "W9", None),
]


def test_tag_location_history(answer):
    assert answer("tag_location_history", {TAG_LOG: ROUND_TRIP_LOG_ROWS}) == [
        ("A", 1, "W1", "gate", NINE, TEN, 2),
        ("A", 2, "L1", "picking", TEN, TEN, 1),
        ("A", 3, "W1", "handheld", TEN, None, 1),
    ]


def test_location_flows(answer):
    log = [
        *ROUND_TRIP_LOG_ROWS,
        make_log_row(7, "B", "W1", TEN),
        make_log_row(8, "B", "L1", NOON),
    ]
    assert answer("location_flows", {TAG_LOG: log}) == [
        ("L1", "W1", 1, 1, 0.0),
        ("W1", "L1", 2, 2, 1.25),
    ]


def test_daily_tags_on_hand(answer):
    log = [
        make_log_row(1, "A", "W1", at("09:00", "2025-04-01")),
        make_log_row(2, "A", "W3", at("00:00")),
        make_log_row(3, "A", "W2", at("00:00")),
    ]
    daily_counts = {
        (location, day): counts
        for location, day, *counts in answer("daily_tags_on_hand", {TAG_LOG: log})
    }
    assert len(daily_counts) == 3 * 61
    assert (
        daily_counts["W1", date(2025, 5, 1)]
        == daily_counts["W1", date(2025, 5, 31)]
        == daily_counts["W2", date(2025, 6, 30)]
        == [1, 0, 0]
    )
    assert [
        daily_counts[location, date(2025, 6, 1)] for location in ("W1", "W2", "W3")
    ] == [[0, 0, 1], [1, 1, 0], [0, 0, 0]]


def test_linen_turnaround(answer):
    log = [
        make_log_row(1, "A", None, NINE, "picking"),
        make_log_row(2, "A", None, TEN, "picking"),
        make_log_row(3, "A", None, at("10:30")),
    ]
    log += [
        make_log_row(4, "A", None, NOON, "picking"),
        make_log_row(5, "A", None, NOON),
        make_log_row(6, "A", None, at("00:00", "2025-06-02"), "picking"),
    ]
    assert answer(
        "linen_turnaround", {TAG_LOG: log, TAG_ITEMS: [make_item("A", "")]}
    ) == [
        ("(none)", date(2025, 5, 26), 2, 2, 0.75, 1.5),
        ("(none)", date(2025, 6, 2), 1, 0, None, None),
    ]


def test_pick_job_progress(answer):
    tours = [
        (2, "c1", "L2", "Two"),
        (1, "c1", "L1", None),
        (3, "c4", "L4", "Four"),
        (4, "", "L5", "Five"),
    ]
    picks = [
        make_pick_row(1, "c1", "END", "A,a", True),
        make_pick_row(2, "c1", "END", "A", None),
        make_pick_row(3, "c2", "end", None),
        make_pick_row(4, "c3", "END", ",", True),
    ]
    assert answer(
        "pick_job_progress", {CLEANING_TOURS: tours, PICK_STAGING: picks}
    ) == [
        ("c1", True, "L1", None, 2, 2, "waiting"),
        ("c2", False, None, None, 1, 0, "open"),
        ("c3", False, None, None, 1, 0, "synced"),
        ("c4", True, "L4", "Four", 0, 0, "no_picks"),
    ]


def test_pick_sku_check(answer):
    picks = [
        make_pick_row(1, "c", MAT, "A,A, B,C,D"),
        make_pick_row(2, None, " ", None),
        make_pick_row(3, "c", "END", "A"),
        make_pick_row(4, "c", "", "A"),
    ]
    tables = {
        PICK_STAGING: picks,
        TAG_ITEMS: [make_item("A", MAT), make_item("B", TOWEL), make_item("C")],
    }
    assert answer("pick_sku_check", tables) == [
        (1, "c", MAT, 4, 1, 1, 2),
        (2, None, " ", 0, 0, 0, 0),
    ]


def test_picking_list_refresh(answer):
    tours = [
        (seq, f"c{seq}", room, room)
        for seq, room in enumerate(["L1", "L1", "L2", "L1", "L3"])
    ]
    picks = [
        make_pick_row(0, "c0", MAT, "A"),
        make_pick_row(1, "c1", MAT, "A,B,B"),
        make_pick_row(3, "c3", MAT, "A"),
        make_pick_row(4, "c3", TOWEL, "B"),
    ]
    picks += [make_pick_row(10 + seq, f"c{seq}", "END", "A") for seq in range(3)]
    columns = (
        "cleaning_id",
        "sku_id",
        "basis",
        "usual_qty",
        "picked_qty",
        "remaining_qty",
    )
    rows = answer(
        "picking_list_refresh", {CLEANING_TOURS: tours, PICK_STAGING: picks}, *columns
    )
    assert len(rows) == 2 * 8
    assert [row for row in rows if any(row[3:])] == [
        ("c3", MAT, "room", 2, 1, 1),
        ("c3", TOWEL, "room", 0, 1, 0),
        ("c4", MAT, "all rooms", 1, 0, 1),
    ]


def test_picking_log_headers(store_of):
    picks = [
        make_pick_row(1, "c1", "END", "A,A,B", True),
        make_pick_row(2, None, "END", None, None),
        make_pick_row(3, "c1", MAT, "A"),
    ]
    store = store_of({CLEANING_TOURS: [], PICK_STAGING: picks})
    refresh_picking_lists(store)
    headers = collect_rows(
        store.read(PICKING_LOG_HEADERS), "seq", "cleaning_id", "n_tags", "synced"
    )
    assert headers == [(1, "c1", 2, True), (2, None, 0, False)]


def test_pick_kit_deviations(answer):
    tours = [(1, "closed", "L1"), (2, "open", "L1"), (3, "no kit", "L2")]
    kits = [
        (1, "L1", MAT, 1),
        (2, "L1", MAT, 3),
        (3, "L1", MAT, -1),
        (4, "L1", TOWEL, 1),
        (5, "L1", TOWEL, 0),
    ]
    picks = [
        make_pick_row(1, "closed", MAT, "A,B,A"),
        make_pick_row(2, "closed", TOWEL, "C"),
        make_pick_row(3, "no kit", MAT, "A"),
    ]
    picks += [
        make_pick_row(4, "closed", "END", "A,B,C"),
        make_pick_row(5, "no kit", "END", "A"),
    ]
    assert answer(
        "pick_kit_deviations",
        {CLEANING_TOURS: tours, ROOM_KITS: kits, PICK_STAGING: picks},
    ) == [
        ("closed", MAT, "L1", 3, 2, -1),
        ("closed", TOWEL, "L1", 0, 1, 1),
    ]


def test_reader_sync_status(answer):
    staged_reads = [
        ("s1", " False "),
        ("s1", "FALSE"),
        ("s2", "FALSE"),
        ("", "FALSE"),
        ("s3", ""),
        (None, "TRUE"),
    ]
    reads = [
        {"row_no": 0, "hardware_key": "G1", "read_id": read_id, "processed": flag}
        for read_id, flag in staged_reads
    ]
    reads = [
        read | {"row_no": row_no, "read_timestamp": NINE if row_no else TEN}
        for row_no, read in enumerate(reads)
    ]
    tables = {
        GATE_STAGING: reads,
        GATE_READERS: [("G2",), ("",)],
        TAG_LOG: [(1, "gate", "s1"), (2, "handheld", "s2")],
    }
    assert answer("reader_sync_status", tables) == [
        ("G1", False, 6, 4, 1, 1, 1, TEN),
        ("G2", True, 0, 0, 0, 0, 0, None),
    ]


def test_stock_quantity_audit(answer):
    raw_quantities = [
        "-3",
        "",
        "+3",
        "１２",
        "-0",
        "3.0",
        " ",
        str(2**63 - 1),
        str(2**63),
    ]
    entries = [
        make_stock_entry(row_no, None, bathrobe=raw_qty)
        for row_no, raw_qty in enumerate(raw_quantities)
    ]
    assert answer(
        "stock_quantity_audit", {STOCK_FORM: entries}, "row_no", "qty", "verdict"
    ) == [
        *[(2, 3, "normalized"), (3, 12, "normalized"), (4, 0, "normalized")],
        *[(5, 0, "zeroed"), (6, 0, "zeroed"), (8, 0, "zeroed")],
    ]


def test_stock_movement_outcomes(answer):
    entries = [
        make_stock_entry(
            1,
            REGULAR_ISSUE,
            bathmat="-2",
            bathtowel="1",
            bathrobe="1",
            pillowcase="0",
            done=DONE_MARK[0],
        )
    ]
    entries += [
        make_stock_entry(2, REGULAR_RECEIPT, stockroom=None, bathmat="1"),
        make_stock_entry(3, DEFECTIVE, bathmat="1", done=f" {DONE_MARK}"),
    ]
    balances = [
        (9, "D1", None, MAT, None, "x"),
        (8, "D1", None, MAT),
        (7, "D1", None, TOWEL, None, " "),
        (6, None, None, MAT),
    ]
    columns = ("row_no", "sku_name", "delta", "balance_row_no", "outcome")
    assert answer(
        "stock_movement_outcomes",
        {STOCK_FORM: entries, STOCK_BALANCES: balances},
        *columns,
    ) == [
        (1, "bathmat", 2, 8, "applied"),
        (1, "bathrobe", -1, None, "unmapped_sku"),
        (1, "bathtowel", -1, 7, "bad_balance"),
        (2, "bathmat", 1, None, "no_balance_row"),
    ]


def test_stock_daily_movements(answer):
    movements = [
        (REGULAR_RECEIPT, "2025/6/1", "5"),
        (EXTRA_RECEIPT, "2025/06/01 23:59:59", "1"),
        (DEFECTIVE, "2025/6/1", "-1"),
    ]
    movements += [
        (TRANSFER_OUT, "2025/6/3", "9"),
        (REGULAR_ISSUE, "2025/6/31", "1"),
        (REGULAR_ISSUE, "2025/6/2", "0"),
    ]
    entries = [
        make_stock_entry(row_no, category, entry_date, bathmat=raw_qty)
        for row_no, (category, entry_date, raw_qty) in enumerate(movements)
    ]
    assert answer("stock_daily_movements", {STOCK_FORM: entries}) == [
        ("D1", "bathmat", date(2025, 6, 1), 6, 0, 0, -1, 7, 7),
        ("D1", "bathmat", date(2025, 6, 3), 0, 0, 9, 0, -9, -2),
    ]
