"""Tests that worksheets, JSON Lines exports and the archive round-trip without data loss."""

import json
import re
from datetime import UTC, datetime

import pytest

from linentrace.sources.archive import append_log, build_archive_manifest, read_archive
from linentrace.sources.json_lines import export_json
from linentrace.sources.sheets import (
    GATE_SHEET,
    STOCK_HEADERS,
    read_sheet,
    read_stock_form,
    write_sheet,
)
from linentrace.sources.tables import STOCK_ENTRIES, TAG_LOG, scan_table
from tests.support import SKU_COLUMNS, at, make_df, get_physical_plan, collect_rows

# Synthetic cell values covering the characters that CSV readers and writers tend to treat specially.
EDGE_CASE_VALUES = [
    " a ",
    "007",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "１２",
    "NULL",
    "note",
]


def test_sheet_round_trip_preserves_cell_values(spark, tmp_path):
    rows = [
        (value, str(i))
        for i, value in enumerate([*EDGE_CASE_VALUES, "x" * 50_000, '\0"', "", None])
    ]
    write_sheet(
        make_df(spark, "note string, done string", *rows),
        str(tmp_path / "sheet"),
        STOCK_HEADERS,
    )
    sheet_df = read_sheet(
        spark, str(tmp_path / "sheet"), ["note", "done"], STOCK_HEADERS
    )
    assert collect_rows(sheet_df) == sorted((value or "", i) for value, i in rows)


def test_stock_form_round_trip_preserves_schema_and_rows(spark, odd_dir, tmp_path):
    entries_df = scan_table(spark, odd_dir, STOCK_ENTRIES)
    write_sheet(
        entries_df.select(sorted(entries_df.columns)),
        str(tmp_path / "form"),
        STOCK_HEADERS,
    )
    form_df = read_stock_form(spark, str(tmp_path / "form"), SKU_COLUMNS[:-1])
    assert form_df.dtypes == entries_df.dtypes
    assert collect_rows(form_df) == collect_rows(entries_df.fillna(""))


def test_read_sheet_handles_per_file_column_order_and_dialect(spark, tmp_path):
    (tmp_path / "五月 100%.csv").write_text(
        "row_no,区分\r\n1,in\r\n", encoding="utf-8-sig", newline=""
    )
    (tmp_path / "june.csv").write_text("区分,Row_No\nout,2\n", encoding="utf-8")
    sheet_df = read_sheet(spark, str(tmp_path), ["row_no", "category"], STOCK_HEADERS)
    assert collect_rows(sheet_df, "row_no", "category") == [("1", "in"), ("2", "out")]


def test_missing_header_error_names_file_and_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text("row_no,処理済\n1,\n", encoding="utf-8")
    (tmp_path / "short.csv").write_text("row_no\n2\n", encoding="utf-8")
    with pytest.raises(ValueError, match="short.csv lacks the header.* 処理済"):
        read_sheet(spark, str(tmp_path), ["row_no", "done"], STOCK_HEADERS)


def test_gate_sheet_is_read_by_position_ignoring_header(spark, tmp_path):
    (tmp_path / "gate.csv").write_text(
        "a,b,c\nr1,, G1 ,e2,0031,1,1,24, True ,0\nr2,2025-06-01\n"
    )
    assert collect_rows(GATE_SHEET.read(spark, str(tmp_path))) == [
        ("r1", None, " G1 ", "e2", "0031", "1", "1", "24", True, None),
        ("r2", "2025-06-01", *[None] * 8),
    ]


def test_json_export_preserves_nulls_bigints_and_microseconds(spark, tmp_path):
    utc_timestamp = datetime(2025, 6, 1, 0, 0, 0, 123456, tzinfo=UTC)
    schema = (
        "seq bigint, name string, note string, seen timestamp_ntz, stamped timestamp"
    )
    exported_df = export_json(
        make_df(spark, schema, (2**63 - 1, " 倉庫", None, at("09:00"), utc_timestamp)),
        str(tmp_path / "out"),
    )
    records = [
        json.loads(line)
        for file in tmp_path.glob("out/*.json")
        for line in file.read_bytes().splitlines()
    ]
    expected_seen = "2025-06-01T09:00:00.000000"
    assert records == [
        {
            "seq": 2**63 - 1,
            "name": " 倉庫",
            "note": None,
            "seen": expected_seen,
            "stamped": "2025-06-01T00:00:00.123456Z",
        }
    ]
    assert collect_rows(exported_df) == [
        (2**63 - 1, " 倉庫", None, expected_seen, utc_timestamp)
    ]


def test_archive_deduplicates_overlapping_batches(spark, odd_dir, tmp_path):
    log_df = scan_table(spark, odd_dir, TAG_LOG)
    archive_path = str(tmp_path / "archive")
    for batch_df in (
        log_df.limit(0),
        log_df.filter("rfid_id > 'E2000000000000000000000F'"),
        log_df,
        log_df,
    ):
        append_log(batch_df, archive_path)
    assert collect_rows(
        read_archive(spark, archive_path), *TAG_LOG.columns
    ) == collect_rows(log_df)
    manifest = collect_rows(
        build_archive_manifest(spark, archive_path), "flow", "log_day", "n_rows"
    )
    assert sum(n_rows for *_, n_rows in manifest) == log_df.count()
    assert all(
        (tmp_path / "archive" / f"flow={flow}/log_day={day}").is_dir()
        for flow, day, _ in manifest
        if flow
    )

    partition_df = read_archive(spark, archive_path).filter(
        "flow = 'gate' AND log_day = 'unknown'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*log_day[^\]]*flow", get_physical_plan(partition_df)
    )
    assert (
        partition_df.count()
        == log_df.filter("flow = 'gate' AND received_at IS NULL").count()
    )
