"""Tests for gate job outputs and the boundary conditions of the relay rules. All payloads are synthetic."""

from datetime import timedelta
from pathlib import Path

from linentrace.analytics.readers import sessionize_cart_passes, count_cross_reads
from linentrace.functions.times import to_site_timezone
from linentrace.operators.relay import suppress_resends
from linentrace.operators.requests import explode_tag_records, parse_reader_payloads
from linentrace.plans.inventory import update_inventory
from linentrace.sources import tables
from linentrace.sources.tables import (
    API_REQUESTS,
    GATE_READERS,
    GATE_STAGING,
    TAG_ITEMS,
    TAG_LOG,
)
from tests.gate_rows import make_gate_message, read
from tests.support import at, make_df, collect_rows

NOW = at("12:00")


def test_invalid_payloads_get_expected_rejection_reason(spark):
    prefix = '{"commandCode": "1", "hardwareKey": " ", "tagRecords": '
    expected_reasons = {
        prefix + "[{}]}\n": None,
        '{"commandCode": "", "commandCode": "0", "hardwareKey": "false", "tagRecords": [{}]}': None,
        prefix + "[{}]} trailing": "malformed",
        prefix + "[{}]}," + prefix + "[{}]}": "malformed",
        f"[{prefix}[{{}}]}}]": "malformed",
        prefix + "[{}": "malformed",
        prefix + '[{"Epc": "A"}0, {}]}': "malformed",
        prefix + '[{"x": [1, }]}': "malformed",
        prefix + '[{}], "_closing": "x", "values": 1, "corrupt": 2}': None,
        prefix + '[{}]},{"_closing":true}]} junk': "malformed",
        prefix + '[{}]}],"values":[{},' + prefix + "[{}]}": "malformed",
        '{"commandCode": -0.0}': "missing commandCode",
        '{"commandCode": {"a": 1, "a": 2}}': "missing commandCode",
        '{"commandCode": "[]", "hardwareKey": []}': "missing hardwareKey",
        prefix + '""}': "missing tagRecords",
        prefix + '[{}, ""]}': "missing tagRecords",
        prefix + "[[{}]]}": "missing tagRecords",
        "null": "malformed",
        None: "malformed",
        '{"CommandCode": "1"}': "missing commandCode",
        '{"commandCode": 1, "hardwareKey": null}': "missing hardwareKey",
        prefix + "[]}": "missing tagRecords",
        prefix + '[1, {"Epc": "A"}]}': "missing tagRecords",
        prefix + '{"Epc": "A"}}': "missing tagRecords",
        prefix + '"[{}]"}': "missing tagRecords",
    }
    requests_df = make_df(
        spark,
        API_REQUESTS,
        *[(0, "gate_reads", to_site_timezone(NOW), body) for body in expected_reasons],
    )
    assert (
        dict(collect_rows(parse_reader_payloads(requests_df), "body", "reason"))
        == expected_reasons
    )


def test_duplicate_json_keys_and_large_numbers_parse_without_data_loss(spark):
    digits = "1234567890" * 4
    records = f'[{{"Epc": {digits}}}, {{"Epc": "B", "rssi": 1, "rssi": 2}}]'
    body = f'{{"commandCode": 1, "hardwareKey": {digits}, "tagRecords": {records}}}'
    reads_df = explode_tag_records(
        parse_reader_payloads(
            make_df(spark, API_REQUESTS, (0, "gate_reads", to_site_timezone(NOW), body))
        )
    )
    assert collect_rows(reads_df, "hardware_key", "epc") == [
        (digits, digits),
        (digits, "B"),
    ]


def test_session_gap_is_inclusive_for_resends_and_cart_passes(spark):
    read_times = ["00:00:00", "00:10:00", "00:20:00.000001"]
    reads_df = make_df(
        spark,
        GATE_STAGING,
        *[read(i, None, read_time) for i, read_time in enumerate(read_times)],
    )
    assert collect_rows(suppress_resends(reads_df), "row_no", "n_suppressed") == [
        (0, 1),
        (2, 0),
    ]
    passes_df = sessionize_cart_passes(
        reads_df, make_df(spark, TAG_ITEMS), gap=timedelta(minutes=10)
    )
    assert collect_rows(passes_df, "pass_start", "n_reads") == [
        (at(read_times[0]), 2),
        (at(read_times[2]), 1),
    ]


def test_cross_read_window_is_five_seconds_inclusive_in_both_directions(spark):
    read_times = ["09:00:01.999999", "09:00:02", "09:00:12", "09:00:12.000001"]
    rows = [read(i, None, read_time) for i, read_time in enumerate(read_times)] + [
        read(9, None, "09:00:07", "G2")
    ]
    assert collect_rows(count_cross_reads(make_df(spark, GATE_STAGING, *rows))) == [
        ("G1", "G2", 2, 1),
        ("G2", "G1", 1, 1),
    ]
