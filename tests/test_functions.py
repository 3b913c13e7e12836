"""Tests for the column functions, using hand-written cases and Python's string handling as a reference."""

import re
from datetime import UTC, date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linentrace.functions import flows, text, times
from linentrace.functions.ids import read_id, submission_id
from tests.odd_tables import FULL_WIDTH_SPACE
from tests.support import make_df, collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"position int, cell {data_type}", *enumerate(values))
    return [
        result
        for _, result in collect_rows(df.select("position", column_fn(F.col("cell"))))
    ]


def assert_maps_to_expected(spark, column_fn, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_split_tag_list_preserves_case_and_duplicates_and_splits_on_ascii_commas_only(
    spark,
):
    cases = {
        "A, B,,A ,": ["A", "B", "A"],
        f"{FULL_WIDTH_SPACE}A\t,\nb": ["A", "b"],
        "A，B": ["A，B"],
        " , ": [],
        None: [],
    }
    assert_maps_to_expected(spark, text.split_tag_list, cases)


@few_examples
@given(
    st.lists(
        st.text("aB,，\N{ZERO WIDTH SPACE}" + text.WHITE_SPACE, max_size=12),
        min_size=30,
        max_size=60,
    )
)
def test_split_tag_list_matches_python_split(spark, tag_lists):
    expected = [
        list(filter(None, map(str.strip, tags.split(",")))) for tags in tag_lists
    ]
    assert evaluate(spark, text.split_tag_list, tag_lists) == expected
    assert evaluate(spark, text.has_tags, tag_lists) == list(map(bool, expected))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid_cases = {
        "3": 3,
        " 3 ": 3,
        "+3": 3,
        "-2": -2,
        "１２": 12,
        "1_000": 1000,
        "0" * 40 + "7": 7,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "abc",
            "3.0",
            "1,000",
            "1e2",
            "1__0",
            "1_",
            "+ 3",
            "1_" * 20_000 + "1",
        ]
    )
    assert_maps_to_expected(
        spark, text.parse_integer, valid_cases | boundary_cases | invalid_cases
    )


@few_examples
@given(
    st.lists(
        st.text("019１９_+-. \n" + FULL_WIDTH_SPACE, max_size=5),
        min_size=50,
        max_size=100,
    )
)
def test_parse_integer_matches_python_int(spark, values):
    def parse_int_or_none(value):
        try:
            return int(value)
        except ValueError:
            return None

    assert evaluate(spark, text.parse_integer, values) == list(
        map(parse_int_or_none, values)
    )


def test_parse_text_flag_accepts_only_true_and_false(spark):
    cases = {"FALSE": False, f" false{FULL_WIDTH_SPACE}": False, "True": True}
    assert_maps_to_expected(
        spark, text.parse_text_flag, cases | dict.fromkeys(["", "0", "falsey", None])
    )


def test_whitespace_counts_as_non_empty(spark):
    assert_maps_to_expected(
        spark, text.all_non_empty, {None: False, "": False, " ": True}
    )


def test_parse_entry_date_accepts_two_formats_and_rejects_invalid_dates(spark):
    valid_cases = {
        "2025/04/06 09:05:01": datetime(2025, 4, 6, 9, 5, 1),
        "2025/4/6 9:5:1": datetime(2025, 4, 6, 9, 5, 1),
        "2024/2/29": datetime(2024, 2, 29),
        "0001/1/1": datetime(1, 1, 1),
        "1582/10/10": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        "2025-04-06",
        "2025/02/30",
        "2025/04/06 09:05",
        "2025/4/6 9:5:60",
        "2025/4/6\n",
        "0000/1/1",
        "",
        None,
    ]
    assert_maps_to_expected(
        spark, times.parse_entry_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_read_times_format_with_six_fractional_digits_and_round_trip(spark):
    # The last timestamp falls in a DST gap in the session time zone.
    cases = {
        datetime(2025, 6, 1): "2025-06-01 00:00:00.000000",
        datetime(2025, 6, 1, 1, 2, 3, 123456): "2025-06-01 01:02:03.123456",
        None: None,
        datetime(2025, 3, 9, 2, 30, 0, 500000): "2025-03-09 02:30:00.500000",
    }
    assert_maps_to_expected(spark, times.format_read_time, cases, "timestamp_ntz")
    assert_maps_to_expected(
        spark, times.parse_read_time, {formatted: ts for ts, formatted in cases.items()}
    )


def test_site_time_is_utc_plus_nine_all_year(spark):
    # The last two instants have the same wall-clock time in the session time zone (DST overlap).
    instants = [
        datetime(2025, 4, 6, 15),
        datetime(2025, 11, 2, 5, 30),
        datetime(2025, 11, 2, 6, 30),
    ]
    cases = {
        instant.replace(tzinfo=UTC): instant + timedelta(hours=9)
        for instant in instants
    }
    assert_maps_to_expected(spark, times.to_site_timestamp_ntz, cases, "timestamp")
    assert times.to_site_date(datetime(2025, 4, 6, 15, tzinfo=UTC)) == date(2025, 4, 7)


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    bucket_by_offset = {-5.000001: -2, -5: -1, -0.000001: -1, 0: 0, 4.999999: 0, 5: 1}
    cases = {
        datetime(1970, 1, 1) + timedelta(seconds=seconds): bucket
        for seconds, bucket in bucket_by_offset.items()
    }
    assert_maps_to_expected(
        spark,
        lambda _: times.time_bucket("cell", timedelta(seconds=5)),
        cases,
        "timestamp_ntz",
    )


def test_generated_ids_are_unique_across_flows_and_sort_by_arrival(spark):
    seqs = [0, 9, 10, 255, 2**62]
    handheld_ids = evaluate(
        spark, lambda seq: submission_id("handheld", seq), seqs, "bigint"
    )
    picking_ids = evaluate(
        spark, lambda seq: submission_id("picking", seq), seqs, "bigint"
    )
    read_ids = evaluate(
        spark, lambda request_id: read_id(request_id, F.lit(1)), seqs, "bigint"
    )
    assert len({*handheld_ids, *picking_ids}) == 10
    assert all(re.fullmatch("log_[a-z0-9]+", log_id) for log_id in handheld_ids)
    assert handheld_ids == sorted(handheld_ids) and read_ids == sorted(set(read_ids))


def test_unknown_flow_uses_its_name_as_log_type_and_status(spark):
    log_df = make_df(spark, "flow string", ("gate",), ("picking",), ("repair",))
    assert collect_rows(
        log_df.select(flows.flow_update_order(), flows.log_type(), flows.item_status())
    ) == [
        (1, "receiving", "receiving"),
        (2, "picking", "Picking"),
        (5, "repair", "repair"),
    ]
