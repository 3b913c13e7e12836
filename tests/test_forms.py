"""Tests for the tables written by the handheld and picking syncs."""

from datetime import UTC, datetime

from linentrace.plans.forms import (
    read_all_handheld,
    read_all_picks,
    sync_handheld,
    sync_picking,
    sync_selected_submissions,
)
from linentrace.plans.steps import StepReport
from linentrace.sources.tables import (
    API_REQUESTS,
    CLEANING_TOURS,
    HANDHELD_STAGING,
    PICK_STAGING,
    SKIP_LOG,
    SUBMISSION_OUTCOMES,
    SYNC_ANSWERS,
    TAG_LOG,
)
from tests.support import append_rows, at, collect_rows, collect_values

NOW = datetime(2025, 6, 1, 15, tzinfo=UTC)


def make_submission(seq, log_id, tags, processed=False):
    return (seq, log_id, tags, "Warehouse", "W1", processed, at("09:00"))


def test_handheld_sync_logs_acknowledges_and_skips(store_of):
    staging_rows = [
        make_submission(1, "s1", "A, B,,A"),
        make_submission(2, None, "C"),
        make_submission(3, "s1", " , ", processed=None),
        make_submission(4, "s4", " , "),
        make_submission(5, None, "D", processed=None),
    ]
    store = store_of({HANDHELD_STAGING: staging_rows, TAG_LOG: [(70, "gate")]})

    assert sync_handheld(store, NOW) == StepReport("handheld_sync", "success", 4, 1)

    generated_id = collect_rows(read_all_handheld(store), "seq", "log_id")[1][1]
    log_rows = collect_rows(
        store.written(TAG_LOG),
        "seq",
        "log_id",
        "rfid_id",
        "flow",
        "received_at",
        "processed",
    )
    assert [row[1:3] for row in log_rows] == [
        ("s1", "A"),
        ("s1", "B"),
        ("s1", "A"),
        (generated_id, "C"),
    ]
    assert {row[3:] for row in log_rows} == {("handheld", datetime(2025, 6, 2), False)}
    assert log_rows[0][0] > 70 and generated_id.startswith("log_")
    assert [
        flag for _, flag in collect_rows(read_all_handheld(store), "seq", "processed")
    ] == [True] * 3 + [False, None]
    assert collect_rows(store.read(SKIP_LOG)) == [
        ("s4", None, "receiving", "empty tag list", at("09:00"), NOW)
    ]
    assert collect_rows(store.read(SUBMISSION_OUTCOMES), "seq", "inserted") == [
        (1, 3),
        (2, 1),
    ]


def test_submissions_with_duplicate_log_id_are_all_logged(store_of):
    store = store_of(
        {
            HANDHELD_STAGING: [
                make_submission(1, "s1", "A"),
                make_submission(2**62, "s1", "B,C"),
            ]
        }
    )
    sync_handheld(store, NOW)
    assert collect_rows(store.read(TAG_LOG), "seq", "rfid_id") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]
    assert collect_values(read_all_handheld(store), "processed") == [True, True]


def test_picking_sync_logs_every_pick_list_and_sets_latest_log_id_on_all_job_rows(
    store_of,
):
    pick_lists = [
        (seq, f"p{seq}", "c1", "END", tag, False, False)
        for seq, tag in enumerate("ABC", 1)
    ]
    store = store_of(
        {PICK_STAGING: pick_lists[:2], CLEANING_TOURS: [(1, "c1", "L1", "Room")]}
    )
    sync_picking(store, NOW)
    append_rows(store, PICK_STAGING, pick_lists[2])
    sync_picking(store, NOW)
    assert collect_rows(store.read(TAG_LOG), "log_id", "rfid_id") == [
        ("p1", "A"),
        ("p2", "B"),
        ("p3", "C"),
    ]
    assert (
        collect_rows(read_all_picks(store), "log_id", "closed_by_seq")
        == [("p3", 3)] * 3
    )


def test_picking_sync_closes_all_job_rows_using_first_matching_tour(store_of):
    staging_rows = [
        (1, None, "c1", "537545", "X", False, True),
        (2, "", "c1", "END", "A,B", False, False),
        (3, "p3", "c2", "END", "C", False, False),
        (4, "p4", "c3", "END", ",", False, False),
    ]
    tours = [
        (9, "c1", "L9", "Room 9"),
        (1, "c1", "L1", None),
        (2, "c3", "L3", "Room 3"),
    ]
    store = store_of({PICK_STAGING: staging_rows, CLEANING_TOURS: tours})

    assert sync_picking(store, NOW) == StepReport("picking_sync", "success", 2, 2)

    (generated_id,) = set(collect_values(store.read(TAG_LOG), "log_id"))
    assert collect_rows(
        store.read(TAG_LOG), "rfid_id", "listing_id", "warehouse_name"
    ) == [
        ("A", "L1", None),
        ("B", "L1", None),
    ]
    assert collect_rows(
        read_all_picks(store), "seq", "log_id", "is_formatted", "is_processing"
    ) == [
        (1, generated_id, True, False),
        (2, generated_id, True, False),
        (3, "p3", False, False),
        (4, "p4", False, False),
    ]
    assert collect_rows(store.read(SKIP_LOG), "log_id", "reason") == [
        ("p3", "unknown cleaning_id"),
        ("p4", "empty tag list"),
    ]
    assert collect_rows(store.read(SUBMISSION_OUTCOMES), "cleaning_id", "inserted") == [
        ("c1", 2)
    ]


def test_sync_request_logs_first_row_per_log_id_and_acknowledges_all_matches(store_of):
    staging_rows = [
        make_submission(1, "s1", "A,A"),
        make_submission(2, "s1", "B"),
        make_submission(3, "s3", "C"),
    ]
    bodies = ['{"log_id": "s1"}', '{"log_id": "s1"}', "{}"]
    requests = [(i, "handheld_sync", NOW, body) for i, body in enumerate(bodies)]
    store = store_of({HANDHELD_STAGING: staging_rows, API_REQUESTS: requests})

    sync_selected_submissions(store, NOW)

    assert collect_rows(store.read(SYNC_ANSWERS)) == [
        (0, "s1", "success", None, 2),
        (1, "s1", "skipped", "Already processed or not found", 0),
        (2, None, "error", "Missing log_id", 0),
    ]
    assert collect_values(store.read(TAG_LOG), "rfid_id") == ["A", "A"]
    assert collect_rows(read_all_handheld(store), "seq", "processed") == [
        (1, True),
        (2, True),
        (3, False),
    ]
