"""Tests for daily on-hand stock at locations with sparse activity."""

from datetime import date

from linentrace.analytics.movement import tags_on_hand
from tests.support import collect_rows, capture_row_metrics


def test_tags_on_hand_fills_inactive_days_without_shuffling_them(spark):
    # Each of the 100 tags starts the year at its own location and moves to the depot on 1 April.
    sightings_df = spark.range(200).selectExpr(
        "string(id % 100) AS rfid_id",
        "if(id < 100, timestamp_ntz'2024-06-01', timestamp_ntz'2025-04-01') AS received_at",
        "id AS seq",
        "if(id < 100, string(id), 'depot') AS listing_id",
    )
    start_date = date(2025, 1, 1)
    move_date = date(2025, 4, 1)
    end_date = date(2025, 12, 31)
    with capture_row_metrics(spark) as metrics:
        actual = collect_rows(tags_on_hand(sightings_df, start_date, end_date))

    expected = []
    for day in map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    ):
        expected += [
            (str(location), day, int(day < move_date), 0, int(day == move_date))
            for location in range(100)
        ]
        expected.append(
            ("depot", day, 100 * (day >= move_date), 100 * (day == move_date), 0)
        )
    assert sorted(actual) == sorted(expected)
    assert metrics["shuffled"] < 2000
