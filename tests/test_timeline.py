"""Test range-partitioned timelines against brute-force results and check how they handle data skew."""

from random import Random
from time import monotonic

import pytest
from pyspark.sql import functions as F

from linentrace.operators.timeline import Timeline, as_of_join, assign_row_numbers
from linentrace.queries.tag_log import tag_location_history
from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
    collect_values,
    capture_row_metrics,
)

EVENTS_SCHEMA = "key string, time int, id bigint, value bigint"


def generate_skewed_events(seed: int, num_events: int) -> list[tuple]:
    """Generate events with one hot key, many tied times and values so sparse that some slices have only nulls."""
    rng = Random(seed)
    return [
        (
            rng.choice("hhhhhhabc"),
            rng.randrange(20),
            event_id,
            rng.choice([None] * 12 + [1, 2, 3]),
        )
        for event_id in range(num_events)
    ]


@pytest.mark.parametrize("seed", range(2))
def test_lag_lead_and_running_total_match_brute_force(spark, seed):
    events = generate_skewed_events(seed, 400)
    timeline = Timeline.of(
        make_df(spark, EVENTS_SCHEMA, *events), ["key"], ["time", "id"]
    )
    value_col = F.col("value")
    result_df = (
        timeline.previous("before", value_col)
        .following("after", value_col)
        .total_before("total", value_col)
        .to_frame()
    )

    expected = []
    for event in sorted(events):
        non_null_events = [
            other
            for other in sorted(events)
            if other[0] == event[0] and other[3] is not None
        ]
        earlier_values = [
            other[3] for other in non_null_events if other[:3] < event[:3]
        ]
        later_values = [other[3] for other in non_null_events if other[:3] > event[:3]]
        expected.append(
            (
                *event,
                earlier_values[-1] if earlier_values else None,
                later_values[0] if later_values else None,
                sum(earlier_values),
            )
        )
    assert collect_rows(result_df) == expected


def test_hot_key_with_identical_times_is_distributed_across_slices(spark):
    skewed_df = spark.range(40_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    slice_counts_df = (
        Timeline.of(skewed_df, ["key"], ["time", "id"]).rows.groupBy("_slice").count()
    )
    assert max(collect_values(slice_counts_df, "count")) < 40_000 / 6


def test_timeline_plans_quickly_with_many_shuffle_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") > 100)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 20_000}):
        timeline = Timeline.of(df, ["key"], ["id"])
    start_time = monotonic()
    delta_counts_df = (
        timeline.previous("before", F.col("id"))
        .to_frame()
        .groupBy(F.col("id") - F.col("before"))
        .count()
    )
    assert collect_rows(delta_counts_df) == [(None, 2), (1, 59_998)]
    assert monotonic() - start_time < 60


@pytest.mark.parametrize("ahead", [True, False])
def test_as_of_join_matches_brute_force(spark, ahead):
    left_rows = generate_skewed_events(3, 200)
    right_rows = generate_skewed_events(4, 25)
    order_cols = ("time", "id")
    joined_df = as_of_join(
        make_df(spark, EVENTS_SCHEMA, *left_rows),
        make_df(spark, EVENTS_SCHEMA, *right_rows),
        ["key"],
        order_cols,
        order_cols,
        ahead,
    )

    def find_nearest_id(left_row):
        candidates = [
            right_row[1:3]
            for right_row in right_rows
            if right_row[0] == left_row[0] and (right_row[1] >= left_row[1]) == ahead
        ]
        return (min if ahead else max)(candidates)[1] if candidates else None

    assert collect_rows(joined_df, "id", "mark.id") == [
        (row[2], find_nearest_id(row)) for row in left_rows
    ]


@pytest.mark.parametrize(
    "parents", [[5, 7, 900], [-(2**63), 0, 2**63 - 1]], ids=["close", "far apart"]
)
def test_assigns_sequential_row_numbers_after_offset(spark, parents):
    df = make_df(
        spark,
        "parent bigint, position int",
        *[(parent, position) for parent in parents for position in (2, 0, 1)],
    )
    numbered_df = assign_row_numbers(df, "number", 100, "parent", "position")
    row_numbers = [row_number for *_, row_number in collect_rows(numbered_df)]
    assert "NestedLoopJoin" not in get_physical_plan(numbered_df)
    assert row_numbers == list(range(101, 110))


def test_location_history_scans_tag_log_twice(spark, odd_dir):
    with capture_row_metrics(spark) as metrics:
        tag_location_history(spark, odd_dir).collect()
    assert (
        metrics["read"] == 2 * spark.read.parquet(f"{odd_dir}/tag_log.parquet").count()
    )
