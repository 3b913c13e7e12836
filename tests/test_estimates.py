"""Tests for results with no reference SQL, validated against brute force, error bounds or held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from linentrace.analytics import demand, movement, readers, returns
from linentrace.analytics.stockrooms import extract_regular_issues
from linentrace.domain import SKU_IDS
from linentrace.plans import reports
from linentrace.queries import sql
from linentrace.queries.catalog import QUERIES
from linentrace.sources.store import Store
from linentrace.sources.tables import GATE_STAGING, STOCK_ENTRIES, TAG_ITEMS, TAG_LOG
from tests.support import (
    assert_equals_sql,
    at,
    make_df,
    collect_rows,
    run_sql,
    collect_values,
)

ISSUES_SCHEMA = "warehouse_id string, sku_name string, entry_day date, qty bigint"
ISSUES_SQL = f"""(
    FROM {sql.STOCK_CELLS} WHERE category = '3_通常出庫' AND qty > 0 AND sku_id IS NOT NULL AND warehouse_id <> '')"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dirs, odd_dir):
    return str(sample_dirs / "sf0.01") if request.param == "sample" else odd_dir


@pytest.fixture
def sample_store(spark, sample_dirs):
    return Store.fresh(spark, str(sample_dirs / "sf0.01"))


def load_tag_histories(data_dir) -> list[list[dict]]:
    """Return each tag's sightings in chronological order."""
    statement = """
        SELECT list({'day': received_at::DATE, 'place': listing_id} ORDER BY received_at, seq) AS trail FROM tag_log
        WHERE received_at IS NOT NULL AND trim(rfid_id) <> '' AND trim(listing_id) <> '' GROUP BY rfid_id"""
    return run_sql(data_dir, statement)["trail"].to_pylist()


def pairwise_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_circulation_pools_match_brute_force(spark, data_dir):
    paths = [
        [sighting["place"] for sighting in history]
        for history in load_tag_histories(data_dir)
    ]
    tags_per_edge = Counter(
        edge for path in paths for edge in set(map(frozenset, pairwise(path)))
    )
    pools = {location: {location} for path in paths for location in path}
    for edge in [edge for edge, n_tags in tags_per_edge.items() if n_tags >= 3]:
        merged = set().union(*[pools[location] for location in edge])
        pools.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (location, min(pool), len(pool)) for location, pool in pools.items()
    )
    assert collect_rows(QUERIES["circulation_pools"](spark, data_dir)) == expected


def test_position_projection_matches_brute_force(spark, data_dir):
    as_of = date(2025, 6, 30)
    histories = [
        [sighting for sighting in history if sighting["day"] <= as_of]
        for history in load_tag_histories(data_dir)
    ]
    locations = sorted(
        {sighting["place"] for history in histories for sighting in history}
    )
    transitions = np.zeros((len(locations), len(locations)))
    tag_counts = np.zeros(len(locations))
    for history in filter(None, histories):
        end_of_day_states = {
            sighting["day"]: locations.index(sighting["place"]) for sighting in history
        }
        day = min(end_of_day_states)
        state = end_of_day_states[day]
        while (day := day + timedelta(1)) <= as_of:
            transitions[state, end_of_day_states.get(day, state)] += 1
            state = end_of_day_states.get(day, state)
        tag_counts[state] += 1
    transitions += np.diag(transitions.sum(axis=1) == 0)
    expected = tag_counts @ np.linalg.matrix_power(
        transitions / transitions.sum(axis=1, keepdims=True), 14
    )

    actual_locations, actual_counts, projected = zip(
        *collect_rows(QUERIES["linen_position_projection"](spark, data_dir)),
        strict=True,
    )
    assert (list(actual_locations), list(actual_counts)) == (
        locations,
        list(tag_counts),
    )
    assert list(projected) == pytest.approx(expected)


def test_position_projection_includes_transit_only_locations(spark):
    sightings = [
        ("dock", at("09:00")),
        ("room", at("10:00")),
        ("later", at("09:00", "2025-06-02")),
    ]
    log_rows = [
        {"seq": seq, "rfid_id": "A", "listing_id": location, "received_at": time}
        for seq, (location, time) in enumerate(sightings)
    ]
    projected_df = movement.project_positions(
        movement.extract_sightings(make_df(spark, TAG_LOG, *log_rows)),
        date(2025, 6, 1),
        days=2,
    )
    assert collect_rows(projected_df) == [("dock", 0, 0), ("room", 1, 1)]


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""
        SELECT flow, list((epoch_us(first_at) - epoch_us(received_at - INTERVAL 9 HOUR)) / 1e6) AS lags
        FROM {sql.LOG_WITH_TYPE} JOIN (
            SELECT log_id, rfid_id, log_type, min(processed_at) AS first_at FROM processed_ledger GROUP BY ALL)
            USING (log_id, rfid_id, log_type)
        WHERE first_at IS NOT NULL AND received_at IS NOT NULL GROUP BY flow"""
    lags = {
        row["flow"]: np.array(row["lags"])
        for row in run_sql(data_dir, statement).to_pylist()
    }
    result = collect_rows(QUERIES["ledger_lag_quantiles"](spark, data_dir))
    expected_counts = [
        (flow, pct, len(lags[flow])) for flow in sorted(lags) for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in result] == expected_counts
    for flow, pct, n_rows, lag in result:
        assert lag in lags[flow]
        assert (
            (lags[flow] < lag).sum() - 1
            <= n_rows * pct / 100
            <= (lags[flow] <= lag).sum() + 1
        )


def test_sketches_are_exact_at_low_cardinality(spark, data_dir):
    statement = f"""
        SELECT hardware_key, time_span, count(*) AS n_reads, count(DISTINCT epc) AS tags_estimate FROM (
            SELECT *, unnest([strftime(read_timestamp, '%Y-%m-%d'), strftime(read_timestamp, '%Y-%m'), 'all'])
                AS time_span FROM {sql.VALID_READS}) GROUP BY ALL"""
    assert_equals_sql(
        QUERIES["distinct_tags_estimate"](spark, data_dir), data_dir, statement
    )


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    reads_df = spark.range(200_000).selectExpr(
        "id AS row_no",
        "'G1' AS hardware_key",
        "hex(id) AS epc",
        "TIMESTAMP_NTZ '2025-06-01' AS read_timestamp",
    )
    estimates = {
        estimate
        for df in (reads_df, reads_df.union(reads_df.limit(50_000)).repartition(3))
        for estimate in collect_values(
            readers.estimate_distinct_tags(readers.daily_tag_sketches(df)),
            "tags_estimate",
        )
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.03)]


def test_late_arriving_reads_are_merged_into_stored_sketches(store_of):
    store = store_of({GATE_STAGING: [(1, "r1", at("09:00"), "G1", "A")]})
    reports.refresh_tag_sketches(store)
    with store.step("arrivals") as step:
        late_reads = [
            (2, "r2", at("08:00"), "G1", "A"),
            (3, "r3", at("08:00"), "G1", "B"),
        ]
        step.append(GATE_STAGING, make_df(store.spark, GATE_STAGING, *late_reads))
    reports.refresh_tag_sketches(store)
    estimates_df = readers.estimate_distinct_tags(store.read(reports.TAG_SKETCHES))
    assert collect_rows(estimates_df) == [
        ("G1", span, 3, 2) for span in ("2025-06", "2025-06-01", "all")
    ]


def test_finds_heavy_hitters_among_many_rare_tags(spark):
    epc_expr = "CASE WHEN id < 500 THEN 'parked' WHEN id < 999 THEN 'busy' ELSE hex(id) END AS epc"
    reads_df = (
        spark.range(100_000).selectExpr(epc_expr).orderBy(F.rand(0)).repartition(7)
    )
    assert collect_rows(readers.find_heavy_hitter_tags(reads_df)) == [
        ("parked", 500, 100_000)
    ]


def test_demand_forecast_beats_previous_period_baseline(sample_store):
    reports.refresh_demand_forecast(sample_store, date(2025, 6, 17))
    forecast_df = sample_store.read(reports.DEMAND_FORECAST)
    statement = f"""
        SELECT warehouse_id, sku_name,
            sum(if(entry_at::DATE BETWEEN '2025-06-03' AND '2025-06-16', qty, 0))::BIGINT AS previous_qty,
            sum(if(entry_at::DATE BETWEEN '2025-06-17' AND '2025-06-30', qty, 0))::BIGINT AS actual_qty
        FROM {ISSUES_SQL} GROUP BY ALL HAVING min(entry_at) < '2025-06-17'"""
    assert_equals_sql(
        forecast_df.drop("forecast_qty"), sample_store.data_dir, statement
    )

    previous, actual, predicted = np.array(
        collect_rows(forecast_df, "previous_qty", "actual_qty", "forecast_qty")
    ).T
    errors = (np.abs(predicted - actual).mean(), np.abs(previous - actual).mean())
    assert errors[0] < errors[1] and predicted.min() >= 0
    quality_df = sample_store.read(reports.DEMAND_QUALITY)
    assert collect_rows(quality_df, "model_error", "baseline_error") == [
        pytest.approx(errors)
    ]

    train_df = extract_regular_issues(sample_store.read(STOCK_ENTRIES)).filter(
        "entry_day < '2025-06-17'"
    )
    train_only_forecast_df = demand.forecast_demand(
        train_df, date(2025, 6, 17)
    ).quantities
    assert collect_values(train_only_forecast_df, "forecast_qty") == pytest.approx(
        sorted(predicted)
    )


def test_constant_demand_yields_constant_forecast(spark):
    issues_df = make_df(
        spark,
        ISSUES_SCHEMA,
        *[("D1", "bathmat", date(2025, 5, day), 3) for day in range(1, 32)],
    )
    forecast_df = demand.forecast_demand(issues_df, date(2025, 6, 1)).quantities
    assert collect_rows(forecast_df) == [("D1", "bathmat", 42, 0, pytest.approx(42))]


def test_segments_are_compact_and_assign_stockrooms_to_nearest_centroid(sample_store):
    reports.refresh_segments(sample_store)
    issued_qty = defaultdict(Counter)
    for issue in run_sql(
        sample_store.data_dir, f"SELECT warehouse_id, sku_name, qty FROM {ISSUES_SQL}"
    ).to_pylist():
        issued_qty[issue["warehouse_id"]][issue["sku_name"]] += issue["qty"]
    stockrooms, totals, segments, distances = zip(
        *collect_rows(sample_store.read(reports.STOCKROOM_SEGMENTS)), strict=True
    )
    assert dict(zip(stockrooms, totals, strict=True)) == {
        name: qty_by_sku.total() for name, qty_by_sku in issued_qty.items()
    }

    sku_mixes = np.array(
        [
            [issued_qty[name][sku] / issued_qty[name].total() for sku in SKU_IDS]
            for name in stockrooms
        ]
    )
    centroids = np.array(
        [sku_mixes[np.array(segments) == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(sku_mixes[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1)) == list(segments)
    assert list(distances) == pytest.approx(centroid_distances.min(axis=1))
    assert (
        np.square(distances).sum()
        <= np.square(sku_mixes - sku_mixes.mean(axis=0)).sum() / 2
    )
    assert np.array(collect_rows(sample_store.read(reports.SEGMENT_MIXES)))[
        :, 2:
    ] == pytest.approx(centroids)


@pytest.mark.parametrize("n_mixes", [0, 2, 4])
def test_few_distinct_sku_mixes_get_one_segment_each(spark, n_mixes):
    rows = [
        (f"{sku}{i}", sku, None, i + 1)
        for sku in list(SKU_IDS)[:n_mixes]
        for i in range(3)
    ]
    stockrooms_df = demand.segment_stockrooms(
        make_df(spark, ISSUES_SCHEMA, *rows)
    ).stockrooms
    assert sorted(set(collect_rows(stockrooms_df, "segment", "distance"))) == [
        (segment, 0) for segment in range(n_mixes)
    ]


def test_picks_are_labeled_returned_if_received_within_seven_days(spark, data_dir):
    statement = """
        SELECT seq, rfid_id, EXISTS (
            FROM tag_log r WHERE r.rfid_id = p.rfid_id AND r.flow IN ('handheld', 'gate')
                AND r.received_at > p.received_at AND r.received_at <= p.received_at + INTERVAL 168 HOUR) AS returned
        FROM tag_log p SEMI JOIN tag_items USING (rfid_id)
        WHERE flow = 'picking' AND received_at::DATE BETWEEN '2025-06-10' AND '2025-06-23'"""
    picks_df = QUERIES["linen_return_model"](spark, data_dir)
    assert_equals_sql(picks_df.drop("p_return"), data_dir, statement)
    assert all(
        0 <= probability <= 1 for probability in collect_values(picks_df, "p_return")
    )


def test_return_model_beats_sku_baseline_without_data_leakage(sample_store):
    start = datetime(2025, 6, 10)
    end = datetime(2025, 6, 24)
    log_df = sample_store.read(TAG_LOG)
    items_df = sample_store.read(TAG_ITEMS)
    labeled_df = returns.label_picks(log_df, items_df)
    forecast = returns.forecast_returns(labeled_df, start, end)

    picks = labeled_df.collect()
    outcomes_by_sku = defaultdict(list)
    for pick in [pick for pick in picks if pick.received_at < start - timedelta(7)]:
        outcomes_by_sku[pick.sku_id].append(pick.returned)
    baseline_scores = [
        (pick.returned, np.mean(outcomes_by_sku[pick.sku_id]))
        for pick in picks
        if start <= pick.received_at < end
    ]
    aucs = (
        pairwise_auc(collect_rows(forecast.picks, "returned", "p_return")),
        pairwise_auc(baseline_scores),
    )
    assert aucs[0] > aucs[1]
    assert collect_rows(forecast.quality, "model_auc", "baseline_auc") == [
        pytest.approx(aucs)
    ]

    censored_log_df = log_df.filter("flow = 'picking' OR received_at < '2025-06-10'")
    censored_forecast = returns.forecast_returns(
        returns.label_picks(censored_log_df, items_df), start, end
    )
    assert collect_values(censored_forecast.picks, "p_return") == pytest.approx(
        collect_values(forecast.picks, "p_return")
    )
