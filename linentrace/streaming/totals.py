"""Running aggregates in Spark's state store. State grows with time windows or warehouses, not with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linentrace.functions.text import all_non_empty
from linentrace.operators.skips import ALERT_THRESHOLD, compute_sliding_skip_alerts
from linentrace.operators.stock import compute_net_stock_deltas, get_open_movements
from linentrace.sources.store import Store
from linentrace.sources.tables import MAPPED_ENTRIES, SKIP_LOG, Table
from linentrace.streaming.runner import (
    Schedule,
    append_revision,
    follow,
    latest_revision,
    start_stream,
)

SKIP_ALERTS = Table(
    "skip_alerts",
    "log_type string, window_start timestamp, n_skips bigint, n_without_tag bigint, last_logged_at timestamp, "
    "revision bigint",
    starts_empty=True,
)
STOCK_DELTAS = Table(
    "stock_deltas",
    "warehouse_id string, sku_id string, net_delta bigint, n_movements bigint, revision bigint",
    starts_empty=True,
)
AGGREGATE_KEYS = {
    SKIP_ALERTS: ("log_type", "window_start"),
    STOCK_DELTAS: ("warehouse_id", "sku_id"),
}


def stream_alerts(
    store: Store, schedule: Schedule, threshold: int = ALERT_THRESHOLD
) -> StreamingQuery:
    """Track one-hour sliding windows where a stage skipped over ``threshold`` rows; see ``read_current_alerts``."""
    alerts_df = compute_sliding_skip_alerts(
        follow(store, SKIP_LOG, schedule), threshold
    )
    return _write_updated_aggregates(store, SKIP_ALERTS, alerts_df, schedule)


def stream_deltas(store: Store, schedule: Schedule) -> StreamingQuery:
    """Track the net delta of open movements per warehouse and SKU; see ``read_current_deltas``."""
    entries_df = follow(store, MAPPED_ENTRIES, schedule).filter(
        all_non_empty("warehouse_id")
    )
    deltas_df = compute_net_stock_deltas(get_open_movements(entries_df))
    return _write_updated_aggregates(
        store,
        STOCK_DELTAS,
        deltas_df.withColumn("net_delta", F.col("net_delta").try_cast("bigint")),
        schedule,
    )


def read_current_alerts(store: Store) -> DataFrame:
    """Return all alerts with their latest counts."""
    return latest_revision(store.read(SKIP_ALERTS), AGGREGATE_KEYS[SKIP_ALERTS])


def read_current_deltas(store: Store) -> DataFrame:
    """Return the latest net delta for each warehouse and SKU."""
    return latest_revision(store.read(STOCK_DELTAS), AGGREGATE_KEYS[STOCK_DELTAS])


def _write_updated_aggregates(
    store: Store, table: Table, agg_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Start a stream in update mode, so each micro-batch writes only the aggregates that changed."""
    query_name = f"{table.name}_stream"
    return start_stream(
        store,
        query_name,
        agg_df,
        lambda step, df: append_revision(step, table, df),
        schedule,
        "update",
    )
