"""Jobs that refresh derived tables: picking lists, reader sketches and model outputs."""

from datetime import date, datetime

from linentrace.analytics.demand import forecast_demand, segment_stockrooms
from linentrace.analytics.picking import (
    job_progress,
    build_log_headers,
    build_picking_lists,
)
from linentrace.analytics.readers import daily_tag_sketches
from linentrace.analytics.returns import forecast_returns, label_picks
from linentrace.analytics.stockrooms import extract_regular_issues
from linentrace.domain import SKU_IDS
from linentrace.operators.relay import filter_valid_reads
from linentrace.plans.forms import read_all_picks
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    CLEANING_TOURS,
    GATE_STAGING,
    STOCK_ENTRIES,
    TAG_ITEMS,
    TAG_LOG,
    Table,
)

TASK_HEADERS = Table(
    "task_headers",
    "cleaning_id string, has_tour boolean, listing_id string, room_name string, n_rows bigint, "
    "n_tags bigint, progress string",
)
PICKING_LISTS = Table(
    "picking_lists",
    "cleaning_id string, sku_id string, listing_id string, room_name string, progress string, "
    "basis string, usual_qty bigint, picked_qty bigint, remaining_qty bigint",
)
PICKING_LOG_HEADERS = Table(
    "picking_log_headers",
    "seq bigint, log_id string, cleaning_id string, submitted_at timestamp_ntz, n_tags bigint, "
    "synced boolean",
)
TAG_SKETCHES = Table(
    "tag_sketches",
    "hardware_key string, day date, n_reads bigint, tags binary",
    starts_empty=True,
)
DEMAND_FORECAST = Table(
    "demand_forecast",
    "warehouse_id string, sku_name string, previous_qty bigint, actual_qty bigint, forecast_qty double",
)
DEMAND_QUALITY = Table(
    "demand_quality",
    "n_rows bigint, model_error double, baseline_error double, half_life_days double, pooling double",
)
STOCKROOM_SEGMENTS = Table(
    "stockroom_segments",
    "warehouse_id string, issued_qty bigint, segment int, distance double",
)
SEGMENT_MIXES = Table(
    "segment_mixes",
    "segment int, n_stockrooms bigint, "
    + ", ".join(f"{sku} double" for sku in SKU_IDS),
)
RETURN_FORECAST = Table(
    "return_forecast", "seq bigint, rfid_id string, returned boolean, p_return double"
)
RETURN_QUALITY = Table(
    "return_quality", "n_rows bigint, model_auc double, baseline_auc double"
)


def refresh_picking_lists(store: Store) -> None:
    """Rebuild the picking form's three tables in a single step to keep them consistent."""
    with store.step("picking_list_refresh") as step:
        staging = read_all_picks(step)
        cleaning_jobs = step.cache(job_progress(step.read(CLEANING_TOURS), staging))
        step.replace(TASK_HEADERS, cleaning_jobs)
        step.replace(PICKING_LISTS, build_picking_lists(cleaning_jobs, staging))
        step.replace(PICKING_LOG_HEADERS, build_log_headers(staging))


def refresh_tag_sketches(store: Store) -> None:
    """Build sketches for gate reads staged since the last refresh, regardless of sequence number or event time.

    Late-arriving reads append another sketch for their day. If staging was overwritten, the sketches are rebuilt.
    """
    with store.step("tag_sketch_refresh") as step:
        sketches = daily_tag_sketches(
            filter_valid_reads(step.take_new(GATE_STAGING, step.name))
        )
        write_sketches = (
            step.append_if_any
            if step.continues(GATE_STAGING, step.name)
            else step.replace
        )
        write_sketches(TAG_SKETCHES, sketches)


def refresh_demand_forecast(store: Store, start: date) -> None:
    """Forecast demand for the two weeks from ``start`` and record the model and baseline errors."""
    forecast = forecast_demand(extract_regular_issues(store.read(STOCK_ENTRIES)), start)
    with store.step("demand_forecast") as step:
        step.replace(DEMAND_FORECAST, forecast.quantities)
        step.replace(DEMAND_QUALITY, forecast.quality)


def refresh_segments(store: Store) -> None:
    """Segment the stockrooms and record each segment's mean SKU mix, which determines its kit contents."""
    segments = segment_stockrooms(extract_regular_issues(store.read(STOCK_ENTRIES)))
    with store.step("stockroom_segments") as step:
        step.replace(STOCKROOM_SEGMENTS, segments.stockrooms)
        step.replace(SEGMENT_MIXES, segments.mixes)


def refresh_return_forecast(store: Store, start: datetime, end: datetime) -> None:
    """Predict returns for the picks from ``start`` up to ``end`` and record the model's evaluation metrics."""
    forecast = forecast_returns(
        label_picks(store.read(TAG_LOG), store.read(TAG_ITEMS)), start, end
    )
    with store.step("return_forecast") as step:
        step.replace(RETURN_FORECAST, forecast.picks)
        step.replace(RETURN_QUALITY, forecast.quality)
