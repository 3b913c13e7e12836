"""Jobs that update the item table from the tag log and record the applied rows in the ledger."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linentrace.domain import FLOWS
from linentrace.operators.backfill import (
    filter_applied_by_daily_cycles,
    compute_daily_cycle_totals,
    get_dated_backlog,
)
from linentrace.operators.items import (
    DAY_AND_FLOW_TURN_ORDER,
    FLOW_TURN_ORDER,
    NO_PENDING_ROWS_REASON,
    NO_VALID_ROWS_REASON,
    apply_item_updates,
    find_merge_conflicts,
    compute_item_changes,
    merge_items,
    get_latest_updates,
)
from linentrace.operators.keyed import (
    select_distinct_keys,
    flag_matched,
    prefilter_by_batch_keys,
)
from linentrace.operators.ledger import (
    is_valid,
    get_pending_logs,
    to_ledger_rows,
    find_replayable_rows,
    split_valid_logs,
)
from linentrace.operators.registration import build_new_items
from linentrace.plans.forms import read_all_picks
from linentrace.plans.steps import (
    SKIPPED,
    SUCCESS,
    StepReport,
    append_skips,
    prefilter_history,
)
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import LEDGER, SKIP_LOG, TAG_ITEMS, TAG_LOG, Table

ITEM_CHANGES = Table(
    "item_changes",
    "rfid_id string, seq bigint, old_status string, new_status string, old_listing_id string, "
    "new_listing_id string, old_read_timestamp string, new_read_timestamp string",
    starts_empty=True,
)
REPLAYED_ROWS = Table(
    "replayed_rows",
    "seq bigint, log_type string, log_id string, rfid_id string, listing_id string, warehouse_name string, "
    "received_at timestamp_ntz, registered boolean",
    starts_empty=True,
)
BACKFILL_DAYS = Table(
    "backfill_days",
    "cycle_date date, rows_applied bigint, items_touched bigint, items_receiving bigint, "
    "items_picking bigint",
    starts_empty=True,
)


class MergeConflictError(RuntimeError):
    """Raised when a strict update finds multiple pending rows for one item. No changes are written."""


def update_inventory(
    store: Store, now: datetime, flow: str, strict: bool = False
) -> StepReport:
    """Apply the pending log rows of ``flow``, overwriting each item with the latest valid row for its tag.

    All valid rows are recorded in the ledger, including superseded rows and rows for unknown tags; invalid rows
    go to the skip log. With ``strict``, multiple rows for one item raise ``MergeConflictError``. The log is read
    incrementally, covering only the rows added since the flow's last update.
    """
    observation = Observation()
    with store.step(f"{flow}_update") as step:
        items = step.read(TAG_ITEMS)
        pending = _load_pending_logs(step, step.take_new(TAG_LOG, step.name), [flow])
        n_valid, n_invalid = pending.agg(
            F.count_if(is_valid()), F.count_if(~is_valid())
        ).first()
        valid, invalid = split_valid_logs(pending)
        if strict and (conflict := find_merge_conflicts(items, valid).first()):
            raise MergeConflictError(
                f"{conflict.n_rows} pending {flow} rows update {conflict.rfid_id}"
            )
        if n_valid:
            step.replace(TAG_ITEMS, merge_items(items, valid, tally=observation))
            step.append(LEDGER, to_ledger_rows(valid, now))
        if n_invalid:
            append_skips(step, invalid, now)
    if n_valid:
        return StepReport(
            step.name, SUCCESS, n_valid, n_invalid, observation.get["updated"]
        )
    return StepReport(
        step.name,
        SKIPPED,
        0,
        n_invalid,
        0,
        NO_VALID_ROWS_REASON if n_invalid else NO_PENDING_ROWS_REASON,
    )


def update_if_newer(store: Store, now: datetime) -> StepReport:
    """Apply the pending rows of all flows by event time, so that late-arriving rows never overwrite newer state.

    Stale rows are still recorded in the ledger. Rows without a timestamp cannot be ordered and stay pending.
    The resulting changes are appended to ``ITEM_CHANGES``.
    """
    with store.step("update_if_newer") as step:
        items = step.read(TAG_ITEMS)
        timestamped = step.take_new(TAG_LOG, step.name).filter(
            "received_at IS NOT NULL"
        )
        valid, invalid = split_valid_logs(_load_pending_logs(step, timestamped, FLOWS))
        report = StepReport.of(step.name, valid.count(), invalid.count())
        if report.n_done:
            updates = step.cache(get_latest_updates(valid))
            step.replace(
                TAG_ITEMS, apply_item_updates(items, updates, only_if_newer=True)
            )
            step.append(ITEM_CHANGES, compute_item_changes(items, updates))
            step.append(LEDGER, to_ledger_rows(valid, now))
        if report.n_skipped:
            append_skips(step, invalid, now)
    return report


def replay_corrected(store: Store, now: datetime) -> StepReport:
    """Apply previously skipped log rows that have since been corrected, in flow order.

    The rows are recorded in the ledger and appended to ``REPLAYED_ROWS``.
    """
    with store.step("skip_replay") as step:
        items = step.read(TAG_ITEMS)
        skipped = step.cache(
            select_distinct_keys(step.read(SKIP_LOG), ["log_type", "log_id"])
        )
        log, ledger = (
            prefilter_by_batch_keys(step.read(table), skipped, ["log_id"])
            for table in (TAG_LOG, LEDGER)
        )
        corrected = step.cache(find_replayable_rows(skipped, log, ledger))
        report = StepReport.of(step.name, corrected.count())
        if report.n_done:
            step.replace(TAG_ITEMS, merge_items(items, corrected, FLOW_TURN_ORDER))
            step.append(LEDGER, to_ledger_rows(corrected, now))
            step.append(
                REPLAYED_ROWS, flag_matched(corrected, items, ["rfid_id"], "registered")
            )
    return report


def backfill(store: Store, now: datetime) -> StepReport:
    """Backfill the item table and ledger as if the cycle's updates had run once for each day of the backlog.

    ``BACKFILL_DAYS`` holds the daily totals of the latest backfill.
    """
    with store.step("backfill") as step:
        items = step.read(TAG_ITEMS)
        backlog = get_dated_backlog(step.read(TAG_LOG))
        applied = step.cache(filter_applied_by_daily_cycles(backlog, step.read(LEDGER)))
        report = StepReport.of(step.name, applied.count())
        if report.n_done:
            step.replace(
                TAG_ITEMS, merge_items(items, applied, DAY_AND_FLOW_TURN_ORDER)
            )
            step.append(LEDGER, to_ledger_rows(applied, now))
        if report.n_done or not step.holds(BACKFILL_DAYS):
            step.replace(
                BACKFILL_DAYS, compute_daily_cycle_totals(backlog, applied, items)
            )
    return report


def register_tags(store: Store) -> StepReport:
    """Insert circulating tags that are missing from the item table, each with the SKU it was picked under."""
    with store.step("tag_registration") as step:
        new_items = step.cache(
            build_new_items(
                step.read(TAG_LOG), step.read(TAG_ITEMS), read_all_picks(step)
            )
        )
        report = StepReport.of(step.name, new_items.count())
        if report.n_done:
            step.append(TAG_ITEMS, new_items)
    return report


def _load_pending_logs(step: Step, log: DataFrame, flows: Sequence[str]) -> DataFrame:
    ledger = prefilter_history(
        step, step.read(LEDGER), log.filter(F.col("flow").isin(*flows)), ["log_id"]
    )
    return step.cache(get_pending_logs(log, ledger, flows))
