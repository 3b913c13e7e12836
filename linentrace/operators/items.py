"""Merge log rows into the current state of the tagged items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linentrace.functions.flows import (
    flow_update_order,
    is_receiving,
    item_status,
    scanning_device,
)
from linentrace.functions.times import format_read_time, parse_read_time
from linentrace.operators.keyed import get_last_per_key, update_matched
from linentrace.operators.ledger import is_valid

# Sort orders for last-write-wins resolution of a tag's updates. Null timestamps sort first.
EVENT_TIME_ORDER = ("received_at", "seq")
ARRIVAL_ORDER = ("seq",)
FLOW_TURN_ORDER = ("turn", "received_at", "seq")
DAY_AND_FLOW_TURN_ORDER = ("day", "turn", "received_at", "seq")

# Reasons reported when an update is skipped.
NO_PENDING_ROWS_REASON = "no unprocessed logs"
NO_VALID_ROWS_REASON = "all invalid records"


def to_item_updates(log: DataFrame) -> DataFrame:
    """Convert log rows to item state updates, including the columns used to order them."""
    return log.select(
        "rfid_id",
        "seq",
        "received_at",
        F.col("received_at").cast("date").alias("day"),
        flow_update_order().alias("turn"),
        item_status().alias("status"),
        scanning_device().alias("hardware_key"),
        "listing_id",
        F.col("warehouse_name").alias("wh_name"),
        is_receiving().alias("resets_epc"),
    )


def collapse_updates_per_tag(
    updates: DataFrame, order: Sequence[str] = EVENT_TIME_ORDER, **aggregates: Column
) -> DataFrame:
    """Collapse each tag's updates into a single update equivalent to applying them all in ``order``.

    Receiving resets the EPC and later stages do not change it, so the reset is preserved even when its
    update is superseded. The result can be unioned with further updates and collapsed again.
    ``aggregates`` are additional aggregations over all of a tag's updates.

    The result and the item table both have one row per tag, so their join is not skewed. Grouping
    directly by ``rfid_id`` lets that join reuse the shuffle.
    """
    aggregates = {"resets_epc": F.bool_or("resets_epc"), **aggregates}
    latest_update = F.max_by(
        F.struct(*updates.drop("rfid_id", *aggregates).columns), F.struct(*order)
    ).alias("winner")
    collapsed = updates.groupBy("rfid_id").agg(
        latest_update, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return collapsed.select("rfid_id", "winner.*", *aggregates)


def is_newer(update_time: Column) -> Column:
    """Return whether ``update_time`` is after the item's ``read_timestamp``; true if either is null or unparseable."""
    return F.coalesce(
        update_time > parse_read_time(F.col("read_timestamp")), F.lit(True)
    )


def _state_assignments() -> dict[str, Column]:
    """Return the assignments that set an item's status, location and timestamp from the ``new`` struct."""
    assignments = {
        name: F.col(f"new.{name}")
        for name in ("status", "hardware_key", "listing_id", "wh_name")
    }
    return assignments | {"read_timestamp": format_read_time(F.col("new.received_at"))}


def _epc_assignment() -> dict[str, Column]:
    return {
        "epc": F.coalesce(F.when(~F.col("new.resets_epc"), F.col("epc")), "rfid_id")
    }


def apply_item_updates(
    items: DataFrame,
    updates: DataFrame,
    only_if_newer: bool = False,
    tally: Observation | None = None,
) -> DataFrame:
    """Apply at most one update per item. Nulls overwrite existing values, and unknown tags are not inserted."""
    condition = is_newer(F.col("new.received_at")) if only_if_newer else None
    return update_matched(
        items,
        updates,
        ["rfid_id"],
        _state_assignments() | _epc_assignment(),
        condition,
        tally,
    )


def apply_incremental_updates(items: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Like ``apply_item_updates``, but updates that were already applied (not ``fresh``) only reset the EPC."""
    assignments = {
        name: F.when(F.col("new.fresh"), value).otherwise(F.col(name))
        for name, value in _state_assignments().items()
    }
    return update_matched(
        items, latest_updates, ["rfid_id"], assignments | _epc_assignment()
    )


def merge_items(
    items: DataFrame,
    log: DataFrame,
    order: Sequence[str] = EVENT_TIME_ORDER,
    tally: Observation | None = None,
) -> DataFrame:
    """Merge the validated rows in ``log`` into ``items``, even where the item has a later timestamp."""
    return apply_item_updates(
        items, collapse_updates_per_tag(to_item_updates(log), order), tally=tally
    )


def get_latest_updates(log: DataFrame, *columns: str) -> DataFrame:
    """Return the latest update for each tag by event time.

    Unlike in ``collapse_updates_per_tag``, superseded updates have no effect on the result. Pass the
    ``columns`` needed besides tag, timestamp and ``seq`` to avoid reading and shuffling the rest.
    """
    updates = to_item_updates(log)
    projected = (
        updates.select("rfid_id", *EVENT_TIME_ORDER, *columns) if columns else updates
    )
    return get_last_per_key(projected, ["rfid_id"], EVENT_TIME_ORDER)


def compute_item_changes(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new state of each item that has a newer update. Expects at most one update per tag."""
    joined = items.join(
        updates.select("rfid_id", F.struct("*").alias("new")), "rfid_id"
    )
    return joined.filter(is_newer(F.col("new.received_at"))).select(
        "rfid_id",
        "new.seq",
        F.col("status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("listing_id").alias("old_listing_id"),
        F.col("new.listing_id").alias("new_listing_id"),
        F.col("read_timestamp").alias("old_read_timestamp"),
        format_read_time(F.col("new.received_at")).alias("new_read_timestamp"),
    )


def find_merge_conflicts(items: DataFrame, log: DataFrame) -> DataFrame:
    """Return the items that match more than one row of ``log``."""
    tag_counts = log.groupBy("rfid_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("log_id").alias("n_submissions"),
        F.count_distinct("listing_id").alias("n_listings"),
    )
    return tag_counts.filter(F.col("n_rows") > 1).join(items, "rfid_id", "left_semi")


def summarize_update(
    pending: DataFrame, items: DataFrame, flows: Sequence[str]
) -> DataFrame:
    """Summarize the result of applying the pending rows, with one row for each of ``flows``.

    ``updated`` counts valid log rows, including duplicates and unknown tags; ``matched_items`` counts the
    items that those rows match.
    """
    tag_counts = pending.groupBy("flow", "rfid_id").agg(
        F.count_if(is_valid()).alias("updated"),
        F.count_if(~is_valid()).alias("skipped"),
        F.min("received_at").alias("oldest_pending"),
    )
    registered_tags = items.select("rfid_id", F.lit(True).alias("registered"))
    zero_counts = pending.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(flows))).alias("flow"),
        F.lit(0).alias("updated"),
        F.lit(0).alias("skipped"),
    )
    totals = (
        tag_counts.join(registered_tags, "rfid_id", "left")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("flow")
        .agg(
            F.sum("updated").alias("updated"),
            F.sum("skipped").alias("skipped"),
            F.count_if(F.col("registered") & (F.col("updated") > 0)).alias(
                "matched_items"
            ),
            F.min("oldest_pending").alias("oldest_pending"),
        )
    )
    has_updates = F.col("updated") > 0
    reason = F.when(F.col("skipped") > 0, NO_VALID_ROWS_REASON).otherwise(
        NO_PENDING_ROWS_REASON
    )
    return totals.select(
        "flow",
        F.when(has_updates, "success").otherwise("skipped").alias("status"),
        F.when(~has_updates, reason).alias("reason"),
        *totals.columns[1:],
    )
