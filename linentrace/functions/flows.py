"""Expressions that derive ledger and item table values from a log row's flow."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from linentrace.domain import (
    FLOWS,
    FORM_SOURCE,
    GATE,
    HANDHELD,
    ITEM_STATUS,
    RECEIVING,
    RECEIVING_FLOWS,
)


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))[key]


def get_flow_log_type(flow: str) -> str:
    """Return the log type used for ``flow`` in the ledger and the skip log."""
    return RECEIVING if flow in RECEIVING_FLOWS else flow


def is_receiving() -> Column:
    """Return whether the row records linen being received at a warehouse."""
    return F.col("flow").isin(*RECEIVING_FLOWS)


def log_type() -> Column:
    """Return the log type of each row."""
    return F.when(is_receiving(), RECEIVING).otherwise(F.col("flow"))


def item_status() -> Column:
    """Return the item status for each row's flow, falling back to the flow name if it has no mapping."""
    return F.coalesce(map_lookup(ITEM_STATUS, F.col("flow")), "flow")


def scanning_device() -> Column:
    """Return the device to record as having last scanned the item: the gate reader or the form source."""
    flow = F.col("flow")
    return (
        F.when(flow == HANDHELD, FORM_SOURCE)
        .when(flow == GATE, F.col("hardware_key"))
        .otherwise(F.col("source"))
    )


def flow_update_order() -> Column:
    """Return the position of each row's flow in the update order. Unknown flows sort last."""
    flow_positions = {flow: position for position, flow in enumerate(FLOWS)}
    return F.coalesce(map_lookup(flow_positions, F.col("flow")), F.lit(len(FLOWS)))
