"""Inventory location reports: current holdings, point-in-time snapshots and stocktake reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.domain import CYCLE_FLOWS, FLOWS, HANDHELD, ITEM_STATUS, PICKING
from linentrace.functions.text import (
    fill_default,
    has_tags,
    all_non_empty,
    split_tag_list,
)
from linentrace.functions.times import seconds_between, timestamp_ntz_lit
from linentrace.operators.items import EVENT_TIME_ORDER, get_latest_updates
from linentrace.operators.keyed import get_last_per_key, aggregate_by_key
from linentrace.operators.ledger import filter_non_null
from linentrace.operators.timeline import Timeline
from linentrace.sources.files import materialize

_REQUIRED_LOCATION_COLUMNS = ("rfid_id", "listing_id", "warehouse_name")


def get_latest_sightings(log: DataFrame) -> DataFrame:
    """Return each tag's latest log row that has a location, with the count of such rows as ``n_rows``."""
    sightings = filter_non_null(log, _REQUIRED_LOCATION_COLUMNS).select(
        "rfid_id",
        "seq",
        "flow",
        "log_id",
        "listing_id",
        "warehouse_name",
        "received_at",
    )
    return get_last_per_key(
        sightings, ["rfid_id"], EVENT_TIME_ORDER, n_rows=F.count("*")
    )


def items_as_of(items: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct each item's status and location at ``as_of`` from the log; both are null if not yet seen."""
    is_in_scope = F.col("flow").isin(*FLOWS) & (
        F.col("received_at") <= timestamp_ntz_lit(as_of)
    )
    state_columns = ("status", "listing_id", "wh_name")
    latest_updates = get_latest_updates(
        log.filter(is_in_scope & all_non_empty(*_REQUIRED_LOCATION_COLUMNS)),
        *state_columns,
    )
    snapshot = latest_updates.select(
        "rfid_id", "seq", *state_columns, F.col("received_at").alias("seen_at")
    )
    return items.select("rfid_id", "sku_id").join(snapshot, "rfid_id", "left")


def sku_breakdown(items: DataFrame) -> DataFrame:
    """Count items by status per location and SKU, per location and overall. ``grain`` gives the aggregation level."""
    is_receiving = F.col("status").eqNullSafe(ITEM_STATUS[HANDHELD])
    is_picking = F.col("status").eqNullSafe(ITEM_STATUS[PICKING])
    sku_counts = items.groupBy(
        *[fill_default(key, "(none)").alias(key) for key in ("listing_id", "sku_id")]
    ).agg(
        F.count("*").alias("n_items"),
        F.count_if(is_receiving).alias("n_receiving"),
        F.count_if(is_picking).alias("n_picking"),
        F.count_if(~is_receiving & ~is_picking).alias("n_other"),
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sku_counts.columns[2:]
    ]
    # A rollup would omit the grand total row for an empty table.
    by_location = sku_counts.groupingSets(
        [["listing_id", "sku_id"], ["listing_id"]], "listing_id", "sku_id"
    ).agg(*sums)
    totals = by_location.unionByName(sku_counts.agg(*sums), allowMissingColumns=True)
    grain = F.when(F.col("listing_id").isNull(), "total").when(
        F.col("sku_id").isNull(), "listing"
    )
    return totals.select(grain.otherwise("sku").alias("grain"), "*").fillna("(all)")


def find_overdue_items(
    items: DataFrame,
    log: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return the items whose latest cycle event is a pick more than ``max_age`` before ``now``, with their room."""
    cycle_events = log.filter(
        F.col("flow").isin(*CYCLE_FLOWS)
        & (F.col("received_at") <= timestamp_ntz_lit(now))
    )
    latest_events = get_last_per_key(
        cycle_events.drop("source", "hardware_key", "processed"),
        ["rfid_id"],
        EVENT_TIME_ORDER,
    )
    overdue = latest_events.filter(
        (F.col("flow") == PICKING)
        & (F.col("received_at") < timestamp_ntz_lit(now - max_age))
    )
    seconds_since_pick = seconds_between(F.col("received_at"), timestamp_ntz_lit(now))
    return overdue.join(items.select("rfid_id", "sku_id"), "rfid_id").select(
        "rfid_id",
        "sku_id",
        "log_id",
        "listing_id",
        F.col("warehouse_name").alias("room_name"),
        F.col("received_at").alias("picked_at"),
        F.call_function("div", seconds_since_pick, F.lit(86_400))
        .cast("int")
        .alias("days_out"),
    )


def get_largest_scans(staging: DataFrame) -> DataFrame:
    """Return each location's handheld submission with the most distinct tags, which is treated as its stocktake."""
    scans = staging.filter(
        F.col("submitted_at").isNotNull()
        & all_non_empty("listing_id")
        & has_tags("rfid_list")
    )
    tags = F.array_distinct(split_tag_list("rfid_list"))
    largest_scans = aggregate_by_key(
        scans,
        ["listing_id"],
        F.max_by("seq", F.struct(F.size(tags), "seq")).alias("seq"),
    )
    return scans.join(largest_scans.select("seq"), "seq").select(
        "listing_id",
        F.col("seq").alias("stocktake_seq"),
        F.col("submitted_at").alias("taken_at"),
        tags.alias("tags"),
    )


def reconcile_stocktakes(stocktakes: DataFrame, log: DataFrame) -> DataFrame:
    """Compare one stocktake per location with the log, labeling tags ``found``, ``missing`` or ``unexpected``.

    A tag's expected location is that of its last sighting strictly before the stocktake. Scans and sightings
    are unioned into one timeline per tag: each scan gets the previous sighting's location, and each sighting
    gets the timestamp of the one that supersedes it.
    """
    stocktakes = materialize(stocktakes, "stocktakes")
    sightings = log.filter(
        F.col("received_at").isNotNull() & all_non_empty("rfid_id", "listing_id")
    ).select(
        "rfid_id",
        "listing_id",
        F.col("received_at").alias("at"),
        F.lit(True).alias("logged"),
        "seq",
    )
    scans = stocktakes.select(
        F.explode("tags").alias("rfid_id"),
        "listing_id",
        F.col("taken_at").alias("at"),
        F.lit(False).alias("logged"),
        F.col("stocktake_seq").alias("seq"),
    )
    is_logged = F.col("logged")
    events = (
        Timeline.of(sightings.unionByName(scans), ["rfid_id"], ["at", "logged", "seq"])
        .previous("last_place", F.when(is_logged, F.col("listing_id")))
        .following("outdated_at", F.when(is_logged, F.col("at")))
        .to_frame()
    )
    is_current = (F.col("at") < F.col("taken_at")) & (
        F.col("outdated_at").isNull() | (F.col("outdated_at") >= F.col("taken_at"))
    )
    outcome = (
        F.when(F.bool_and(is_logged), "missing")
        .when(F.bool_or(is_logged), "found")
        .otherwise("unexpected")
    )
    expected_location = F.when(is_logged, F.col("listing_id")).otherwise(
        F.col("last_place")
    )
    stocktake_events = events.join(stocktakes.drop("tags"), "listing_id").filter(
        ~is_logged | is_current
    )
    return aggregate_by_key(
        stocktake_events.withColumn("logged_listing_id", expected_location),
        ["listing_id", "rfid_id", "stocktake_seq", "logged_listing_id"],
        outcome.alias("outcome"),
    )
