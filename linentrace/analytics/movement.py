"""Linen movement analytics, derived from tag sightings because the item table stores no history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.domain import CYCLE_FLOWS
from linentrace.functions.flows import is_receiving
from linentrace.functions.text import fill_default, all_non_empty
from linentrace.functions.times import seconds_between
from linentrace.operators.components import connected_components
from linentrace.operators.items import EVENT_TIME_ORDER
from linentrace.operators.keyed import aggregate_by_key
from linentrace.operators.timeline import Timeline
from linentrace.sources.files import materialize

_MAX_STEPS_PER_PLAN = 5


def extract_sightings(log: DataFrame) -> DataFrame:
    """Return the log rows that have a tag, location and timestamp, regardless of flow or processed flag."""
    is_sighting = F.col("received_at").isNotNull() & all_non_empty(
        F.trim("rfid_id"), F.trim("listing_id")
    )
    return log.filter(is_sighting).select(
        "rfid_id", "received_at", "seq", "listing_id", "flow"
    )


def _build_tag_timeline(events: DataFrame) -> Timeline:
    return Timeline.of(events, ["rfid_id"], EVENT_TIME_ORDER)


def _seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600


def location_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location history per tag, with one row per stay, numbered from 1.

    Each stay is valid until the next one begins; the last has a null ``valid_to``.
    """
    is_arrival = ~F.equal_null("listing_id", "came_from")
    numbered_sightings = (
        _build_tag_timeline(sightings)
        .previous("came_from", F.col("listing_id"))
        .total_before("stays_before", is_arrival.cast("int"))
        .to_frame()
    )
    # Explode each location change into two rows: an arrival for the new stay and a departure for the previous one.
    departure_flags = F.when(
        is_arrival & F.col("came_from").isNotNull(), F.lit([False, True])
    ).otherwise(F.lit([False]))
    is_departure = F.col("departs")
    stay_no = F.col("stays_before") + (is_arrival & ~is_departure).cast("int")
    arrival = F.when(
        is_arrival & ~is_departure, F.struct("listing_id", "flow", "received_at")
    )
    stays = aggregate_by_key(
        numbered_sightings.withColumn("departs", F.explode(departure_flags)).withColumn(
            "stay_no", stay_no
        ),
        ["rfid_id", "stay_no"],
        F.max(arrival).alias("arrival"),
        F.max(F.when(is_departure, F.col("received_at"))).alias("valid_to"),
        F.count_if(~is_departure).alias("n_sightings"),
    )
    return stays.select(
        "rfid_id",
        "stay_no",
        "arrival.listing_id",
        F.col("arrival.flow").alias("arrived_by"),
        F.col("arrival.received_at").alias("valid_from"),
        "valid_to",
        "n_sightings",
    )


def extract_moves(sightings: DataFrame) -> DataFrame:
    """Return pairs of consecutive sightings of a tag at different locations, with the ``seconds`` between them."""
    with_previous = (
        _build_tag_timeline(sightings)
        .previous("before", F.struct("listing_id", "received_at"))
        .to_frame()
    )
    return with_previous.filter(
        F.col("listing_id") != F.col("before.listing_id")
    ).select(
        "rfid_id",
        F.col("before.listing_id").alias("from_listing_id"),
        F.col("listing_id").alias("to_listing_id"),
        seconds_between(F.col("before.received_at"), F.col("received_at")).alias(
            "seconds"
        ),
    )


def flows_between_locations(sightings: DataFrame) -> DataFrame:
    """Compute the move count, distinct tag count and mean transit hours per origin-destination pair."""
    return (
        extract_moves(sightings)
        .groupBy("from_listing_id", "to_listing_id")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("rfid_id").alias("n_tags"),
            (_seconds_to_hours(F.sum("seconds")) / F.count("*")).alias("mean_hours"),
        )
    )


def find_location_pools(sightings: DataFrame, min_tags: int = 3) -> DataFrame:
    """Assign each location to a pool, which is its connected component in the movement graph.

    Two locations share an edge if at least ``min_tags`` distinct tags have moved between them.
    """
    endpoint_columns = ("from_listing_id", "to_listing_id")
    edges = (
        extract_moves(sightings)
        .groupBy(
            F.least(*endpoint_columns).alias("one"),
            F.greatest(*endpoint_columns).alias("other"),
        )
        .agg(F.count_distinct("rfid_id").alias("n_tags"))
        .filter(F.col("n_tags") >= min_tags)
    )
    components = connected_components(edges, "one", "other").toDF(
        "listing_id", "pool_id"
    )
    pool_sizes = aggregate_by_key(
        components, ["pool_id"], (F.count("*") + 1).alias("pool_size")
    )
    return (
        sightings.select("listing_id")
        .distinct()
        .join(components, "listing_id", "left")
        .withColumn("pool_id", F.coalesce("pool_id", "listing_id"))
        .join(pool_sizes, "pool_id", "left")
        .select(
            "listing_id",
            "pool_id",
            F.coalesce("pool_size", F.lit(1)).alias("pool_size"),
        )
    )


def _filter_through_day(sightings: DataFrame, last_day: date) -> DataFrame:
    return sightings.withColumn("day", F.col("received_at").cast("date")).filter(
        F.col("day") <= F.lit(last_day)
    )


def _end_of_day_locations(sightings: DataFrame, last_day: date) -> DataFrame:
    """Return each tag's last location on every ``day`` it was seen, with ``next_day`` and ``next_listing_id``.

    Each window partition has at most one row per calendar day, regardless of how often the tag was seen.
    """
    last_location = F.max_by("listing_id", F.struct(*EVENT_TIME_ORDER)).alias(
        "listing_id"
    )
    daily_locations = aggregate_by_key(
        _filter_through_day(sightings, last_day), ["rfid_id", "day"], last_location
    )
    tag_window = Window.partitionBy("rfid_id").orderBy("day")
    return daily_locations.withColumns(
        {
            f"next_{name}": F.lead(name).over(tag_window)
            for name in ("day", "listing_id")
        }
    )


def tags_on_hand(sightings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the end-of-day tag count, arrivals and departures for every location and day in the period.

    Only days with a change are aggregated and sorted. The other days are forward-filled at the end, so no
    task has to buffer them.
    """
    tag_window = Window.partitionBy("rfid_id").orderBy("day")
    moves = (
        _end_of_day_locations(sightings, last_day)
        .withColumn("came_from", F.lag("listing_id").over(tag_window))
        .filter(~F.equal_null("listing_id", "came_from"))
    )
    # Clamp earlier moves to the day before the period to get the opening balance.
    opening_day = F.date_sub(F.lit(first_day), 1)
    day = F.greatest("day", opening_day).alias("day")
    endpoints = moves.select(
        day, F.col("listing_id").alias("arrived"), F.col("came_from").alias("departed")
    )
    change_types = ["arrived", "departed"]
    changes = endpoints.unpivot("day", change_types, "change", "listing_id").dropna()
    opening_rows = sightings.select("listing_id", opening_day.alias("day"))
    daily_changes = (
        changes.unionByName(opening_rows, allowMissingColumns=True)
        .groupBy("listing_id", "day")
        .agg(
            *[F.count_if(F.col("change") == kind).alias(kind) for kind in change_types]
        )
    )
    location_window = Window.partitionBy("listing_id").orderBy("day")
    on_hand = F.sum(F.col("arrived") - F.col("departed")).over(location_window)
    unchanged_until = F.coalesce(
        F.date_sub(F.lead("day").over(location_window), 1), F.lit(last_day)
    )
    balances = daily_changes.withColumns({"on_hand": on_hand, "until": unchanged_until})
    daily_balances = balances.withColumn(
        "stock_day", F.explode(F.sequence("day", "until"))
    )
    counts = [
        F.when(F.col("stock_day") == F.col("day"), F.col(kind)).otherwise(0).alias(kind)
        for kind in change_types
    ]
    return daily_balances.filter(F.col("stock_day") >= F.lit(first_day)).select(
        "listing_id", "stock_day", "on_hand", *counts
    )


def project_positions(sightings: DataFrame, today: date, days: int = 14) -> DataFrame:
    """Return each location's current tag count and its expected count after ``days`` days.

    The model is a Markov chain with transition probabilities estimated from observed overnight moves and stays.
    """
    transition_counts = materialize(
        _count_overnight_transitions(sightings, today), "overnight"
    )
    location_totals = aggregate_by_key(
        transition_counts,
        ["listing_id"],
        F.sum("nights").alias("all_nights"),
        F.sum("tags_now").alias("tags_now"),
    )
    probability = F.coalesce(F.try_divide("nights", "all_nights"), F.lit(1.0)).alias(
        "share"
    )
    transition_matrix = materialize(
        transition_counts.join(location_totals, "listing_id").select(
            "listing_id", "to", probability
        ),
        "shares",
    )
    expected = location_totals.select(
        "listing_id", F.col("tags_now").cast("double").alias("tags_expected")
    )
    for day in range(1, days + 1):
        inflows = transition_matrix.join(expected, "listing_id").select(
            F.col("to").alias("listing_id"),
            (F.col("tags_expected") * F.col("share")).alias("tags"),
        )
        expected = aggregate_by_key(
            inflows, ["listing_id"], F.sum("tags").alias("tags_expected")
        )
        if day % _MAX_STEPS_PER_PLAN == 0 and day < days:
            expected = materialize(expected, "positions")
    return location_totals.select("listing_id", "tags_now").join(expected, "listing_id")


def _count_overnight_transitions(sightings: DataFrame, today: date) -> DataFrame:
    """Count overnight transitions per origin and destination. Every location has a self-transition row."""
    is_last = F.col("next_day").isNull()
    gap_nights = F.datediff(F.coalesce(F.date_sub("next_day", 1), F.lit(today)), "day")

    def build_transition(destination: str, nights: Column, tags_now: Column) -> Column:
        return F.struct(
            F.col(destination).alias("to"),
            nights.alias("nights"),
            tags_now.alias("tags_now"),
        )

    transitions = F.array(
        build_transition("listing_id", gap_nights, is_last.cast("int")),
        build_transition("next_listing_id", F.lit(1), F.lit(0)),
    )
    # Add zero-count rows so that locations with no overnight stays still appear in the result.
    zero_counts = _filter_through_day(sightings, today).select(
        "listing_id",
        F.inline(F.array(build_transition("listing_id", F.lit(0), F.lit(0)))),
    )
    return (
        _end_of_day_locations(sightings, today)
        .select("listing_id", F.inline(transitions))
        .filter(F.col("to").isNotNull())
        .unionByName(zero_counts)
        .groupBy("listing_id", "to")
        .agg(F.sum("nights").alias("nights"), F.sum("tags_now").alias("tags_now"))
    )


def picks_and_receipts(log: DataFrame) -> DataFrame:
    """Return the timestamped pick and receipt events. ``is_receipt`` marks linen returning from a room."""
    is_cycle_event = (
        F.col("flow").isin(*CYCLE_FLOWS)
        & F.col("received_at").isNotNull()
        & F.col("rfid_id").isNotNull()
    )
    return log.filter(is_cycle_event).select(
        "rfid_id",
        "received_at",
        "seq",
        "listing_id",
        is_receiving().alias("is_receipt"),
    )


def compute_turnaround(log: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the number of trips to rooms, completed trips and turnaround hours per SKU and pick week.

    Consecutive picking scans of a tag count as a single trip.
    """
    is_receipt = F.col("is_receipt")
    trips = (
        _build_tag_timeline(picks_and_receipts(log))
        .previous("follows_receipt", is_receipt)
        .following("back_at", F.when(is_receipt, F.col("received_at")))
        .to_frame()
        .filter(~is_receipt & F.coalesce("follows_receipt", F.lit(True)))
    )
    trip_seconds = seconds_between(F.col("received_at"), F.col("back_at"))
    pick_week = F.trunc(F.col("received_at").cast("date"), "week")
    return (
        trips.join(items.select("rfid_id", "sku_id"), "rfid_id")
        .groupBy(
            fill_default("sku_id", "(none)").alias("sku_id"),
            pick_week.alias("pick_week"),
        )
        .agg(
            F.count("*").alias("n_trips"),
            F.count("back_at").alias("n_returned"),
            F.try_divide(
                _seconds_to_hours(F.sum(trip_seconds)), F.count("back_at")
            ).alias("mean_hours"),
            _seconds_to_hours(F.max(trip_seconds)).alias("max_hours"),
        )
    )
