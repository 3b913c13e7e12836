"""Queries on the full tag log: JSON export and linen movement analytics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics import movement
from linentrace.analytics.audits import find_unregistered_tags
from linentrace.analytics.holdings import get_latest_sightings
from linentrace.plans.reports import RETURN_FORECAST, refresh_return_forecast
from linentrace.queries import sql
from linentrace.sources.files import new_shared_path
from linentrace.sources.json_lines import export_json
from linentrace.sources.store import Store
from linentrace.sources.tables import TAG_ITEMS, TAG_LOG, scan_table

# Default date range for the daily reports.
FIRST_DAY = date(2025, 5, 1)
LAST_DAY = date(2025, 6, 30)

_BY_TAG = "OVER (PARTITION BY rfid_id ORDER BY received_at, seq)"
_SIGHTINGS = f"""(
    SELECT *, lag(listing_id) {_BY_TAG} AS came_from, lag(received_at) {_BY_TAG} AS left_at FROM tag_log
    WHERE received_at IS NOT NULL AND trim(rfid_id, ' ') <> '' AND trim(listing_id, ' ') <> '')"""


def _load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.extract_sightings(scan_table(spark, data_dir, TAG_LOG))


def tag_log_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tag log as JSON Lines and return the records read back from the export."""
    return export_json(
        scan_table(spark, data_dir, TAG_LOG), new_shared_path(spark, "tag-log-json")
    )


TAG_LOG_JSON_EXPORT_SQL = f"SELECT * REPLACE ({sql.format_timestamp('received_at', 'T')} AS received_at) FROM tag_log"


def latest_sighting_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log row with a non-null location for each tag, including unregistered tags."""
    return get_latest_sightings(scan_table(spark, data_dir, TAG_LOG))


LATEST_SIGHTING_PER_TAG_SQL = f"""
    SELECT rfid_id, seq, flow, log_id, listing_id, warehouse_name, received_at,
        count(*) OVER (PARTITION BY rfid_id) AS n_rows
    FROM tag_log WHERE rfid_id IS NOT NULL AND listing_id IS NOT NULL AND warehouse_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1"""


def unregistered_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged tags that are missing from the item table and need to be registered or corrected."""
    return find_unregistered_tags(
        scan_table(spark, data_dir, TAG_LOG), scan_table(spark, data_dir, TAG_ITEMS)
    )


UNREGISTERED_TAGS_SQL = """
    SELECT rfid_id, CASE
            WHEN translate(rfid_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                IN (SELECT rfid_id FROM tag_items) THEN 'wrong_case'
            WHEN regexp_full_match(rfid_id, '[0-9A-F]{24}') THEN 'well_formed' ELSE 'malformed' END AS kind,
        count(*) AS n_rows, count(DISTINCT nullif(listing_id, '')) AS n_listings,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM tag_log ANTI JOIN tag_items USING (rfid_id) WHERE rfid_id <> '' GROUP BY rfid_id"""


def tag_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's location history as SCD Type 2 rows with validity intervals."""
    return movement.location_history(_load_sightings(spark, data_dir))


TAG_LOCATION_HISTORY_SQL = f"""
    SELECT rfid_id, stay_no, listing_id, first(flow ORDER BY received_at, seq) AS arrived_by,
        min(received_at) AS valid_from,
        lead(min(received_at)) OVER (PARTITION BY rfid_id ORDER BY stay_no) AS valid_to,
        count(*) AS n_sightings
    FROM (SELECT *, count(*) FILTER (listing_id IS DISTINCT FROM came_from) {_BY_TAG} AS stay_no
          FROM {_SIGHTINGS})
    GROUP BY rfid_id, stay_no, listing_id"""


def daily_tags_on_hand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the end-of-day tag count per location and day, with daily arrivals and departures."""
    return movement.tags_on_hand(_load_sightings(spark, data_dir), first_day, last_day)


DAILY_TAGS_ON_HAND_SQL = f"""
    WITH stays AS (
        SELECT *, unnest(generate_series(DATE '2025-04-30', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
        FROM ({TAG_LOCATION_HISTORY_SQL})),
    nights AS (
        SELECT rfid_id, listing_id, day,
            bool_or(valid_from::DATE <= day AND coalesce(valid_to::DATE > day, true)) AS here
        FROM stays GROUP BY ALL)
    SELECT listing_id, day AS stock_day, count(*) FILTER (here) AS on_hand,
        count(*) FILTER (here AND NOT was_here) AS arrived,
        count(*) FILTER (was_here AND NOT here) AS departed
    FROM (SELECT *, lag(here) OVER (PARTITION BY rfid_id, listing_id ORDER BY day) AS was_here FROM nights)
    WHERE day >= DATE '2025-05-01' GROUP BY ALL"""


def location_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move count, tag count and mean transit time for each origin-destination pair."""
    return movement.flows_between_locations(_load_sightings(spark, data_dir))


LOCATION_FLOWS_SQL = f"""
    SELECT came_from AS from_listing_id, listing_id AS to_listing_id, count(*) AS n_moves,
        count(DISTINCT rfid_id) AS n_tags,
        sum(epoch_us(received_at) - epoch_us(left_at)) / 1e6 / 3600 / count(*) AS mean_hours
    FROM {_SIGHTINGS} WHERE came_from <> listing_id GROUP BY ALL"""


def linen_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround time from picking to receiving, aggregated by SKU and week."""
    return movement.compute_turnaround(
        scan_table(spark, data_dir, TAG_LOG), scan_table(spark, data_dir, TAG_ITEMS)
    )


LINEN_TURNAROUND_SQL = f"""
    WITH trips AS (
        SELECT sku_id, received_at, epoch_us(min(received_at) FILTER (flow <> 'picking') OVER (
            PARTITION BY rfid_id ORDER BY received_at DESC, seq DESC)) - epoch_us(received_at) AS micros
        FROM tag_log JOIN tag_items USING (rfid_id)
        WHERE flow IN ('picking', 'handheld', 'gate') AND received_at IS NOT NULL
        QUALIFY flow = 'picking' AND lag(flow) {_BY_TAG} IS DISTINCT FROM 'picking')
    SELECT coalesce(nullif(sku_id, ''), '(none)') AS sku_id,
        date_trunc('week', received_at)::DATE AS pick_week, count(*) AS n_trips, count(micros) AS n_returned,
        sum(micros) / 1e6 / 3600 / count(micros) AS mean_hours, max(micros) / 1e6 / 3600 AS max_hours
    FROM trips GROUP BY 1, 2"""


def circulation_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations that share linen into pools, which serve as the units for stocktakes and replenishment."""
    return movement.find_location_pools(_load_sightings(spark, data_dir))


def linen_position_projection(
    spark: SparkSession, data_dir: str, as_of_date: date = LAST_DAY
) -> DataFrame:
    """Project each location's tag count two weeks after ``as_of_date``, assuming past movement patterns continue."""
    return movement.project_positions(_load_sightings(spark, data_dir), as_of_date)


def linen_return_model(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 10),
    end: datetime = datetime(2025, 6, 24),
) -> DataFrame:
    """Predict the probability that linen picked from ``start`` up to ``end`` is returned within a week."""
    store = Store.fresh(spark, data_dir)
    refresh_return_forecast(store, start, end)
    return store.read(RETURN_FORECAST)
