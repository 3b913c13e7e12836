"""Picking queries: sync completed pick lists to the tag log and build the picking form's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics.picking import (
    check_step_skus,
    job_progress,
    find_kit_deviations,
)
from linentrace.domain import PICKING
from linentrace.operators.items import find_merge_conflicts
from linentrace.operators.ledger import is_valid, get_pending_logs
from linentrace.plans.forms import SYNCED_TAGS, read_all_picks, sync_picking
from linentrace.plans.reports import PICKING_LISTS, refresh_picking_lists
from linentrace.queries import RUN_TIME, sql
from linentrace.queries.handheld import SYNCED_TAG
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    CLEANING_TOURS,
    LEDGER,
    PICK_STAGING,
    ROOM_KITS,
    TAG_ITEMS,
    TAG_LOG,
    scan_table,
)


def picking_sync(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync completed pick lists and return one new log row per tag, with the cleaning job's room as its location."""
    store = Store.fresh(spark, data_dir)
    sync_picking(store, now)
    tags = store.written(SYNCED_TAGS)
    return tags.select(
        tags.submission_seq.alias("seq"), "tag_pos", "cleaning_id", *SYNCED_TAG
    )


PICKING_SYNC_SQL = f"""
    SELECT seq, tag_pos, cleaning_id, log_id, id_generated, rfid_id, warehouse_name, listing_id, source,
        received_at, processed
    FROM {sql.PICK_TAG_ROWS}"""


def pick_staging_ack(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync completed pick lists and return the staging table with all rows of synced jobs marked closed."""
    store = Store.fresh(spark, data_dir)
    sync_picking(store, now)
    return read_all_picks(store).select(
        "seq",
        "log_id",
        "id_generated",
        "cleaning_id",
        "selected_sku",
        "is_formatted",
        "is_processing",
        "closed_by_seq",
    )


PICK_STAGING_ACK_SQL = f"""
    WITH closing AS (
        SELECT cleaning_id, seq AS closed_by_seq, log_id, id_generated FROM {sql.PICK_TAG_ROWS}
        QUALIFY row_number() OVER (PARTITION BY cleaning_id ORDER BY seq DESC) = 1)
    SELECT seq, coalesce(c.log_id, s.log_id) AS log_id, coalesce(id_generated, false) AS id_generated,
        cleaning_id, selected_sku, if(closed_by_seq IS NULL, is_formatted, true) AS is_formatted,
        if(closed_by_seq IS NULL, is_processing, false) AS is_processing, closed_by_seq
    FROM pick_staging s LEFT JOIN closing c USING (cleaning_id)"""


def picking_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with multiple pending picking rows, which cause ``update_inventory(strict=True)`` to fail."""
    valid_log = scan_table(spark, data_dir, TAG_LOG).filter(is_valid())
    pending = get_pending_logs(
        valid_log, scan_table(spark, data_dir, LEDGER), [PICKING]
    )
    return find_merge_conflicts(scan_table(spark, data_dir, TAG_ITEMS), pending)


PICKING_MERGE_CONFLICTS_SQL = f"""
    SELECT rfid_id, count(*) AS n_rows, count(DISTINCT log_id) AS n_submissions,
        count(DISTINCT listing_id) AS n_listings
    FROM {sql.applied_rows_sql("picking")} SEMI JOIN tag_items USING (rfid_id) GROUP BY ALL HAVING count(*) > 1"""


def pick_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per cleaning job with its room and picking progress."""
    return job_progress(
        scan_table(spark, data_dir, CLEANING_TOURS),
        scan_table(spark, data_dir, PICK_STAGING),
    )


PICK_JOB_PROGRESS_SQL = f"""
    WITH picked AS (
        SELECT cleaning_id, count(*) AS n_rows,
            len(list_distinct(flatten(list({sql.tokens("scanned_rfid_list_str")})))) AS n_tags,
            count(*) FILTER (selected_sku = 'END') AS n_ends,
            count(*) FILTER (selected_sku = 'END' AND is_formatted) AS n_synced
        FROM pick_staging GROUP BY ALL)
    SELECT cleaning_id, seq IS NOT NULL AS has_tour, listing_id, room_name_common_area_name AS room_name,
        coalesce(n_rows, 0) AS n_rows, coalesce(n_tags, 0) AS n_tags,
        CASE WHEN n_ends IS NULL THEN 'no_picks' WHEN n_ends = 0 THEN 'open'
             WHEN n_ends = n_synced THEN 'synced' ELSE 'waiting' END AS progress
    FROM {sql.FIRST_TOURS} FULL JOIN picked USING (cleaning_id) WHERE cleaning_id <> ''"""


def pick_sku_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags in each picking step whose SKU matches the selected SKU, differs from it or is unknown."""
    return check_step_skus(
        scan_table(spark, data_dir, PICK_STAGING),
        scan_table(spark, data_dir, TAG_ITEMS),
    )


PICK_SKU_CHECK_SQL = f"""
    WITH steps AS (
        SELECT *, list_distinct({sql.tokens("scanned_rfid_list_str")}) AS tags FROM pick_staging
        WHERE selected_sku NOT IN ('', 'END')),
    found AS (
        SELECT seq, sku_id FROM (SELECT seq, unnest(tags) AS rfid_id FROM steps)
        JOIN tag_items USING (rfid_id))
    SELECT seq, cleaning_id, selected_sku, len(tags) AS n_tags,
        count(*) FILTER (sku_id = selected_sku) AS n_right,
        count(*) FILTER (sku_id <> selected_sku) AS n_wrong, len(tags) - count(sku_id) AS n_unknown
    FROM steps LEFT JOIN found USING (seq) GROUP BY seq, cleaning_id, selected_sku, tags"""


def picking_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the picking form's tables and return the remaining quantity per SKU for each unfinished job."""
    store = Store.fresh(spark, data_dir)
    refresh_picking_lists(store)
    return store.read(PICKING_LISTS)


PICKING_LIST_REFRESH_SQL = f"""
    WITH picked AS (
        SELECT cleaning_id, selected_sku AS sku_id,
            len(list_distinct(flatten(list({sql.tokens("scanned_rfid_list_str")})))) AS n_picked
        FROM pick_staging GROUP BY ALL),
    lines AS (
        SELECT *, coalesce(n_picked, 0) AS picked_qty,
            CASE WHEN progress IN ('waiting', 'synced') THEN picked_qty END AS final_qty
        FROM (SELECT *, unnest(['537545', '847415', '486613', '747762', '358431', '276665', '170662',
                  '738653']) AS sku_id
              FROM ({PICK_JOB_PROGRESS_SQL}) WHERE has_tour)
        LEFT JOIN picked USING (cleaning_id, sku_id)),
    means AS (
        SELECT *, avg(final_qty) OVER (PARTITION BY sku_id) AS of_all,
            CASE WHEN listing_id <> '' THEN avg(final_qty) OVER (PARTITION BY listing_id, sku_id) END
                AS of_room
        FROM lines)
    SELECT cleaning_id, sku_id, listing_id, room_name, progress,
        if(of_room IS NULL, 'all rooms', 'room') AS basis,
        floor(coalesce(of_room, of_all, 0) + 0.5)::BIGINT AS usual_qty, picked_qty,
        greatest(usual_qty - picked_qty, 0) AS remaining_qty
    FROM means WHERE final_qty IS NULL"""


def pick_kit_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs in completed pick lists whose picked quantity differs from the room's standard kit."""
    return find_kit_deviations(
        *[
            scan_table(spark, data_dir, table)
            for table in (CLEANING_TOURS, PICK_STAGING, ROOM_KITS)
        ]
    )


PICK_KIT_DEVIATIONS_SQL = f"""
    WITH kits AS (
        FROM room_kits WHERE listing_id <> '' AND sku_id <> '' AND quantity >= 0
        QUALIFY row_number() OVER (PARTITION BY listing_id, sku_id ORDER BY row_no DESC) = 1 AND quantity > 0),
    jobs AS (
        FROM {sql.FIRST_TOURS} WHERE cleaning_id <> '' AND listing_id IN (SELECT listing_id FROM kits)
            AND cleaning_id IN (SELECT cleaning_id FROM pick_staging WHERE selected_sku = 'END')),
    pieces AS (
        SELECT cleaning_id, sku_id, listing_id, quantity, NULL AS tag FROM jobs JOIN kits USING (listing_id)
        UNION ALL
        SELECT cleaning_id, selected_sku, listing_id, 0, unnest({sql.tokens("scanned_rfid_list_str")})
        FROM jobs JOIN pick_staging USING (cleaning_id) WHERE selected_sku NOT IN ('', 'END'))
    SELECT cleaning_id, sku_id, listing_id, max(quantity) AS kit_qty, count(DISTINCT tag) AS picked_qty,
        picked_qty - kit_qty AS surplus
    FROM pieces GROUP BY cleaning_id, sku_id, listing_id HAVING surplus <> 0"""
