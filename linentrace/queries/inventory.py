"""Item table queries: per-flow updates, the full update cycle, and inventory reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.analytics.audits import find_drifted_items
from linentrace.analytics.holdings import items_as_of, find_overdue_items, sku_breakdown
from linentrace.domain import (
    CLEANING,
    CYCLE_FLOWS,
    FLOWS,
    GATE,
    HANDHELD,
    PICKING,
    SHIPPING,
)
from linentrace.operators.items import summarize_update
from linentrace.operators.ledger import get_pending_logs
from linentrace.plans.cycle import raise_on_error, run_full_update
from linentrace.plans.inventory import (
    BACKFILL_DAYS,
    ITEM_CHANGES,
    backfill,
    register_tags,
    update_if_newer,
    update_inventory,
)
from linentrace.queries import RUN_TIME, sql
from linentrace.sources.store import Store
from linentrace.sources.tables import LEDGER, TAG_ITEMS, TAG_LOG, scan_table

_ALL_FLOWS = ("handheld", "gate", "picking", "shipping", "cleaning")
_TOKENS_FIRST = "received_at DESC NULLS LAST, is_token DESC, seq DESC"


def _run_updates_and_read_items(
    spark: SparkSession, data_dir: str, now: datetime, flows: Sequence[str]
) -> DataFrame:
    store = Store.fresh(spark, data_dir)
    for flow in flows:
        update_inventory(store, now, flow)
    return store.read(TAG_ITEMS)


def _run_cycle_and_read_items(
    spark: SparkSession, data_dir: str, now: datetime, flows: Sequence[str]
) -> DataFrame:
    store = Store.fresh(spark, data_dir)
    raise_on_error(run_full_update(store, now, flows))
    return store.read(TAG_ITEMS)


def handheld_inventory_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending handheld log rows and return all items."""
    return _run_updates_and_read_items(spark, data_dir, now, [HANDHELD])


HANDHELD_INVENTORY_UPDATE_SQL = sql.merged_items_sql(sql.applied_rows_sql("handheld"))


def gate_inventory_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending gate log rows, recording the reader that scanned each tag, and return all items."""
    return _run_updates_and_read_items(spark, data_dir, now, [GATE])


GATE_INVENTORY_UPDATE_SQL = sql.merged_items_sql(sql.applied_rows_sql("gate"))


def picking_inventory_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending picking log rows, assigning picked linen to its destination rooms, and return all items."""
    return _run_updates_and_read_items(spark, data_dir, now, [PICKING])


PICKING_INVENTORY_UPDATE_SQL = sql.merged_items_sql(sql.applied_rows_sql("picking"))


def stage_inventory_update(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    stages: Sequence[str] = (SHIPPING, CLEANING),
) -> DataFrame:
    """Apply pending log rows for each of the additional ``stages`` in order and return all items."""
    return _run_updates_and_read_items(spark, data_dir, now, stages)


STAGE_INVENTORY_UPDATE_SQL = sql.merged_items_sql(
    sql.applied_rows_sql("shipping", "cleaning"),
    f"flow = 'cleaning' DESC, {sql.LATEST_FIRST}",
)


def handheld_scans_to_inventory(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync pending handheld submissions, apply the handheld log and return all items."""
    return _run_cycle_and_read_items(spark, data_dir, now, [HANDHELD])


HANDHELD_SCANS_TO_INVENTORY_SQL = sql.merged_items_sql(
    sql.applied_rows_sql("handheld", log=sql.SYNCED_LOG), _TOKENS_FIRST
)


def pick_lists_to_inventory(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync finished pick lists, apply the picking log and return all items."""
    return _run_cycle_and_read_items(spark, data_dir, now, [PICKING])


PICK_LISTS_TO_INVENTORY_SQL = sql.merged_items_sql(
    sql.applied_rows_sql("picking", log=sql.SYNCED_LOG), _TOKENS_FIRST
)


def inventory_full_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run a full update cycle and return all items. If a step fails, raise after running the remaining steps."""
    return _run_cycle_and_read_items(spark, data_dir, now, CYCLE_FLOWS)


INVENTORY_FULL_UPDATE_SQL = sql.merged_items_sql(
    f"(FROM {sql.cycle_pending_rows_sql(sql.SYNCED_LOG)} WHERE {sql.IS_VALID})",
    f"flow = 'picking' DESC, flow = 'gate' DESC, {_TOKENS_FIRST}",
)


def inventory_full_update_report(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run a full update cycle and return the status and counts for each of its five steps."""
    reports = run_full_update(Store.fresh(spark, data_dir), now)
    return spark.createDataFrame(
        [
            (
                step_no,
                report.step,
                report.status,
                report.n_done,
                report.n_skipped,
                report.matched_items,
            )
            for step_no, report in enumerate(reports, 1)
        ],
        "step_no int, step string, status string, n_done bigint, n_skipped bigint, matched_items bigint",
    )


INVENTORY_FULL_UPDATE_REPORT_SQL = f"""
    WITH syncs(step_no, step, n_done, n_logged, n_waiting) AS (
        SELECT 1, 'handheld_sync', count(*), count(DISTINCT seq),
            (SELECT count(*) FROM handheld_staging WHERE NOT processed) FROM {sql.HANDHELD_TAG_ROWS}
        UNION ALL SELECT 4, 'picking_sync', count(*), count(DISTINCT seq),
            (SELECT count(*) FROM {sql.FINISHED_PICKS}) FROM {sql.PICK_TAG_ROWS}),
    updates AS (
        SELECT step_no, flow || '_update' AS step, count(*) FILTER ({sql.IS_VALID}) AS n_done,
            count(seq) FILTER (NOT {sql.IS_VALID}) AS n_skipped,
            count(DISTINCT item) FILTER ({sql.IS_VALID}) AS matched_items
        FROM (VALUES (2, 'handheld'), (3, 'gate'), (5, 'picking')) steps(step_no, flow)
        LEFT JOIN {sql.cycle_pending_rows_sql(sql.SYNCED_LOG)} USING (flow)
        LEFT JOIN (SELECT rfid_id AS item FROM tag_items) ON item = rfid_id GROUP BY ALL)
    SELECT step_no, step, if(n_waiting > 0, 'success', 'skipped') AS status, n_done,
        n_waiting - n_logged AS n_skipped, NULL::BIGINT AS matched_items FROM syncs
    UNION ALL SELECT step_no, step, if(n_done > 0, 'success', 'skipped'), n_done, n_skipped, matched_items
    FROM updates"""


def inventory_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the update for each flow and return its backlog and expected result."""
    pending = get_pending_logs(
        scan_table(spark, data_dir, TAG_LOG), scan_table(spark, data_dir, LEDGER), FLOWS
    )
    return summarize_update(pending, scan_table(spark, data_dir, TAG_ITEMS), FLOWS)


INVENTORY_UPDATE_SUMMARY_SQL = f"""
    SELECT flow, if(updated > 0, 'success', 'skipped') AS status,
        CASE WHEN updated + skipped = 0 THEN 'no unprocessed logs'
             WHEN updated = 0 THEN 'all invalid records' END AS reason,
        updated, skipped, matched_items, oldest_pending
    FROM (SELECT flow, count(*) FILTER ({sql.IS_VALID}) AS updated,
              count(seq) FILTER (NOT {sql.IS_VALID}) AS skipped,
              count(DISTINCT item) FILTER ({sql.IS_VALID}) AS matched_items, min(received_at) AS oldest_pending
          FROM (SELECT unnest({list(_ALL_FLOWS)}) AS flow) LEFT JOIN {sql.pending_rows_sql()} USING (flow)
          LEFT JOIN (SELECT rfid_id AS item FROM tag_items) ON item = rfid_id GROUP BY ALL)"""


def inventory_update_if_newer(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply all pending rows by event time, skipping items whose stored state is newer, and return the changes."""
    store = Store.fresh(spark, data_dir)
    update_if_newer(store, now)
    return store.read(ITEM_CHANGES)


INVENTORY_UPDATE_IF_NEWER_SQL = f"""
    WITH winners AS (
        FROM {sql.applied_rows_sql(*_ALL_FLOWS)} WHERE received_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1),
    items AS (
        SELECT *, CASE WHEN regexp_full_match(read_timestamp, '[0-9-]{{10}} [0-9:]{{8}}([.][0-9]{{1,6}})?')
            THEN try_strptime(read_timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS read_at
        FROM tag_items)
    SELECT rfid_id, seq, status AS old_status, {sql.STATUS} AS new_status, i.listing_id AS old_listing_id,
        w.listing_id AS new_listing_id, read_timestamp AS old_read_timestamp,
        {sql.format_timestamp("received_at")} AS new_read_timestamp
    FROM items i JOIN winners w USING (rfid_id) WHERE read_at IS NULL OR received_at > read_at"""


def inventory_cycle_backfill(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Backfill pending rows with one update cycle per day and return the daily metrics."""
    store = Store.fresh(spark, data_dir)
    backfill(store, now)
    return store.read(BACKFILL_DAYS)


INVENTORY_CYCLE_BACKFILL_SQL = f"""
    WITH days AS (
        SELECT DISTINCT received_at::DATE AS cycle_date FROM tag_log
        WHERE flow IN ('handheld', 'gate', 'picking') AND NOT processed AND received_at IS NOT NULL
            AND {sql.IS_VALID}),
    done AS (
        SELECT rfid_id, received_at::DATE AS day, {sql.STATUS} AS new_status,
            list_position(['handheld', 'gate', 'picking'], flow) AS turn
        FROM {sql.applied_rows_sql("handheld", "gate", "picking")} WHERE received_at IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY log_type, log_id ORDER BY day, turn) = 1),
    states AS (
        SELECT cycle_date, rfid_id, max(day) = cycle_date AS touched,
            first(new_status ORDER BY day DESC, turn DESC) AS status
        FROM days JOIN (FROM done SEMI JOIN tag_items USING (rfid_id)
                        UNION ALL SELECT rfid_id, '-infinity'::DATE, status, 0 FROM tag_items)
            ON day <= cycle_date
        GROUP BY cycle_date, rfid_id)
    SELECT cycle_date, (SELECT count(*) FROM done WHERE day = cycle_date) AS rows_applied,
        count(*) FILTER (touched) AS items_touched, count(*) FILTER (status = 'receiving') AS items_receiving,
        count(*) FILTER (status = 'Picking') AS items_picking
    FROM days LEFT JOIN states USING (cycle_date) GROUP BY cycle_date"""


def inventory_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return each registered item's location and status at ``as_of``, reconstructed from the tag log only."""
    return items_as_of(
        scan_table(spark, data_dir, TAG_ITEMS),
        scan_table(spark, data_dir, TAG_LOG),
        as_of,
    )


INVENTORY_AS_OF_SQL = f"""
    SELECT rfid_id, sku_id, seq, w.status, w.listing_id, warehouse_name AS wh_name, received_at AS seen_at
    FROM tag_items LEFT JOIN (
        SELECT *, {sql.STATUS} AS status FROM tag_log
        WHERE flow IN {_ALL_FLOWS} AND received_at <= TIMESTAMP '2025-06-01 00:00:00'
            AND rfid_id <> '' AND listing_id <> '' AND warehouse_name <> ''
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1) w USING (rfid_id)"""


def inventory_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose stored state differs from their latest applied log row."""
    items, log, ledger = (
        scan_table(spark, data_dir, table) for table in (TAG_ITEMS, TAG_LOG, LEDGER)
    )
    return find_drifted_items(items, log, ledger)


INVENTORY_DRIFT_AUDIT_SQL = f"""
    WITH winners AS (
        FROM {sql.LOG_WITH_TYPE} SEMI JOIN processed_ledger USING (log_id, rfid_id, log_type)
        WHERE flow IN {_ALL_FLOWS} AND {sql.IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1)
    SELECT rfid_id, status, {sql.STATUS} AS expected_status, i.listing_id,
        w.listing_id AS expected_listing_id, seq
    FROM tag_items i JOIN winners w USING (rfid_id)
    WHERE status IS DISTINCT FROM expected_status OR i.listing_id IS DISTINCT FROM w.listing_id"""


def inventory_sku_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by status for each location and SKU, with location subtotals and a grand total."""
    return sku_breakdown(scan_table(spark, data_dir, TAG_ITEMS))


INVENTORY_SKU_BREAKDOWN_SQL = """
    SELECT CASE grouping(place, sku) WHEN 0 THEN 'sku' WHEN 1 THEN 'listing' ELSE 'total' END AS grain,
        coalesce(place, '(all)') AS listing_id, coalesce(sku, '(all)') AS sku_id, count(*) AS n_items,
        count(*) FILTER (status = 'receiving') AS n_receiving,
        count(*) FILTER (status = 'Picking') AS n_picking, n_items - n_receiving - n_picking AS n_other
    FROM (SELECT coalesce(nullif(listing_id, ''), '(none)') AS place,
              coalesce(nullif(sku_id, ''), '(none)') AS sku, status FROM tag_items)
    GROUP BY ROLLUP (place, sku)"""


def overdue_linen(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return items picked more than two weeks ago and not received since, with their destination rooms."""
    return find_overdue_items(
        scan_table(spark, data_dir, TAG_ITEMS),
        scan_table(spark, data_dir, TAG_LOG),
        now,
    )


OVERDUE_LINEN_SQL = f"""
    SELECT rfid_id, sku_id, log_id, w.listing_id, warehouse_name AS room_name, received_at AS picked_at,
        ((epoch_us({sql.RUN_LOCAL_TIMESTAMP}) - epoch_us(received_at)) // 86400000000)::INTEGER AS days_out
    FROM tag_items JOIN (
        FROM tag_log WHERE flow IN ('picking', 'handheld', 'gate') AND received_at <= {sql.RUN_LOCAL_TIMESTAMP}
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1) w USING (rfid_id)
    WHERE flow = 'picking' AND received_at < TIMESTAMP '2025-06-17 00:00:00'"""


def tag_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register logged company-owned tags missing from the item table and return all items with an ``is_new`` flag."""
    store = Store.fresh(spark, data_dir)
    register_tags(store)
    existing, inserted = (
        read(TAG_ITEMS).select(TAG_ITEMS.columns)
        for read in (store.given, store.written)
    )
    return existing.withColumn("is_new", F.lit(False)).union(
        inserted.withColumn("is_new", F.lit(True))
    )


TAG_REGISTRATION_SQL = f"""
    WITH winners AS (
        FROM tag_log WHERE flow IN {list(_ALL_FLOWS)} AND listing_id <> '' AND warehouse_name <> ''
            AND regexp_full_match(rfid_id, '[0-9A-F]{{24}}') AND rfid_id NOT IN (SELECT rfid_id FROM tag_items)
            AND rfid_id[:8] IN (SELECT rfid_id[:8] FROM tag_items)
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY {sql.LATEST_FIRST}) = 1),
    listed AS (
        SELECT seq, selected_sku AS sku_id, unnest({sql.tokens("scanned_rfid_list_str")}) AS rfid_id
        FROM pick_staging WHERE regexp_full_match(selected_sku, '[0-9]{{6}}')),
    skus AS (
        SELECT rfid_id, sku_id FROM listed GROUP BY rfid_id, sku_id
        QUALIFY row_number() OVER (PARTITION BY rfid_id ORDER BY count(DISTINCT seq) DESC, sku_id) = 1)
    SELECT *, false AS is_new FROM tag_items UNION ALL
    SELECT rfid_id, {sql.STATUS}, rfid_id,
        CASE flow WHEN 'handheld' THEN 'AppSheet' WHEN 'gate' THEN hardware_key ELSE source END,
        {sql.format_timestamp("received_at")}, listing_id, warehouse_name, sku_id, true
    FROM winners LEFT JOIN skus USING (rfid_id)"""
