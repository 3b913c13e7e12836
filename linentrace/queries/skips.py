"""Queries on rejected rows: skip logging, rejection reasons, alerting and replay."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics.audits import explain_rejections
from linentrace.operators import skips
from linentrace.plans.inventory import REPLAYED_ROWS, replay_corrected
from linentrace.plans.upkeep import SKIP_LOG_WITH_SEQ, expire_skip_log, log_invalid_rows
from linentrace.queries import RUN_TIME, sql
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    CLEANING_TOURS,
    HANDHELD_STAGING,
    PICK_STAGING,
    SKIP_LOG,
    TAG_LOG,
    scan_table,
)


def skip_log_append(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Append invalid pending rows from all flows to the skip log and return the appended rows."""
    store = Store.fresh(spark, data_dir)
    log_invalid_rows(store, now)
    return store.written(SKIP_LOG_WITH_SEQ).select("seq", *SKIP_LOG.columns)


SKIP_LOG_APPEND_SQL = f"""
    SELECT seq, log_id, rfid_id, log_type, 'missing field(s)' AS reason, received_at,
        {sql.RUN_TIMESTAMPTZ} AS logged_at
    FROM {sql.pending_rows_sql()} p
    WHERE NOT {sql.IS_VALID} AND NOT EXISTS (
        FROM skip_log s WHERE s.log_type = p.log_type AND s.log_id IS NOT DISTINCT FROM p.log_id
            AND s.rfid_id IS NOT DISTINCT FROM p.rfid_id)
    QUALIFY row_number() OVER (PARTITION BY log_id, rfid_id, log_type ORDER BY seq) = 1"""


def skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected submission and log row with its rejection reasons and the step that rejects it."""
    tables = (HANDHELD_STAGING, PICK_STAGING, CLEANING_TOURS, TAG_LOG)
    handheld, picks, tours, log = (
        scan_table(spark, data_dir, table) for table in tables
    )
    return explain_rejections(handheld, picks, tours, log)


SKIP_REASONS_SQL = f"""
    SELECT * FROM (
        SELECT 'handheld_sync' AS skipped_by, seq, log_id, 'empty tag list' AS reason
        FROM handheld_staging WHERE NOT processed AND len({sql.tokens("rfid_list")}) = 0
        UNION ALL SELECT 'picking_sync', p.seq, log_id, concat_ws('; ',
            CASE WHEN len({sql.tokens("scanned_rfid_list_str")}) = 0 THEN 'empty tag list' END,
            CASE WHEN t.seq IS NULL THEN 'unknown cleaning_id' END)
        FROM {sql.FINISHED_PICKS} p LEFT JOIN {sql.FIRST_TOURS} t USING (cleaning_id)
        UNION ALL SELECT 'picking_sync', seq, log_id, 'invalid sku' FROM pick_staging
        WHERE NOT is_formatted AND NOT is_processing AND coalesce(selected_sku, '') NOT IN (
            'END', '537545', '847415', '486613', '747762', '358431', '276665', '170662', '738653')
        UNION ALL SELECT 'inventory_update', seq, log_id, concat_ws('; ',
            if(log_id <> '', NULL, 'missing log_id'), if(rfid_id <> '', NULL, 'missing rfid_id'),
            if(listing_id <> '', NULL, 'missing listing_id'),
            if(warehouse_name <> '', NULL, 'missing warehouse_name'))
        FROM tag_log WHERE NOT processed)
    WHERE reason <> ''"""


def skip_log_retention(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply the 30-day retention period to the skip log and return the retained rows."""
    store = Store.fresh(spark, data_dir)
    expire_skip_log(store, now)
    return store.read(SKIP_LOG)


SKIP_LOG_RETENTION_SQL = (
    "SELECT * FROM skip_log WHERE logged_at >= TIMESTAMPTZ '2025-05-31 15:00:00+00'"
)


def skip_alerts(
    spark: SparkSession, data_dir: str, threshold: int = skips.ALERT_THRESHOLD
) -> DataFrame:
    """Return the one-hour tumbling windows in which a stage skipped more than ``threshold`` rows."""
    return skips.skip_alerts(scan_table(spark, data_dir, SKIP_LOG), threshold)


SKIP_ALERTS_SQL = """
    WITH skips AS (
        SELECT log_type, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS window_start, log_id,
            coalesce(reason, 'unspecified') AS cause FROM skip_log)
    SELECT log_type, window_start, count(*) AS n_skips, count(DISTINCT log_id) AS n_submissions,
        first(cause ORDER BY n DESC, cause) AS top_reason
    FROM (SELECT *, count(*) OVER (PARTITION BY log_type, window_start, cause) AS n FROM skips)
    GROUP BY ALL HAVING count(*) > 10"""


def skip_replay(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Replay previously skipped log rows that have since been corrected, and return them."""
    store = Store.fresh(spark, data_dir)
    replay_corrected(store, now)
    return store.read(REPLAYED_ROWS)


SKIP_REPLAY_SQL = f"""
    SELECT seq, log_type, log_id, rfid_id, listing_id, warehouse_name, received_at,
        rfid_id IN (SELECT rfid_id FROM tag_items) AS registered
    FROM {sql.LOG_WITH_TYPE} SEMI JOIN skip_log USING (log_id, log_type)
    ANTI JOIN processed_ledger USING (log_id, rfid_id, log_type) WHERE {sql.IS_VALID}"""
