"""Queries on the ledger of applied log rows: anti-join variants, compaction and audits."""

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics.audits import find_ledger_mismatches, ledger_lag_percentiles
from linentrace.operators.ledger import (
    LEDGER_KEY,
    exclude_ledgered_null_aware,
    exclude_ledgered_tags,
    filter_unprocessed,
)
from linentrace.plans.upkeep import COMPACTED_LEDGER, compact_ledger
from linentrace.queries import sql
from linentrace.sources.store import Store
from linentrace.sources.tables import LEDGER, TAG_LOG, scan_table


def pending_logs_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending log rows, flagging whether each passes a null-aware ``NOT IN`` check against the ledger."""
    log = filter_unprocessed(scan_table(spark, data_dir, TAG_LOG))
    pending = exclude_ledgered_null_aware(log, scan_table(spark, data_dir, LEDGER))
    return pending.select("seq", "log_type", "log_id", "rfid_id", "passes_strict")


PENDING_LOGS_NULL_AWARE_SQL = f"""
    SELECT seq, log_type, log_id, rfid_id,
        n_rows IS NULL OR log_id IS NOT NULL AND n_ids = n_rows AS passes_strict
    FROM {sql.pending_rows_sql()} LEFT JOIN (
        SELECT log_type, count(*) AS n_rows, count(log_id) AS n_ids FROM processed_ledger GROUP BY ALL)
        USING (log_type)"""


def pending_logs_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that would be pending if the ledger anti-join were keyed by tag instead of submission."""
    log = filter_unprocessed(scan_table(spark, data_dir, TAG_LOG))
    pending = exclude_ledgered_tags(log, scan_table(spark, data_dir, LEDGER))
    return pending.select("seq", "log_type", "log_id", "rfid_id", "received_at")


PENDING_LOGS_BY_TAG_SQL = f"""
    SELECT seq, log_type, log_id, rfid_id, received_at
    FROM {sql.LOG_WITH_TYPE} ANTI JOIN processed_ledger USING (rfid_id, log_type) WHERE NOT processed"""


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger and return one row per stage, submission and tag."""
    store = Store.fresh(spark, data_dir)
    compact_ledger(store)
    compacted = store.read(COMPACTED_LEDGER).withColumnRenamed(
        "processed_at", "first_processed_at"
    )
    return compacted.select(
        *LEDGER_KEY, "n_rows", "first_processed_at", "last_processed_at"
    )


LEDGER_COMPACTION_SQL = """
    SELECT log_type, log_id, rfid_id, count(*) AS n_rows, min(processed_at) AS first_processed_at,
        max(processed_at) AS last_processed_at
    FROM processed_ledger GROUP BY ALL"""


def ledger_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions recorded as processed whose tags differ between the ledger and the tag log."""
    return find_ledger_mismatches(
        scan_table(spark, data_dir, TAG_LOG), scan_table(spark, data_dir, LEDGER)
    )


LEDGER_GAP_AUDIT_SQL = f"""
    WITH ledgered AS (
        SELECT log_type, log_id, coalesce(list(DISTINCT rfid_id) FILTER (rfid_id <> ''), []) AS in_ledger
        FROM processed_ledger WHERE log_id <> '' GROUP BY ALL),
    logged AS (
        SELECT log_type, log_id, list(DISTINCT rfid_id) AS in_log FROM {sql.LOG_WITH_TYPE}
        WHERE {sql.IS_VALID} GROUP BY ALL),
    sizes AS (
        SELECT log_type, log_id, len(coalesce(in_log, [])) AS logged_tags, len(in_ledger) AS ledgered_tags,
            len(list_intersect(coalesce(in_log, []), in_ledger)) AS shared
        FROM ledgered LEFT JOIN logged USING (log_type, log_id))
    SELECT * EXCLUDE (shared), logged_tags - shared AS lost_tags, ledgered_tags - shared AS orphan_tags
    FROM sizes WHERE logged_tags > shared OR ledgered_tags > shared"""


def ledger_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 processing lag of log rows for each flow."""
    return ledger_lag_percentiles(
        scan_table(spark, data_dir, TAG_LOG), scan_table(spark, data_dir, LEDGER)
    )
