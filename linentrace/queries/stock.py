"""Stockroom queries: balance updates from stock entries, data quality checks and demand models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics.stockrooms import (
    audit_quantities,
    resolve_movement_outcomes,
    build_stock_card,
)
from linentrace.operators.stock import normalize_entry_dates, unpivot_stock_entries
from linentrace.plans.reports import (
    DEMAND_FORECAST,
    STOCKROOM_SEGMENTS,
    refresh_demand_forecast,
    refresh_segments,
)
from linentrace.plans.stock import (
    STOCK_SYNC_TOTALS,
    UNAPPLIED_DELTAS,
    publish_long_form,
    quarantine_undated_entries,
    sync_stockhouse,
)
from linentrace.queries import RUN_TIME, sql
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    STOCK_BALANCES,
    STOCK_ENTRIES,
    STOCK_TABLE,
    scan_table,
)


def _run_stock_sync(spark: SparkSession, data_dir: str, now: datetime) -> Store:
    store = Store.fresh(spark, data_dir)
    sync_stockhouse(store, now)
    return store


def stockhouse_sync(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending stock entries and return the stock balance worksheet."""
    return _run_stock_sync(spark, data_dir, now).read(STOCK_BALANCES)


STOCKHOUSE_SYNC_SQL = f"""
    WITH changed AS (
        SELECT row_no, balance + net_delta AS total
        FROM {sql.FIRST_BALANCES} JOIN {sql.STOCK_NETS} USING (warehouse_id, sku_id))
    SELECT row_no, warehouse_id, warehouse_name, sku_id, sku_name,
        coalesce(total::VARCHAR, quantity) AS quantity,
        if(total IS NULL, updated_on, '2025-07-01') AS updated_on
    FROM stock_balances LEFT JOIN changed USING (row_no)"""


def stock_table_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending stock entries and return the typed balance table."""
    return _run_stock_sync(spark, data_dir, now).read(STOCK_TABLE)


STOCK_TABLE_UPDATE_SQL = f"""
    SELECT row_no, warehouse_id AS listing_id, sku_id,
        try_cast(coalesce(coalesce(held, 0) + net_delta, held) AS BIGINT) AS current_quantity,
        CASE WHEN net_delta IS NOT NULL THEN DATE '2025-07-01'
             WHEN regexp_full_match(updated_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(updated_on AS DATE) END AS recorded_at
    FROM (SELECT *, {sql.parse_integer("quantity")} AS held FROM stock_balances)
    LEFT JOIN {sql.STOCK_NETS} USING (warehouse_id, sku_id)"""


def stock_entries_ack(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending stock entries and return all entries, with the applied ones marked done."""
    return _run_stock_sync(spark, data_dir, now).read(STOCK_ENTRIES)


STOCK_ENTRIES_ACK_SQL = f"""
    SELECT * REPLACE (
        if({sql.SIGN} IS NOT NULL AND {sql.NOT_DONE}, {sql.DONE_MARK}, done) AS done) FROM stock_entries"""


def stock_unapplied_deltas(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending stock entries and return the unparseable balances with their unapplied net deltas."""
    unapplied = (
        _run_stock_sync(spark, data_dir, now).read(UNAPPLIED_DELTAS).drop("run_at")
    )
    return unapplied.withColumn("net_delta", unapplied.net_delta.try_cast("bigint"))


STOCK_UNAPPLIED_DELTAS_SQL = f"""
    SELECT row_no AS balance_row_no, warehouse_id, sku_id, quantity,
        try_cast(net_delta AS BIGINT) AS net_delta, n_movements
    FROM {sql.FIRST_BALANCES} JOIN {sql.STOCK_NETS} USING (warehouse_id, sku_id) WHERE balance IS NULL"""


def stockhouse_sync_summary(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending stock entries and return counts of applied cells, unparseable balances and long-form rows."""
    return _run_stock_sync(spark, data_dir, now).read(STOCK_SYNC_TOTALS).drop("run_at")


STOCKHOUSE_SYNC_SUMMARY_SQL = f"""
    SELECT count(balance) AS applied_cells,
        count(DISTINCT b.row_no) FILTER (balance IS NULL) AS unreadable_balances,
        (SELECT count(*) FROM {sql.STOCK_CELLS} WHERE qty <> 0 AND sign IS NOT NULL) AS long_form_rows
    FROM {sql.OPEN_MOVEMENTS} JOIN {sql.FIRST_BALANCES} b USING (warehouse_id, sku_id)"""


def stock_entries_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the long-form worksheet and return one row per entry and SKU, including the source ``row_no``."""
    store = Store.fresh(spark, data_dir)
    publish_long_form(store)
    return unpivot_stock_entries(store.read(STOCK_ENTRIES))


STOCK_ENTRIES_LONG_SQL = f"""
    SELECT row_no, transaction_id, entry_date, user_name, warehouse_id, warehouse_name, category, sku_name,
        qty
    FROM {sql.STOCK_CELLS} WHERE qty <> 0 AND sign IS NOT NULL"""


def stock_movement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending movement would be applied or dropped, so errors can be fixed before the sync."""
    entries = scan_table(spark, data_dir, STOCK_ENTRIES)
    return resolve_movement_outcomes(
        entries, scan_table(spark, data_dir, STOCK_BALANCES)
    )


STOCK_MOVEMENT_OUTCOMES_SQL = f"""
    SELECT m.row_no, m.sku_name, warehouse_id, sku_id, try_cast(delta AS BIGINT) AS delta,
        b.row_no AS balance_row_no,
        CASE WHEN sku_id IS NULL THEN 'unmapped_sku' WHEN b.row_no IS NULL THEN 'no_balance_row'
             WHEN balance IS NULL THEN 'bad_balance' ELSE 'applied' END AS outcome
    FROM {sql.OPEN_MOVEMENTS} m LEFT JOIN {sql.FIRST_BALANCES} b USING (warehouse_id, sku_id)"""


def stock_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine entries with an unparseable date and return the raw and parsed date of every entry."""
    store = Store.fresh(spark, data_dir)
    quarantine_undated_entries(store)
    normalized_entries = normalize_entry_dates(store.read(STOCK_ENTRIES))
    return normalized_entries.select("row_no", "entry_date", "entry_at", "date_form")


STOCK_ENTRY_DATES_SQL = f"""
    SELECT row_no, entry_date, entry_at,
        CASE WHEN entry_at IS NULL THEN 'invalid' WHEN entry_date LIKE '%:%' THEN 'datetime'
             ELSE 'date' END AS date_form
    FROM {sql.DATED_ENTRIES}"""


def stock_quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually entered quantities that the stock sync normalizes or silently coerces to zero."""
    return audit_quantities(scan_table(spark, data_dir, STOCK_ENTRIES))


STOCK_QUANTITY_AUDIT_SQL = f"""
    SELECT row_no, sku_name, cell, coalesce(c.qty, 0) AS qty,
        if(c.qty IS NULL, 'zeroed', 'normalized') AS verdict
    FROM {sql.STOCK_CELLS} c WHERE cell <> '' AND cell IS DISTINCT FROM c.qty::VARCHAR"""


def stock_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock card: daily receipts, issues and the running net change per stockroom and SKU."""
    return build_stock_card(scan_table(spark, data_dir, STOCK_ENTRIES))


STOCK_DAILY_MOVEMENTS_SQL = f"""
    SELECT *, (sum(net) OVER (PARTITION BY warehouse_id, sku_name ORDER BY entry_day))::BIGINT AS running_net
    FROM (SELECT warehouse_id, sku_name, entry_at::DATE AS entry_day,
              sum(if(sign = 1, qty, 0))::BIGINT AS received,
              sum(if(category = '3_通常出庫', qty, 0))::BIGINT AS issued,
              sum(if(category = '4_横持ち出庫', qty, 0))::BIGINT AS transferred,
              sum(if(category = '5_不具合品', qty, 0))::BIGINT AS defective, sum(sign * qty)::BIGINT AS net
          FROM {sql.STOCK_CELLS}
          WHERE qty <> 0 AND sign IS NOT NULL AND warehouse_id <> '' AND entry_at IS NOT NULL GROUP BY ALL)"""


def stock_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 17)
) -> DataFrame:
    """Return forecast and actual issued quantities per stockroom and SKU for the two weeks from ``start``."""
    store = Store.fresh(spark, data_dir)
    refresh_demand_forecast(store, start)
    return store.read(DEMAND_FORECAST)


def warehouse_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stockrooms into four segments by their mix of issued linen, with one replenishment kit per segment."""
    store = Store.fresh(spark, data_dir)
    refresh_segments(store)
    return store.read(STOCKROOM_SEGMENTS)
