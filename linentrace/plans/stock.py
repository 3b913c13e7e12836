"""Stockroom jobs that apply stock movements to balances and publish the entries in long format."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import functions as F

from linentrace.domain import SKU_IDS
from linentrace.functions.times import timestamp_lit, to_site_date
from linentrace.operators import stock
from linentrace.plans.steps import StepReport
from linentrace.sources.sheets import BALANCE_SHEET, STOCK_LONG_FORM
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    STOCK_BALANCES,
    STOCK_ENTRIES,
    STOCK_TABLE,
    ExtensibleTable,
    Table,
)

UNAPPLIED_DELTAS = Table(
    "unapplied_deltas",
    "run_at timestamp, balance_row_no bigint, warehouse_id string, sku_id string, quantity string, "
    "net_delta decimal(30,0), n_movements bigint",
    starts_empty=True,
)
STOCK_SYNC_TOTALS = Table(
    "stock_sync_totals",
    "run_at timestamp, applied_cells bigint, unreadable_balances bigint, long_form_rows bigint",
    starts_empty=True,
)
UNDATED_ENTRIES = ExtensibleTable("undated_entries", STOCK_ENTRIES.schema)


def sync_stockhouse(
    store: Store, now: datetime, sku_ids: Mapping[str, str] = SKU_IDS
) -> StepReport:
    """Apply open entries to the balance sheet and the typed table, and mark them done, in a single step.

    Republishes the balance worksheet, and refreshes the long-format sheet even if no entries are open. Deltas
    for unparseable balances are appended to ``UNAPPLIED_DELTAS`` and run metrics to ``STOCK_SYNC_TOTALS``.
    If the typed table does not exist, it is initialized from the sheet. The report counts entries.
    """
    with store.step("stockhouse_sync") as step:
        entries = step.read(STOCK_ENTRIES)
        sheet = step.read(STOCK_BALANCES)
        table_exists = step.holds(STOCK_TABLE)
        stock_table = (
            step.read(STOCK_TABLE) if table_exists else stock.to_stock_table(sheet)
        )
        net_deltas = stock.compute_net_stock_deltas(
            stock.get_open_movements(entries, sku_ids)
        )
        report = StepReport.of(step.name, stock.filter_open_entries(entries).count())
        long_form = stock.unpivot_stock_entries(entries)
        step.replace(STOCK_LONG_FORM, long_form)
        if report.n_done or not table_exists:
            matched = step.cache(stock.join_stock_balances(net_deltas, sheet))
            balances = step.cache(
                stock.apply_sheet_deltas(sheet, matched, to_site_date(now))
            )
            unapplied = matched.filter(stock.movement_outcome() == "bad_balance")
            totals = stock.summarize_stock_sync(matched, long_form)
            step.replace(STOCK_BALANCES, balances)
            step.replace(BALANCE_SHEET, balances)
            step.replace(
                STOCK_TABLE,
                stock.apply_table_deltas(stock_table, matched, to_site_date(now)),
            )
            step.replace(STOCK_ENTRIES, stock.mark_entries_done(entries))
            step.append(
                UNAPPLIED_DELTAS, unapplied.withColumn("run_at", timestamp_lit(now))
            )
            step.append(
                STOCK_SYNC_TOTALS, totals.withColumn("run_at", timestamp_lit(now))
            )
    return report


def publish_long_form(store: Store) -> None:
    """Overwrite the long-format sheet with all entries, open or done, unpivoted to one row per entry and SKU."""
    with store.step("stock_long_form") as step:
        step.replace(
            STOCK_LONG_FORM, stock.unpivot_stock_entries(step.read(STOCK_ENTRIES))
        )


def quarantine_undated_entries(store: Store) -> None:
    """Write entries whose date matches no supported format to ``UNDATED_ENTRIES`` for correction."""
    with store.step("stock_entry_dates") as step:
        entries = step.read(STOCK_ENTRIES)
        undated = stock.normalize_entry_dates(entries).filter(
            F.col("entry_at").isNull()
        )
        step.replace(UNDATED_ENTRIES, undated.drop("entry_at", "date_form"))
