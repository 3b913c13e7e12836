"""Jobs that import and export worksheets, and export and archive the tag log.

Spark does not preserve row order, so each row of an exported worksheet must begin with its ``row_no``. Imports
are idempotent: importing the same worksheet again changes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.domain import SKU_IDS
from linentrace.functions.text import ascii_upper
from linentrace.operators.stock import (
    classify_balance_edits,
    merge_form,
    to_stock_table,
)
from linentrace.plans.steps import StepReport
from linentrace.sources.archive import append_log
from linentrace.sources.json_lines import export_json
from linentrace.sources.sheets import BALANCE_SHEET, read_gate_export, read_stock_form
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import (
    GATE_STAGING,
    STOCK_BALANCES,
    STOCK_ENTRIES,
    STOCK_TABLE,
    TAG_LOG,
)

# The balances plus each row's change type from an import, which is retained until the next sync.
EDITED_BALANCES = STOCK_BALANCES.plus("change string")


def import_stock_form(store: Store, path: str) -> StepReport:
    """Import new and corrected rows from the stock form's CSV export, including any new SKU columns."""
    with store.step("stock_form_import") as step:
        return merge_stock_lines(
            step,
            _assign_line_numbers(
                step, read_stock_form(store.spark, path, list(SKU_IDS))
            ),
        )


def merge_stock_lines(step: Step, form: DataFrame) -> StepReport:
    """Upsert the rows of ``form`` into the stock entries. Entries marked done are never updated."""
    merged = step.cache(
        merge_form(
            step.read(STOCK_ENTRIES) if step.holds(STOCK_ENTRIES) else form.limit(0),
            form,
        )
    )
    report = StepReport.of(step.name, merged.filter("is_changed").count())
    if report.n_done:
        step.replace(STOCK_ENTRIES, merged.drop("is_changed"))
    return report


def export_balances(store: Store, path: str) -> None:
    """Write the balances as a worksheet to the new directory ``path``, for staff to edit."""
    BALANCE_SHEET.write(store.read(STOCK_BALANCES), path)


def import_balances(store: Store, path: str) -> StepReport:
    """Overwrite the balances with an edited worksheet, read as strings by column position, and count changed rows.

    Use this to add warehouses and repair unparseable balances. Changed rows are propagated to the typed table.
    Any sync that ran between export and import is overwritten, because the worksheet has the older quantities.
    """
    with store.step("balance_import") as step:
        incoming = _assign_line_numbers(step, BALANCE_SHEET.read(store.spark, path))
        stored = (
            step.read(STOCK_BALANCES)
            if step.holds(STOCK_BALANCES)
            else incoming.limit(0)
        )
        edits = step.cache(classify_balance_edits(stored, incoming))
        changed = edits.filter("change <> 'kept'")
        balances = edits.filter("change <> 'removed'")
        report = StepReport.of(step.name, changed.count())
        if report.n_done:
            step.replace(EDITED_BALANCES, balances)
            step.replace(BALANCE_SHEET, balances)
        if report.n_done and step.holds(STOCK_TABLE):
            unchanged = step.read(STOCK_TABLE).join(changed, "row_no", "left_anti")
            step.replace(
                STOCK_TABLE,
                unchanged.unionByName(
                    to_stock_table(balances.filter("change <> 'kept'"))
                ),
            )
    return report


def import_gate_sheet(store: Store, path: str) -> StepReport:
    """Append new rows from the gate worksheet's CSV export to the gate staging table.

    Intended for sites whose reads all arrive by worksheet, since the rows keep their original ``row_no``.
    """
    with store.step("gate_sheet_import") as step:
        sheet = _assign_line_numbers(step, read_gate_export(store.spark, path))
        new_rows = step.cache(
            sheet.join(step.read(GATE_STAGING), "row_no", "left_anti")
        )
        report = StepReport.of(step.name, new_rows.count())
        if report.n_done:
            casts = {
                flag: ascii_upper(F.col(flag).cast("string"))
                for flag in ("is_sync", "processed")
            }
            casts["read_timestamp"] = F.col("read_timestamp").try_cast("timestamp_ntz")
            step.append(GATE_STAGING, new_rows.withColumns(casts))
    return report


def export_tag_log(store: Store, path: str) -> None:
    """Write the full tag log as JSON Lines to the new directory ``path``."""
    export_json(store.read(TAG_LOG), path)


def archive_tag_log(store: Store, path: str) -> None:
    """Append the log rows added since the previous run to the archive at ``path``."""
    with store.step("tag_log_archive") as step:
        append_log(step.take_new(TAG_LOG, f"archived to {path}"), path)


def _assign_line_numbers(step: Step, sheet: DataFrame) -> DataFrame:
    cached = step.cache(sheet)
    n_rows, n_distinct_row_nos = cached.agg(
        F.count("*"), F.count_distinct("row_no")
    ).first()
    if n_distinct_row_nos < n_rows:
        raise ValueError("every line of the worksheet needs a row_no of its own")
    return cached
