"""Transformations that turn the wide-format stock movement form into warehouse balances.

Deltas are summed as decimals so that one extreme, manually entered quantity cannot overflow and fail the job.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.domain import DONE_MARK, INBOUND, OUTBOUND, SKU_IDS
from linentrace.functions.flows import map_lookup
from linentrace.functions.text import quoted_col, fill_default, parse_integer, strip
from linentrace.functions.times import parse_entry_date, parse_iso_date
from linentrace.operators.keyed import (
    get_first_per_key,
    aggregate_by_key,
    update_matched,
)
from linentrace.operators.skips import first_failure_reason

STOCK_KEY = ("warehouse_id", "sku_id")


def get_quantity_columns(
    entries: DataFrame, required_skus: Sequence[str] = ()
) -> list[str]:
    """Return the form's SKU columns, i.e. all columns between ``category`` and ``done``.

    Raises ``ValueError`` if either of those columns, or any of ``required_skus``, is missing.
    """
    columns = entries.columns
    missing = [
        name for name in ("category", *required_skus, "done") if name not in columns
    ]
    if missing:
        raise ValueError(f"the stock form lacks the column(s) {', '.join(missing)}")
    return columns[columns.index("category") + 1 : columns.index("done")]


def unpivot_skus(entries: DataFrame, value_name: str) -> DataFrame:
    """Unpivot to one row per entry and SKU column, with the column name in ``sku_name``."""
    sku_cols = get_quantity_columns(entries)
    id_cols = [quoted_col(name) for name in entries.columns if name not in sku_cols]
    return entries.unpivot(
        id_cols, [quoted_col(sku) for sku in sku_cols], "sku_name", value_name
    )


def has_known_category() -> Column:
    """Return whether an entry has a known inbound or outbound category."""
    return F.col("category").isin(*INBOUND, *OUTBOUND)


def unpivot_stock_entries(entries: DataFrame) -> DataFrame:
    """Unpivot entries with a known category to one row per non-zero integer cell. No sign is applied yet."""
    parsed_quantities = {
        sku: parse_integer(quoted_col(sku)) for sku in get_quantity_columns(entries)
    }
    known_entries = entries.filter(has_known_category()).withColumns(parsed_quantities)
    return unpivot_skus(known_entries, "qty").filter(F.col("qty") != 0).drop("done")


def is_done() -> Column:
    """Return whether an entry is marked as applied. Never null."""
    return strip("done").eqNullSafe(DONE_MARK)


def is_open() -> Column:
    """Return whether an entry is ready to be applied. One with an unknown category is excluded until corrected."""
    return has_known_category() & ~is_done()


def filter_open_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that are ready to be applied."""
    return entries.filter(is_open())


def mark_entries_done(entries: DataFrame) -> DataFrame:
    """Return all entries with the open ones marked done, whether or not their movements matched a balance."""
    return entries.withColumn(
        "done", F.when(is_open(), DONE_MARK).otherwise(F.col("done"))
    )


def merge_form(entries: DataFrame, form: DataFrame) -> DataFrame:
    """Upsert ``form`` into the stored ``entries`` on ``row_no``, flagging new and updated rows as ``is_changed``.

    Entries marked done are never updated. Null and the empty string compare as equal because a worksheet
    cannot distinguish them. Either side may have SKU columns that the other lacks.
    """
    stored = entries.unionByName(form.limit(0), allowMissingColumns=True)
    incoming = form.select("row_no", F.struct("*").alias("line"))
    joined = stored.withColumn("is_stored", F.lit(True)).join(
        incoming, "row_no", "full"
    )
    is_new = F.col("is_stored").isNull()
    can_update = F.col("line").isNotNull() & ~is_done()
    changed = {
        name: is_new
        | can_update
        & (fill_default(F.col("line")[name], "") != fill_default(quoted_col(name), ""))
        for name in form.drop("row_no").columns
    }
    updates = {
        name: F.when(cond, F.col("line")[name]).otherwise(quoted_col(name))
        for name, cond in changed.items()
    }
    return joined.withColumns(
        updates | {"is_changed": reduce(or_, changed.values())}
    ).drop("is_stored", "line")


def with_signed_delta(long_df: DataFrame) -> DataFrame:
    """Add ``delta``: the quantity for inbound movements and its negation for outbound ones."""
    qty = F.col("qty").cast("decimal(20, 0)")
    return long_df.withColumn(
        "delta", F.when(F.col("category").isin(*INBOUND), qty).otherwise(-qty)
    )


def with_sku_id(long_df: DataFrame, sku_ids: Mapping[str, str] = SKU_IDS) -> DataFrame:
    """Add ``sku_id``, which is null if ``sku_name`` has no mapping."""
    return long_df.withColumn("sku_id", map_lookup(sku_ids, F.col("sku_name")))


def get_open_movements(
    entries: DataFrame, sku_ids: Mapping[str, str] = SKU_IDS
) -> DataFrame:
    """Return one signed movement per non-zero cell of the open entries. Every SKU in ``sku_ids`` needs a column."""
    get_quantity_columns(entries, list(sku_ids))
    return with_sku_id(
        with_signed_delta(unpivot_stock_entries(filter_open_entries(entries))), sku_ids
    )


def compute_net_stock_deltas(movements: DataFrame) -> DataFrame:
    """Compute ``net_delta`` per warehouse and SKU. Zero totals are kept, as they still update the balance date."""
    with_keys = movements.filter(
        F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull()
    )
    return aggregate_by_key(
        with_keys,
        STOCK_KEY,
        F.sum("delta").alias("net_delta"),
        F.count("*").alias("n_movements"),
    )


def join_stock_balances(movements: DataFrame, sheet: DataFrame) -> DataFrame:
    """Left-join movements, or their net deltas, to the first balance row for their warehouse and SKU.

    Adds ``balance_row_no``, the raw ``quantity`` and the parsed ``balance``, which is 0 for a blank quantity
    and null for an unparseable one.
    """
    deduplicated = get_first_per_key(
        sheet.select(*STOCK_KEY, "row_no", "quantity"), STOCK_KEY, ["row_no"]
    )
    balances = deduplicated.withColumn(
        "balance", parse_integer(fill_default("quantity", "0"))
    )
    return movements.join(
        balances.withColumnRenamed("row_no", "balance_row_no"), list(STOCK_KEY), "left"
    )


def movement_outcome() -> Column:
    """Classify a row from ``join_stock_balances`` as ``applied`` or with the reason it cannot be applied."""
    return first_failure_reason(
        {
            "unmapped_sku": F.col("sku_id").isNull(),
            "no_balance_row": F.col("balance_row_no").isNull(),
            "bad_balance": F.col("balance").isNull(),
            "applied": F.lit(True),
        }
    )


def apply_sheet_deltas(
    sheet: DataFrame, matched_deltas: DataFrame, today: date
) -> DataFrame:
    """Return the full balance sheet with ``matched_deltas`` added. Unparseable balances are left unchanged."""
    updates = matched_deltas.filter(F.col("balance").isNotNull()).select(
        F.col("balance_row_no").alias("row_no"),
        (F.col("balance") + F.col("net_delta")).alias("quantity"),
    )
    assignments = {
        "quantity": F.col("new.quantity").cast("string"),
        "updated_on": F.lit(today.isoformat()),
    }
    return update_matched(sheet, updates, ["row_no"], assignments)


def is_invalid_balance(quantity: Column | str) -> Column:
    """Return whether a balance is neither blank nor an integer, in which case no movement can be applied to it."""
    return parse_integer(fill_default(quantity, "0")).isNull()


def classify_balance_edits(sheet: DataFrame, edited_sheet: DataFrame) -> DataFrame:
    """Diff ``edited_sheet`` against ``sheet`` on ``row_no`` and return the edited rows with their ``change`` type.

    A row is ``removed`` (only its ``row_no`` is retained), ``added``, ``kept`` if it is unchanged when null
    and the empty string are treated as equal, ``repaired`` if its quantity became parseable, or else ``edited``.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.fillna("").select(
            "row_no", F.struct(*sheet.drop("row_no").columns).alias(name)
        )

    old, new = F.col("old"), F.col("new")
    change_type = first_failure_reason(
        {
            "removed": new.isNull(),
            "added": old.isNull(),
            "kept": old == new,
            "repaired": is_invalid_balance(old["quantity"])
            & ~is_invalid_balance(new["quantity"]),
            "edited": F.lit(True),
        }
    )
    joined = pack_as_struct(sheet, "old").join(
        pack_as_struct(edited_sheet, "new"), "row_no", "full"
    )
    return joined.select("row_no", "new.*", change_type.alias("change"))


def to_stock_table(sheet: DataFrame) -> DataFrame:
    """Convert ``sheet`` to the typed balance table. Unparseable values become null."""
    return sheet.select(
        "row_no",
        F.col("warehouse_id").alias("listing_id"),
        "sku_id",
        parse_integer(F.col("quantity")).alias("current_quantity"),
        parse_iso_date(F.col("updated_on")).alias("recorded_at"),
    )


def apply_table_deltas(
    table: DataFrame, net_deltas: DataFrame, today: date
) -> DataFrame:
    """Return the full typed table with ``net_deltas`` added to every matching row, treating a null quantity as 0.

    A sum that overflows 64 bits becomes null, consistent with ``to_stock_table``.
    """
    total = F.coalesce("current_quantity", F.lit(0)) + F.col("new.net_delta")
    assignments = {
        "current_quantity": total.try_cast("bigint"),
        "recorded_at": F.lit(today),
    }
    updates = net_deltas.withColumnRenamed("warehouse_id", "listing_id")
    return update_matched(table, updates, ["listing_id", "sku_id"], assignments)


def summarize_stock_sync(matched_deltas: DataFrame, long_df: DataFrame) -> DataFrame:
    """Return one row with the counts of cells applied to the sheet, unparseable balances and long-format rows."""
    applied_count = F.when(
        movement_outcome() == "applied", F.col("n_movements")
    ).otherwise(0)
    totals = matched_deltas.agg(
        F.coalesce(F.sum(applied_count), F.lit(0)).alias("applied_cells"),
        F.count_if(movement_outcome() == "bad_balance").alias("unreadable_balances"),
    )
    return totals.withColumn("long_form_rows", long_df.agg(F.count("*")).scalar())


def normalize_entry_dates(entries: DataFrame) -> DataFrame:
    """Add the parsed ``entry_at`` and its input format, ``date_form``: ``datetime``, ``date`` or ``invalid``."""
    input_format = (
        F.when(F.col("entry_at").isNull(), "invalid")
        .when(F.col("entry_date").contains(" "), "datetime")
        .otherwise("date")
    )
    return entries.withColumn(
        "entry_at", parse_entry_date(F.col("entry_date"))
    ).withColumn("date_form", input_format)
