"""Reports on the stockrooms' movement forms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.domain import DEFECTIVE, INBOUND, REGULAR_ISSUE, SKU_IDS, TRANSFER_OUT
from linentrace.functions.evaluation import optimizer_barrier
from linentrace.functions.text import (
    PLAIN_INTEGER_PATTERN,
    fill_default,
    all_non_empty,
    parse_integer,
)
from linentrace.operators.keyed import get_first_per_key
from linentrace.operators.stock import (
    STOCK_KEY,
    join_stock_balances,
    movement_outcome,
    compute_net_stock_deltas,
    normalize_entry_dates,
    get_open_movements,
    unpivot_skus,
    unpivot_stock_entries,
)

_STOCK_CARD_COLUMNS = {
    "received": INBOUND,
    "issued": (REGULAR_ISSUE,),
    "transferred": (TRANSFER_OUT,),
    "defective": (DEFECTIVE,),
}


def audit_quantities(entries: DataFrame) -> DataFrame:
    """Return the non-empty quantity cells that are not plain integers, marked as normalized or zeroed."""
    cell, qty = F.col("cell"), F.col("qty")
    verdict = F.when(qty.isNull(), "zeroed").otherwise("normalized")
    return (
        unpivot_skus(entries, "cell")
        .filter(all_non_empty(cell) & ~cell.rlike(PLAIN_INTEGER_PATTERN))
        .withColumn("qty", optimizer_barrier(parse_integer(cell)))
        .filter(~cell.eqNullSafe(qty.cast("string")))
        .select(
            "row_no",
            "sku_name",
            "cell",
            F.coalesce(qty, F.lit(0)).alias("qty"),
            verdict.alias("verdict"),
        )
    )


def resolve_movement_outcomes(entries: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each open movement with the balance row it would update, or the reason it cannot be applied."""
    return join_stock_balances(get_open_movements(entries), balances).select(
        "row_no",
        "sku_name",
        "warehouse_id",
        "sku_id",
        F.col("delta").try_cast("bigint").alias("delta"),
        "balance_row_no",
        movement_outcome().alias("outcome"),
    )


def _unpivot_dated_entries(entries: DataFrame) -> DataFrame:
    """Unpivot the entries that have a stockroom and add ``entry_day``, which is null for unparseable dates."""
    dated_entries = normalize_entry_dates(entries.filter(all_non_empty("warehouse_id")))
    return unpivot_stock_entries(
        dated_entries.withColumn("entry_day", F.col("entry_at").cast("date"))
    )


def total_qty(condition: Column) -> Column:
    """Sum ``qty`` as a decimal over the rows that match ``condition``; 0 if none match."""
    return F.sum(F.when(condition, F.col("qty")).otherwise(0).cast("decimal(20, 0)"))


def build_stock_card(entries: DataFrame) -> DataFrame:
    """Aggregate inbound and outbound quantities, net change and its running total per stockroom, SKU and day."""
    group_keys = ["warehouse_id", "sku_name", "entry_day"]
    daily_totals = (
        _unpivot_dated_entries(entries)
        .filter(F.col("entry_day").isNotNull())
        .groupBy(*group_keys)
        .agg(
            *[
                total_qty(F.col("category").isin(*categories)).alias(name)
                for name, categories in _STOCK_CARD_COLUMNS.items()
            ]
        )
        .withColumn(
            "net",
            F.col("received")
            - F.col("issued")
            - F.col("transferred")
            - F.col("defective"),
        )
        .withColumn(
            "running_net",
            F.sum("net").over(Window.partitionBy(*group_keys[:2]).orderBy("entry_day")),
        )
    )
    return daily_totals.select(
        *group_keys,
        *[
            F.col(name).try_cast("bigint").alias(name)
            for name in daily_totals.columns[3:]
        ]
    )


def extract_regular_issues(entries: DataFrame) -> DataFrame:
    """Return linen demand: regular issues with a positive quantity, for SKUs that have an id."""
    unpivoted = _unpivot_dated_entries(
        entries.filter(F.col("category") == REGULAR_ISSUE)
    )
    issues = unpivoted.filter((F.col("qty") > 0) & F.col("sku_name").isin(*SKU_IDS))
    return issues.select("warehouse_id", "sku_name", "entry_day", "qty")


def compute_correction_effects(
    balances_before: DataFrame, corrected_entries: DataFrame, balances_after: DataFrame
) -> DataFrame:
    """Compare stock balances before and after ``corrected_entries`` were synced.

    Movements apply only to the first balance row per stock key, so only that row is reported, provided its
    quantity parses. ``corrected_cells`` counts the movements that the corrected entries contributed to it.
    """
    quantity = parse_integer(fill_default("quantity", "0"))
    first_balances = get_first_per_key(
        balances_before.dropna(subset=STOCK_KEY), STOCK_KEY, ["row_no"]
    )
    return (
        first_balances.select("row_no", *STOCK_KEY, quantity.alias("first_quantity"))
        .filter(F.col("first_quantity").isNotNull())
        .join(
            compute_net_stock_deltas(get_open_movements(corrected_entries)),
            list(STOCK_KEY),
            "left",
        )
        .join(
            balances_after.select("row_no", quantity.alias("final_quantity")), "row_no"
        )
        .withColumn("corrected_cells", F.coalesce("n_movements", F.lit(0)))
        .select(
            "row_no", *STOCK_KEY, "first_quantity", "final_quantity", "corrected_cells"
        )
    )
