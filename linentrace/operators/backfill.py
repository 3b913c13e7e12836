"""Backfill a backlog as one cycle per day, computing all days at once.

Running the cycles sequentially would rewrite the item table for every day and flow. The result can be computed
directly instead: a submission is applied by the first update that includes it and is in the ledger from then on,
and an item's end-of-day state comes from its last applied row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.domain import CYCLE_FLOWS, HANDHELD, ITEM_STATUS, PICKING
from linentrace.functions.flows import flow_update_order, is_receiving
from linentrace.operators.keyed import aggregate_by_key
from linentrace.operators.ledger import filter_unprocessed, is_valid, with_log_type


def get_dated_backlog(log_df: DataFrame) -> DataFrame:
    """Return the valid, unprocessed rows of the cycle's flows with a non-null timestamp, adding ``cycle_date``."""
    is_eligible = (
        F.col("flow").isin(*CYCLE_FLOWS) & F.col("received_at").isNotNull() & is_valid()
    )
    return (
        filter_unprocessed(log_df)
        .filter(is_eligible)
        .withColumn("cycle_date", F.col("received_at").cast("date"))
    )


def filter_applied_by_daily_cycles(
    backlog_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return the rows daily cycles would apply: the first day and flow of each submission not yet in the ledger."""
    submission_key = ["log_type", "log_id"]
    sequenced_df = with_log_type(backlog_df).withColumn(
        "update_no", F.unix_date("cycle_date") * len(CYCLE_FLOWS) + flow_update_order()
    )
    submissions_df = sequenced_df.select(*submission_key, "update_no").unionByName(
        ledger_df.select(submission_key), allowMissingColumns=True
    )
    is_in_ledger = F.bool_or(F.col("update_no").isNull())
    first_update_df = aggregate_by_key(
        submissions_df,
        submission_key,
        F.when(~is_in_ledger, F.min("update_no")).alias("first_update"),
    )
    return (
        sequenced_df.join(first_update_df, submission_key)
        .filter("update_no <= first_update")
        .drop("update_no", "first_update")
    )


def compute_daily_cycle_totals(
    backlog_df: DataFrame, applied_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return the rows applied, items touched and end-of-day item counts by status for each day of the backlog."""
    receiving = F.lit(ITEM_STATUS[HANDHELD])
    picking = F.lit(ITEM_STATUS[PICKING])
    initial_status_df = items_df.select("rfid_id", F.struct("status").alias("item"))
    # Picking runs last, so it determines a tag's end-of-day status. From here on there is at most one row per tag and day.
    daily_status_df = applied_df.groupBy("rfid_id", "cycle_date").agg(
        F.count("*").alias("rows_applied"),
        F.when(F.bool_and(is_receiving()), receiving)
        .otherwise(picking)
        .alias("status"),
    )
    prev_status = F.coalesce(
        F.lag("status").over(Window.partitionBy("rfid_id").orderBy("cycle_date")),
        "item.status",
    )
    item_exists = F.col("item").isNotNull().cast("bigint")

    def compute_status_delta(status: Column) -> Column:
        return item_exists * (
            (F.col("status") == status).cast("int")
            - prev_status.eqNullSafe(status).cast("int")
        )

    deltas_df = daily_status_df.join(initial_status_df, "rfid_id", "left").select(
        "cycle_date",
        "rows_applied",
        item_exists.alias("items_touched"),
        compute_status_delta(receiving).alias("items_receiving"),
        compute_status_delta(picking).alias("items_picking"),
    )
    # The initial counts have a null date, so they sort before the first day.
    initial_counts_df = items_df.agg(
        F.count_if(F.col("status") == receiving).alias("items_receiving"),
        F.count_if(F.col("status") == picking).alias("items_picking"),
    )
    daily_totals_df = (
        deltas_df.unionByName(initial_counts_df, allowMissingColumns=True)
        .unionByName(backlog_df.select("cycle_date"), allowMissingColumns=True)
        .groupBy("cycle_date")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in deltas_df.columns[1:]
            ]
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("cycle_date")
    running_totals = {
        name: F.sum(name).over(cumulative_window)
        for name in ("items_receiving", "items_picking")
    }
    return daily_totals_df.withColumns(running_totals).filter(
        F.col("cycle_date").isNotNull()
    )
