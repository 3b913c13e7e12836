"""Streaming ingestion of new files into a store. The stream's checkpoint tracks which files were processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linentrace.operators.keyed import upsert
from linentrace.plans.exchange import merge_stock_lines
from linentrace.plans.steps import append_in_order
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import (
    GATE_READERS,
    GATE_STAGING,
    STOCK_ENTRIES,
    TAG_ITEMS,
    TAG_LOG,
    Table,
)
from linentrace.streaming.runner import Schedule, follow, start_stream


def stream_arrivals(store: Store, table: Table, schedule: Schedule) -> StreamingQuery:
    """Ingest each new inbox file into ``table`` exactly once, for use by the batch jobs.

    For tables that jobs also append to, incoming rows get new sequence numbers to avoid collisions. Readers
    and items are upserted by key, and a stock entry updates the stored entry unless that one is marked done.
    These upserts are deduplicated by key, keeping the last row of the newest file.
    """
    if schedule.inbox in (None, store.data_dir):
        raise ValueError("the inbox must be a folder apart from the opening tables")
    key_column = table.columns[0]

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        records_df = batch_df.select("row.*")
        latest_df = (
            batch_df.groupBy(f"row.{key_column}")
            .agg(F.max_by("row", "origin").alias("row"))
            .select("row.*")
        )
        if table in (TAG_LOG, GATE_STAGING):
            append_in_order(
                step, table, batch_df.select("row.*", "origin"), [key_column, "origin"]
            )
        elif table in (GATE_READERS, TAG_ITEMS):
            step.replace(
                table,
                (
                    upsert(step.read(table), latest_df, [key_column])
                    if step.holds(table)
                    else latest_df
                ),
            )
        elif table == STOCK_ENTRIES:
            merge_stock_lines(step, latest_df)
        else:
            step.append(table, records_df)

    file_metadata = F.struct(
        *[
            f"_metadata.{name}"
            for name in ("file_modification_time", "file_path", "row_index")
        ]
    )
    incoming_df = follow(store, table, schedule).select(
        F.struct("*").alias("row"), file_metadata.alias("origin")
    )
    return start_stream(
        store, f"{table.name}_arrivals", incoming_df, apply_batch, schedule
    )
