"""Transformations that move gate reads from staging to the gate log, and from there to the tag log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.domain import GATE
from linentrace.functions.text import empty_to_null, flag_equals, all_non_empty
from linentrace.functions.times import to_site_timestamp_ntz
from linentrace.operators.keyed import (
    get_first_per_key,
    flag_matched,
    get_last_per_key,
    update_matched,
)
from linentrace.operators.timeline import as_of_join

SYNC_DELAY = timedelta(minutes=15)


def with_sheet_flags(reads: DataFrame) -> DataFrame:
    """Initialize the two string flags that the staging table and the gate worksheet store for new reads."""
    return reads.withColumns({"is_sync": F.lit("FALSE"), "processed": F.lit("FALSE")})


def unprocessed_reads(staging: DataFrame) -> DataFrame:
    """Return staged reads whose ``processed`` flag parses as false. Blank and other values are excluded."""
    return staging.filter(flag_equals("processed", False))


def filter_pending_by_reader(staging: DataFrame, readers: DataFrame) -> DataFrame:
    """Return the unprocessed reads for ``readers``, a table of distinct ``hardware_key`` values."""
    return unprocessed_reads(staging).join(readers, "hardware_key", "left_semi")


def ack_reads(staging: DataFrame, readers: DataFrame) -> DataFrame:
    """Return all staged reads, marking those selected by ``filter_pending_by_reader`` as processed.

    Reads superseded by a later read are marked too; otherwise the next run would select them as the latest.
    """
    return update_matched(
        staging,
        readers,
        ["hardware_key"],
        {"processed": F.lit("TRUE")},
        flag_equals("processed", False),
    )


def get_logged_read_ids(tag_log: DataFrame) -> DataFrame:
    """Return the ``read_id`` of every gate row in the tag log."""
    return tag_log.filter(F.col("flow") == GATE).select(
        F.col("log_id").alias("read_id")
    )


def flag_known_ids(reads: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add a ``logged`` flag indicating whether each read's ``read_id`` is in ``known_ids``."""
    return flag_matched(reads, known_ids, ["read_id"], "logged")


def drop_known_ids(reads: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the first staged row for each non-empty ``read_id`` that is not in ``known_ids``."""
    deduplicated = get_first_per_key(
        reads.filter(all_non_empty("read_id")), ["read_id"], ["row_no"]
    )
    return deduplicated.join(
        known_ids.select("read_id").distinct(), "read_id", "left_anti"
    ).select(reads.columns)


def get_latest_read_per_epc(reads: DataFrame) -> DataFrame:
    """Return the latest staged read per reader and tag. Reads without an EPC are treated as a single tag."""
    return get_last_per_key(
        reads, ["hardware_key", "epc"], ["read_timestamp", "read_id", -F.col("row_no")]
    )


def to_gate_log(reads: DataFrame) -> DataFrame:
    """Convert staged reads to unprocessed gate log rows. ``due_at`` is set only for delayed syncs."""
    due_at = (
        F.col("due_at")
        if "due_at" in reads.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return reads.drop("is_sync").withColumns(
        {"processed": F.lit(False), "due_at": due_at}
    )


def enrich_reads_with_location(reads: DataFrame, readers: DataFrame) -> DataFrame:
    """Add the reader's location and the tag log columns to each read. ``reader_known`` flags matched readers."""
    enriched = reads.join(
        readers.withColumn("reader_known", F.lit(True)), "hardware_key", "left"
    )
    renamed = enriched.withColumnsRenamed(
        {"read_id": "log_id", "epc": "rfid_id", "read_timestamp": "received_at"}
    )
    return renamed.withColumns(
        {
            "flow": F.lit(GATE),
            "source": F.lit(None).cast("string"),
            "processed": F.lit(False),
            "reader_known": F.col("reader_known").isNotNull(),
        }
    )


def schedule_syncs(requests: DataFrame, delay: timedelta = SYNC_DELAY) -> DataFrame:
    """Return one sync per accepted reader request, with ``request_id``, ``hardware_key`` and ``due_at``."""
    due_at = to_site_timestamp_ntz("requested_at") + F.lit(delay)
    return requests.select("request_id", "hardware_key", due_at.alias("due_at"))


def filter_syncable_reads(reads: DataFrame) -> DataFrame:
    """Return reads that have a reader and a timestamp, both of which are required to match a sync."""
    return reads.filter(
        F.col("hardware_key").isNotNull() & F.col("read_timestamp").isNotNull()
    )


def assign_delayed_sync(reads: DataFrame, syncs: DataFrame) -> DataFrame:
    """Add the ``request_id`` and ``due_at`` of each read's earliest matching sync, dropping unmatched reads.

    A sync covers its reader's reads up to its due time; a later request never postpones it.
    """
    matched = as_of_join(
        filter_syncable_reads(reads),
        syncs,
        ["hardware_key"],
        ("read_timestamp", "row_no"),
        ("due_at", "request_id"),
        ahead=True,
    )
    return matched.filter(F.col("mark").isNotNull()).select(
        *reads.columns, "mark.request_id", "mark.due_at"
    )


def count_reads_per_sync(reads: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return every sync with the number of reads and distinct tags assigned to it."""
    counts = (
        assign_delayed_sync(
            reads.select("row_no", "hardware_key", "read_timestamp", "epc"), syncs
        )
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_reads"),
            F.count_distinct(empty_to_null("epc")).alias("n_tags"),
        )
    )
    return syncs.join(counts, "request_id", "left").fillna(0, ["n_reads", "n_tags"])


def summarize_reads_by_reader(reads: DataFrame) -> DataFrame:
    """Return each reader's time range and its counts of reads, reads without an EPC and distinct EPCs."""
    read_at = F.col("read_timestamp").cast("timestamp_ntz")
    return reads.groupBy("hardware_key").agg(
        F.count("*").alias("inserted"),
        F.count_if(~all_non_empty("epc")).alias("without_epc"),
        F.count_distinct(empty_to_null("epc")).alias("distinct_epcs"),
        F.min(read_at).alias("first_read"),
        F.max(read_at).alias("last_read"),
    )
