"""Deduplicate raw gate reads: a reader reports the same tag many times while the tag is in range.

Most operators here work on spans: rows that summarize ``n_reads`` reads from ``first_seen`` to
``last_seen``. Reads are pre-aggregated into spans before any shuffle, which avoids skew from hot tags.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linentrace.functions.text import all_non_empty
from linentrace.functions.times import time_bucket

RESEND_TTL = timedelta(minutes=10)
READER_TAG_KEY = ("hardware_key", "epc")


def filter_valid_reads(staging: DataFrame) -> DataFrame:
    """Return the staged reads that have a timestamp, a reader and a tag, regardless of their flags."""
    return staging.filter(
        F.col("read_timestamp").isNotNull() & all_non_empty(*READER_TAG_KEY)
    )


def read_span_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize reads as a span."""
    return [
        F.min("read_timestamp").alias("first_seen"),
        F.max("read_timestamp").alias("last_seen"),
        F.count("*").alias("n_reads"),
    ]


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_reads").alias("n_reads"),
    ]


def aggregate_reads_to_spans(reads: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate reads into one span per reader, tag and any extra ``group_cols``, such as a time window."""
    return reads.groupBy(*READER_TAG_KEY, *group_cols).agg(*read_span_aggregates())


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize spans by key, adding ``session_start``. A session ends after more than ``gap`` of inactivity.

    Pass spans grouped by ``time_bucket(..., gap)``: a session break cannot fall within one bucket, and each
    window partition then has at most one row per bucket, however many reads the key has.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_seen")
    prev_last_seen = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("first_seen") > prev_last_seen + F.lit(gap), F.lit(True)
    )
    marked_spans = spans.withColumn(
        "session_start", F.when(is_new_session, F.col("first_seen"))
    )
    return marked_spans.withColumn(
        "session_start", F.max("session_start").over(window_spec)
    )


def merge_visits(
    spans: DataFrame, ttl: timedelta, *extra_aggregates: Column
) -> DataFrame:
    """Merge spans into one per visit (a session of a tag at a reader). Inputs may overlap or already be visits."""
    sessions = with_session_start(spans, READER_TAG_KEY, ttl).groupBy(
        *READER_TAG_KEY, "session_start"
    )
    return sessions.agg(*span_merge_aggregates(), *extra_aggregates).drop(
        "session_start"
    )


def get_latest_visits(visit_versions: DataFrame) -> DataFrame:
    """Return the latest version of each visit. Visits only extend or merge, so it covers all earlier versions."""
    sessions = with_session_start(visit_versions, READER_TAG_KEY, timedelta(0)).groupBy(
        *READER_TAG_KEY, "session_start"
    )
    latest = sessions.agg(
        F.max("last_seen").alias("last_seen"), F.max("n_reads").alias("n_reads")
    )
    return latest.withColumnRenamed("session_start", "first_seen")


def suppress_resends(reads: DataFrame, ttl: timedelta = RESEND_TTL) -> DataFrame:
    """Return the reads to forward, each with the number of duplicates suppressed after it.

    A read is forwarded if its reader has not seen the tag for more than ``ttl``.
    """
    first_read = F.min(F.struct("read_timestamp", "row_no", "read_id")).alias("first")
    spans = reads.groupBy(*READER_TAG_KEY, time_bucket("read_timestamp", ttl)).agg(
        *read_span_aggregates(), first_read
    )
    return merge_visits(spans, ttl, F.min("first").alias("first")).select(
        "first.row_no",
        "first.read_id",
        *READER_TAG_KEY,
        "first.read_timestamp",
        (F.col("n_reads") - 1).alias("n_suppressed"),
    )


def flush_buffer(reads: DataFrame, confirmed_at: Column) -> DataFrame:
    """Aggregate buffered reads into one span per reader, tag and time of the confirmation that flushes them.

    ``state`` is ``sent`` for confirmed spans and ``kept`` for those still buffered.
    """
    spans = aggregate_reads_to_spans(reads, confirmed_at.alias("confirmed_at"))
    return spans.withColumn(
        "state", F.when(F.col("confirmed_at").isNull(), "kept").otherwise("sent")
    )
