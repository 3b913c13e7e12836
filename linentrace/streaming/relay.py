"""Streaming deduplication and sessionization of gate reads.

The key space (reader, tag and time) is unbounded, so these streams keep their state in tables
instead of Spark's state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linentrace.functions.times import time_bucket, timestamp_ntz_lit
from linentrace.operators.keyed import aggregate_by_key
from linentrace.operators.relay import (
    READER_TAG_KEY,
    RESEND_TTL,
    aggregate_reads_to_spans,
    get_latest_visits,
    merge_visits,
    span_merge_aggregates,
    filter_valid_reads,
)
from linentrace.plans.steps import prefilter_history
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import GATE_STAGING, Table
from linentrace.streaming.runner import Schedule, follow, start_stream

BUFFER_SPANS = Table(
    "buffer_spans",
    "hardware_key string, epc string, window_start timestamp_ntz, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, n_reads bigint",
    starts_empty=True,
)
VISITS = Table(
    "visits",
    "hardware_key string, epc string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_reads bigint",
    starts_empty=True,
)


def stream_buffer(
    store: Store, schedule: Schedule, cycle: str = "5 minutes"
) -> StreamingQuery:
    """Append each batch's spans per reader, tag and ``cycle`` window; ``read_current_buffer`` merges late spans."""

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        windowed_df = batch_df.withColumn(
            "window_start", F.window("read_timestamp", cycle).start
        )
        step.append(
            BUFFER_SPANS, aggregate_reads_to_spans(windowed_df, F.col("window_start"))
        )

    reads_df = filter_valid_reads(follow(store, GATE_STAGING, schedule)).select(
        *READER_TAG_KEY, "read_timestamp"
    )
    return start_stream(store, "buffer_stream", reads_df, apply_batch, schedule)


def read_current_buffer(store: Store) -> DataFrame:
    """Merge the stored spans into one buffer entry per reader, tag and window."""
    return (
        store.read(BUFFER_SPANS)
        .groupBy(*READER_TAG_KEY, "window_start")
        .agg(*span_merge_aggregates())
    )


def stream_visits(
    store: Store, schedule: Schedule, ttl: timedelta = RESEND_TTL
) -> StreamingQuery:
    """Sessionize reads so a tag is forwarded once per visit to a reader; see ``read_current_visits`` for the result.

    A late read can extend a visit or merge two, so each batch appends a new version of every affected visit.
    """

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        new_spans_df = step.cache(
            aggregate_reads_to_spans(
                batch_df, time_bucket("read_timestamp", ttl).alias("cell")
            ).drop("cell")
        )
        spans_df = _find_nearby_visits(step, new_spans_df, ttl).unionByName(
            new_spans_df.withColumn("touched", F.lit(True)), True
        )
        step.append(
            VISITS,
            merge_visits(spans_df, ttl, F.bool_or("touched").alias("touched")).filter(
                "touched"
            ),
        )

    reads_df = filter_valid_reads(follow(store, GATE_STAGING, schedule)).select(
        *READER_TAG_KEY, "read_timestamp"
    )
    return start_stream(store, "visit_stream", reads_df, apply_batch, schedule)


def read_current_visits(store: Store) -> DataFrame:
    """Return one forwarded entry per visit, with its count of suppressed duplicate reads."""
    return get_latest_visits(store.read(VISITS)).select(
        *READER_TAG_KEY,
        F.col("first_seen").alias("forwarded_at"),
        "last_seen",
        (F.col("n_reads") - 1).alias("n_suppressed"),
    )


def _find_nearby_visits(step: Step, cells: DataFrame, ttl: timedelta) -> DataFrame:
    """Return stored visits within ``ttl`` of the time range that the spans in ``cells`` cover per reader and tag."""
    if not step.holds(VISITS):
        return step.read(VISITS)
    since = (F.min("first_seen") - F.lit(ttl)).alias("since")
    until = (F.max("last_seen") + F.lit(ttl)).alias("until")
    (lower_bound,) = cells.agg(since).first()
    # The global lower bound is pushed down to the Parquet scan, which then skips old files.
    recent_df = step.read(VISITS).filter(
        F.col("last_seen") >= timestamp_ntz_lit(lower_bound)
        if lower_bound
        else F.lit(False)
    )
    time_ranges_df = aggregate_by_key(cells, READER_TAG_KEY, since, until)
    visits_df = prefilter_history(step, recent_df, cells, READER_TAG_KEY).join(
        time_ranges_df, list(READER_TAG_KEY)
    )
    return get_latest_visits(
        visits_df.filter("last_seen >= since AND first_seen <= until")
    )
