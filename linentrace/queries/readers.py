"""Queries on raw gate reads: relay-style deduplication and reader monitoring."""

from pyspark.sql import DataFrame, SparkSession

from linentrace.analytics.readers import (
    sessionize_cart_passes,
    count_cross_reads,
    estimate_distinct_tags,
    find_heavy_hitter_tags,
    sync_status,
)
from linentrace.operators.relay import (
    aggregate_reads_to_spans,
    suppress_resends,
    filter_valid_reads,
)
from linentrace.plans.gate import flush_relay, relay_entries
from linentrace.plans.reports import TAG_SKETCHES, refresh_tag_sketches
from linentrace.queries import sql
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    GATE_READERS,
    GATE_STAGING,
    TAG_ITEMS,
    TAG_LOG,
    scan_table,
)


def _load_valid_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_reads(scan_table(spark, data_dir, GATE_STAGING))


def relay_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one buffer entry per reader and tag, with its first and last timestamps and read count."""
    return aggregate_reads_to_spans(_load_valid_reads(spark, data_dir))


RELAY_BUFFER_SQL = f"""
    SELECT hardware_key, epc, min(read_timestamp) AS first_seen, max(read_timestamp) AS last_seen,
        count(*) AS n_reads
    FROM {sql.VALID_READS} GROUP BY ALL"""


def relay_resend_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads to forward, dropping any within ten minutes of the same reader's previous read of the tag."""
    return suppress_resends(_load_valid_reads(spark, data_dir))


RELAY_RESEND_SUPPRESSION_SQL = f"""
    SELECT row_no, read_id, hardware_key, epc, read_timestamp,
        count(*) OVER (PARTITION BY hardware_key, epc, session) - 1 AS n_suppressed
    FROM {sql.sessionized_reads_sql("hardware_key, epc", "10 MINUTE")} QUALIFY opens"""


def relay_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush each reader's buffer at every confirmation and return both sent and still-buffered entries."""
    store = Store.fresh(spark, data_dir)
    flush_relay(store)
    return relay_entries(store)


RELAY_FLUSH_SQL = f"""
    SELECT hardware_key, epc, min(read_timestamp) AS first_seen, max(read_timestamp) AS last_seen,
        count(*) AS n_reads, confirmed_at, if(confirmed_at IS NULL, 'kept', 'sent') AS state
    FROM {sql.VALID_READS} ASOF LEFT JOIN (
        SELECT hardwareKey, {sql.REQUEST_LOCAL_TIMESTAMP} AS confirmed_at
        FROM {sql.parsed_requests_sql("relay_confirm", "hardwareKey")})
        ON hardware_key = hardwareKey AND read_timestamp <= confirmed_at
    GROUP BY ALL"""


def reader_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged reads per reader, and how many unprocessed reads are new, already logged or missing an ID."""
    tables = (GATE_STAGING, TAG_LOG, GATE_READERS)
    staging, log, readers = (scan_table(spark, data_dir, table) for table in tables)
    return sync_status(staging, log, readers)


READER_SYNC_STATUS_SQL = f"""
    SELECT hardware_key, hardware_key IN (SELECT hardware_key FROM gate_readers) AS listed,
        count(row_no) AS n_reads, count(*) FILTER (waits) AS n_pending,
        count(*) FILTER (waits AND coalesce(read_id, '') = '') AS n_without_id,
        count(DISTINCT read_id) FILTER (waits AND read_id <> '' AND logged) AS ids_logged,
        count(DISTINCT read_id) FILTER (waits AND read_id <> '' AND NOT logged) AS ids_new,
        max(read_timestamp) AS last_read
    FROM (SELECT *, {sql.UNPROCESSED_READ} AS waits, read_id IN {sql.GATE_LOG_IDS} AS logged
          FROM gate_staging FULL JOIN gate_readers USING (hardware_key))
    WHERE hardware_key <> '' GROUP BY hardware_key"""


def gate_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reader's reads into cart passes, with tag and registered item counts per pass."""
    return sessionize_cart_passes(
        _load_valid_reads(spark, data_dir), scan_table(spark, data_dir, TAG_ITEMS)
    )


GATE_PASSES_SQL = f"""
    SELECT r.hardware_key, min(r.read_timestamp) AS pass_start, max(r.read_timestamp) AS pass_end,
        count(*) AS n_reads, count(DISTINCT r.epc) AS n_tags, count(DISTINCT rfid_id) AS n_registered
    FROM {sql.sessionized_reads_sql("hardware_key", "60 SECOND")} r LEFT JOIN tag_items ON rfid_id = r.epc
    GROUP BY r.hardware_key, session"""


def gate_cross_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-reads per reader pair. Tags detected by both readers are logged twice."""
    return count_cross_reads(_load_valid_reads(spark, data_dir))


GATE_CROSS_READS_SQL = f"""
    WITH minutes AS (
        SELECT *, unnest([date_trunc('minute', read_timestamp - INTERVAL 5 SECOND),
            date_trunc('minute', read_timestamp + INTERVAL 5 SECOND)]) AS near_minute
        FROM {sql.VALID_READS})
    SELECT a.hardware_key, b.hardware_key AS other_key, count(DISTINCT a.row_no) AS n_reads,
        count(DISTINCT a.epc) AS n_tags
    FROM {sql.VALID_READS} a JOIN minutes b ON a.epc = b.epc AND date_trunc('minute', a.read_timestamp) = near_minute
    WHERE a.hardware_key <> b.hardware_key
        AND abs(epoch_us(a.read_timestamp) - epoch_us(b.read_timestamp)) <= 5000000
    GROUP BY ALL"""


def distinct_tags_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate each reader's daily, monthly and total distinct tag counts."""
    store = Store.fresh(spark, data_dir)
    refresh_tag_sketches(store)
    return estimate_distinct_tags(store.read(TAG_SKETCHES))


def parked_tags_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter tags that each account for at least 0.5% of all gate reads."""
    return find_heavy_hitter_tags(scan_table(spark, data_dir, GATE_STAGING))


PARKED_TAGS_ESTIMATE_SQL = """
    SELECT epc, count(*) AS reads_estimate, (sum(count(*)) OVER ())::BIGINT AS total_reads
    FROM gate_staging WHERE epc <> '' GROUP BY epc QUALIFY reads_estimate * 200 >= total_reads"""
