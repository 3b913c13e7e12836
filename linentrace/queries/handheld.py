"""Handheld receiving queries: syncing submitted tag lists to the tag log, and related data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.analytics.audits import find_duplicate_submissions, reconcile_staging
from linentrace.analytics.holdings import get_largest_scans, reconcile_stocktakes
from linentrace.domain import HANDHELD, PICKING
from linentrace.operators.ledger import filter_unprocessed
from linentrace.operators.submissions import filter_finished_picks, plan_batches
from linentrace.plans.forms import (
    SYNCED_TAGS,
    read_all_handheld,
    sync_handheld,
    sync_picking,
    sync_selected_submissions,
)
from linentrace.queries import RUN_TIME, sql
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    HANDHELD_STAGING,
    PICK_STAGING,
    SUBMISSION_OUTCOMES,
    SYNC_ANSWERS,
    TAG_LOG,
    scan_table,
)

# Output columns shared by the handheld and picking sync queries, selected after the lineage columns.
SYNCED_TAG = (
    "log_id",
    "id_generated",
    "rfid_id",
    "warehouse_name",
    "listing_id",
    "source",
    "received_at",
    "processed",
)


def handheld_sync(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync pending handheld submissions and return the new log rows, one per scanned tag."""
    store = Store.fresh(spark, data_dir)
    sync_handheld(store, now)
    return store.written(SYNCED_TAGS).select(
        F.col("submission_seq").alias("seq"), "tag_pos", *SYNCED_TAG
    )


HANDHELD_SYNC_SQL = f"""
    SELECT seq, tag_pos, log_id, id_generated, rfid_id, warehouse_name, listing_id, source, received_at,
        processed
    FROM {sql.HANDHELD_TAG_ROWS}"""


def handheld_staging_ack(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync pending handheld submissions and return the staging table with acknowledgements applied."""
    store = Store.fresh(spark, data_dir)
    sync_handheld(store, now)
    staging = read_all_handheld(store)
    return staging.select(
        "seq",
        "log_id",
        "id_generated",
        "rfid_list",
        "warehouse_name",
        "listing_id",
        "processed",
    )


HANDHELD_STAGING_ACK_SQL = f"""
    WITH finished AS (SELECT DISTINCT seq, log_id, id_generated FROM {sql.HANDHELD_TAG_ROWS})
    SELECT seq, coalesce(f.log_id, s.log_id) AS log_id, coalesce(id_generated, false) AS id_generated,
        rfid_list, warehouse_name, listing_id,
        CASE WHEN f.seq IS NOT NULL OR s.log_id IN (SELECT log_id FROM finished) THEN true ELSE processed END
            AS processed
    FROM handheld_staging s LEFT JOIN finished f USING (seq)"""


def handheld_sync_on_request(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync individually requested submissions and return the response to each request."""
    store = Store.fresh(spark, data_dir)
    sync_selected_submissions(store, now)
    return store.read(SYNC_ANSWERS)


HANDHELD_SYNC_ON_REQUEST_SQL = f"""
    WITH waiting AS (
        SELECT *, len({sql.tokens("rfid_list")}) AS n_tags FROM handheld_staging WHERE NOT processed
        QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY seq) = 1),
    answers AS (
        SELECT request_id, log_id, n_tags, CASE
            WHEN log_id IS NULL THEN 'Missing log_id'
            WHEN seq IS NULL OR n_tags > 0 AND row_number() OVER (PARTITION BY log_id ORDER BY request_id) > 1
                THEN 'Already processed or not found'
            WHEN coalesce(rfid_list, '') = '' THEN 'No rfid_list in temp record'
            WHEN n_tags = 0 THEN 'Empty rfid list after split' END AS reason
        FROM {sql.parsed_requests_sql("handheld_sync", "log_id")} LEFT JOIN waiting USING (log_id))
    SELECT request_id, log_id,
        CASE WHEN log_id IS NULL THEN 'error' WHEN reason IS NULL THEN 'success' ELSE 'skipped' END AS status,
        reason, if(reason IS NULL, n_tags, 0) AS inserted
    FROM answers"""


def submission_tag_counts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Sync both staging tables and return the number of tags logged per synced submission."""
    store = Store.fresh(spark, data_dir)
    sync_handheld(store, now)
    sync_picking(store, now)
    return store.read(SUBMISSION_OUTCOMES).select(
        "flow", "seq", "log_id", "cleaning_id", "inserted"
    )


SUBMISSION_TAG_COUNTS_SQL = f"""
    SELECT flow, seq, log_id, cleaning_id, count(*) AS inserted
    FROM (FROM {sql.HANDHELD_TAG_ROWS} UNION ALL BY NAME FROM {sql.PICK_TAG_ROWS}) GROUP BY ALL"""


def submission_batches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Split the handheld and picking backlogs into batches of up to ``size`` whole submissions, oldest first."""
    handheld = filter_unprocessed(scan_table(spark, data_dir, HANDHELD_STAGING))
    picks = filter_finished_picks(scan_table(spark, data_dir, PICK_STAGING))
    queued = handheld.select(F.lit(HANDHELD), "seq", "rfid_list").union(
        picks.select(F.lit(PICKING), "seq", "scanned_rfid_list_str")
    )
    return plan_batches(queued.toDF("queue_name", "seq", "tag_list"), size)


SUBMISSION_BATCHES_SQL = f"""
    WITH queued AS (
        SELECT 'handheld' AS queue_name, seq, rfid_list FROM handheld_staging WHERE NOT processed
        UNION ALL SELECT 'picking', seq, scanned_rfid_list_str FROM {sql.FINISHED_PICKS})
    SELECT queue_name, run_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS submissions,
        sum(len({sql.tokens("rfid_list")}))::BIGINT AS tags
    FROM (SELECT *, (row_number() OVER (PARTITION BY queue_name ORDER BY seq) + 9) // 10 AS run_no
          FROM queued)
    GROUP BY ALL"""


def staging_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each acknowledged submission was written to the tag log in full and exactly once."""
    return reconcile_staging(
        scan_table(spark, data_dir, HANDHELD_STAGING),
        scan_table(spark, data_dir, TAG_LOG),
    )


STAGING_LOG_RECONCILIATION_SQL = f"""
    WITH lists AS (
        SELECT log_id, {sql.tokens("rfid_list")} AS tags FROM handheld_staging
        WHERE processed AND log_id <> '' QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY seq) = 1),
    logged AS (SELECT log_id, rfid_id FROM tag_log WHERE flow = 'handheld'),
    matched AS (SELECT log_id, unnest(tags) FROM lists INTERSECT ALL FROM logged),
    counts AS (
        SELECT log_id, len(tags) AS staged_tags,
            (SELECT count(*) FROM logged WHERE logged.log_id = lists.log_id) AS logged_rows,
            (SELECT count(*) FROM matched WHERE matched.log_id = lists.log_id) AS n_matched
        FROM lists)
    SELECT log_id, staged_tags, logged_rows, staged_tags - n_matched AS missing_rows,
        logged_rows - n_matched AS extra_rows,
        CASE WHEN missing_rows + extra_rows = 0 THEN 'ok' WHEN extra_rows = 0 THEN 'missing'
             WHEN missing_rows = 0 THEN 'extra' ELSE 'both' END AS verdict
    FROM counts"""


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resubmissions of the same tag set within minutes. The ledger cannot detect those with a new ``log_id``."""
    return find_duplicate_submissions(scan_table(spark, data_dir, HANDHELD_STAGING))


DOUBLE_SUBMISSIONS_SQL = f"""
    SELECT seq, lag(seq) OVER same_tags AS previous_seq, len(tags) AS n_tags,
        coalesce(log_id <> '' AND log_id = lag(log_id) OVER same_tags, false) AS same_log_id,
        listing_id IS NOT DISTINCT FROM lag(listing_id) OVER same_tags AS same_listing
    FROM (SELECT *, list_sort(list_distinct({sql.tokens("rfid_list")})) AS tags FROM handheld_staging)
    WHERE submitted_at IS NOT NULL AND len(tags) > 0
    WINDOW same_tags AS (PARTITION BY tags ORDER BY submitted_at, seq)
    QUALIFY submitted_at <= lag(submitted_at) OVER same_tags + INTERVAL 10 MINUTE"""


def stocktake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's stocktake scan with the tag log, classifying tags as found, missing or unexpected."""
    stocktakes = get_largest_scans(scan_table(spark, data_dir, HANDHELD_STAGING))
    return reconcile_stocktakes(stocktakes, scan_table(spark, data_dir, TAG_LOG))


STOCKTAKE_RECONCILIATION_SQL = f"""
    WITH stocktakes AS (
        SELECT listing_id, seq AS stocktake_seq, submitted_at,
            list_distinct({sql.tokens("rfid_list")}) AS tags
        FROM handheld_staging WHERE submitted_at IS NOT NULL AND listing_id <> '' AND len(tags) > 0
        QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY len(tags) DESC, seq DESC) = 1),
    places AS (
        SELECT rfid_id, received_at, arg_max(listing_id, seq) AS logged_listing_id FROM tag_log
        WHERE rfid_id <> '' AND listing_id <> '' AND received_at IS NOT NULL GROUP BY ALL),
    candidates AS (
        SELECT *, list_contains(tags, rfid_id) AS scanned FROM stocktakes JOIN (
            SELECT listing_id, unnest(tags) AS rfid_id FROM stocktakes
            UNION SELECT logged_listing_id, rfid_id FROM places) USING (listing_id))
    SELECT listing_id, c.rfid_id, stocktake_seq, logged_listing_id,
        CASE WHEN NOT scanned THEN 'missing' WHEN logged_listing_id = listing_id THEN 'found'
             ELSE 'unexpected' END AS outcome
    FROM candidates c ASOF LEFT JOIN places p ON c.rfid_id = p.rfid_id AND submitted_at > received_at
    WHERE scanned OR logged_listing_id = listing_id"""
