"""Transformations that move handheld and picking form submissions from staging to the tag log.

The ``validate_*`` functions normalize both kinds to a common schema: ``seq``, ``flow``, ``log_id``,
``id_generated``, ``tag_list``, ``cleaning_id``, the location columns, ``submitted_at`` and a ``reason``
that is set if the submission is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.domain import END_OF_PICK, FORM_SOURCE, HANDHELD, PICKING
from linentrace.functions.ids import submission_id
from linentrace.functions.text import (
    empty_to_null,
    has_tags,
    all_non_empty,
    split_tag_list,
)
from linentrace.operators.keyed import (
    get_first_per_key,
    flag_matched,
    aggregate_by_key,
    update_matched,
)
from linentrace.operators.ledger import filter_unprocessed
from linentrace.operators.skips import first_failure_reason
from linentrace.operators.timeline import Timeline

EMPTY_TAG_LIST = "empty tag list"
UNKNOWN_CLEANING_JOB = "unknown cleaning_id"

TAG_ORDER = ("submission_seq", "tag_pos")


def filter_open_picks(staging: DataFrame) -> DataFrame:
    """Return the picking rows that are neither synced nor in progress. Rows with a null flag are excluded."""
    return staging.filter(~F.col("is_formatted") & ~F.col("is_processing"))


def filter_finished_picks(staging: DataFrame) -> DataFrame:
    """Return the open rows that mark the end of a pick list and therefore contain all of its tags."""
    return filter_open_picks(staging).filter(F.col("selected_sku") == END_OF_PICK)


def fill_log_ids(submissions: DataFrame, flow: str) -> DataFrame:
    """Set ``flow`` and generate a ``log_id`` where it is missing, flagging those rows as ``id_generated``."""
    return submissions.withColumns(
        {
            "flow": F.lit(flow),
            "id_generated": ~all_non_empty("log_id"),
            "log_id": F.coalesce(empty_to_null("log_id"), submission_id(flow, "seq")),
        }
    )


def get_job_rooms(tours: DataFrame) -> DataFrame:
    """Return each cleaning job's room, taken from its first tour. The room name is used as ``warehouse_name``."""
    first_tours = get_first_per_key(
        tours.filter(F.col("cleaning_id").isNotNull()), ["cleaning_id"], ["seq"]
    )
    return first_tours.select(
        "cleaning_id",
        F.lit(True).alias("has_tour"),
        "listing_id",
        F.col("room_name_common_area_name").alias("warehouse_name"),
    )


def lookup_location(picks: DataFrame, rooms: DataFrame) -> DataFrame:
    """Left-join picks to the output of ``get_job_rooms``; ``has_tour`` is false for unmatched picks."""
    return picks.join(rooms, "cleaning_id", "left").withColumn(
        "has_tour", F.col("has_tour").isNotNull()
    )


def validate_handheld_submissions(staging: DataFrame) -> DataFrame:
    """Return the pending handheld submissions, with a rejection ``reason`` on those that have no tags."""
    pending = fill_log_ids(filter_unprocessed(staging), HANDHELD).withColumnRenamed(
        "rfid_list", "tag_list"
    )
    reason = first_failure_reason({EMPTY_TAG_LIST: ~has_tags("tag_list")})
    return pending.withColumns(
        {"cleaning_id": F.lit(None).cast("string"), "reason": reason}
    )


def validate_picks(staging: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the pending pick lists with their rooms, and a rejection ``reason`` on those with no tags or no tour."""
    pending = fill_log_ids(filter_finished_picks(staging), PICKING)
    with_location = lookup_location(
        pending.withColumnRenamed("scanned_rfid_list_str", "tag_list"), rooms
    )
    rules = {
        EMPTY_TAG_LIST: ~has_tags("tag_list"),
        UNKNOWN_CLEANING_JOB: ~F.col("has_tour"),
    }
    return with_location.withColumn("reason", first_failure_reason(rules))


def plan_batches(submissions: DataFrame, batch_size: int) -> DataFrame:
    """Split each ``queue_name`` into batches of ``batch_size`` submissions, oldest first, and summarize each batch."""
    tag_counts = submissions.select(
        "queue_name", "seq", F.size(split_tag_list("tag_list")).alias("tags")
    )
    indexed = (
        Timeline.of(tag_counts, ["queue_name"], ["seq"])
        .total_before("ahead", F.lit(1))
        .to_frame()
    )
    batch_no = F.call_function("div", F.col("ahead"), F.lit(batch_size)) + 1
    return indexed.groupBy("queue_name", batch_no.alias("run_no")).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("submissions"),
        F.sum("tags").alias("tags"),
    )


def explode_tag_list(submissions: DataFrame) -> DataFrame:
    """Explode ``tag_list`` into one row per tag, with ``tag_pos`` and ``rfid_id``. Duplicates are kept."""
    tags = F.posexplode(split_tag_list("tag_list")).alias("tag_pos", "rfid_id")
    return submissions.select("*", tags).drop("tag_list")


def to_tag_log(submissions: DataFrame, received_at: Column) -> DataFrame:
    """Build one unprocessed log row per tag. ``seq`` is assigned later, when rows are appended in ``TAG_ORDER``."""
    return explode_tag_list(
        submissions.withColumnRenamed("seq", "submission_seq")
    ).withColumns(
        {
            "source": F.lit(FORM_SOURCE),
            "hardware_key": F.lit(None).cast("string"),
            "received_at": received_at,
            "processed": F.lit(False),
        }
    )


def to_rejected_rows(submissions: DataFrame) -> DataFrame:
    """Convert rejected submissions to the schema of rejected log rows: one row each, with a null ``rfid_id``."""
    return submissions.select(
        "seq",
        "flow",
        "log_id",
        F.lit(None).cast("string").alias("rfid_id"),
        "reason",
        F.col("submitted_at").alias("received_at"),
    )


def count_inserted(submissions: DataFrame) -> DataFrame:
    """Add the ``outcome`` and the number of log rows ``inserted`` to each validated submission."""
    n_tags = F.when(
        F.col("reason").isNull(), F.size(split_tag_list("tag_list"))
    ).otherwise(0)
    return submissions.withColumns(
        {
            "outcome": F.coalesce("reason", F.lit("logged")),
            "inserted": n_tags.cast("bigint"),
        }
    )


def ack_submissions(staging: DataFrame, synced: DataFrame) -> DataFrame:
    """Return all handheld staging rows, marking those whose ``log_id`` is in ``synced`` as processed.

    A synced submission with a generated id keeps that id and is flagged ``id_generated``.
    """
    with_ids = fill_log_ids(staging.withColumn("given_id", F.col("log_id")), HANDHELD)
    is_synced = F.col("done")
    acknowledged = flag_matched(with_ids, synced, ["log_id"], "done").withColumns(
        {
            "log_id": F.when(is_synced, F.col("log_id")).otherwise(F.col("given_id")),
            "processed": is_synced | F.col("processed"),
            "id_generated": is_synced & F.col("id_generated"),
        }
    )
    return acknowledged.drop("given_id", "flow", "done")


def ack_picks(staging: DataFrame, synced: DataFrame) -> DataFrame:
    """Return all picking staging rows, closing every row that belongs to a ``synced`` cleaning job.

    Closed rows get the ``log_id`` of the job's latest synced submission, and its ``seq`` as ``closed_by_seq``.
    """
    latest = aggregate_by_key(
        synced,
        ["cleaning_id"],
        F.max(F.struct("seq", "log_id", "id_generated")).alias("last"),
    )
    target = staging.withColumns(
        {"id_generated": F.lit(False), "closed_by_seq": F.lit(None).cast("bigint")}
    )
    assignments = {
        "log_id": F.col("new.last.log_id"),
        "id_generated": F.col("new.last.id_generated"),
        "closed_by_seq": F.col("new.last.seq"),
        "is_formatted": F.lit(True),
        "is_processing": F.lit(False),
    }
    return update_matched(target, latest, ["cleaning_id"], assignments)


def select_submissions(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first pending submission per requested ``log_id``, with its lowest request id as ``first_request``."""
    first_requests = requests.groupBy("log_id").agg(
        F.min("request_id").alias("first_request")
    )
    pending = validate_handheld_submissions(staging.filter(all_non_empty("log_id")))
    return get_first_per_key(pending, ["log_id"], ["seq"]).join(
        first_requests, "log_id"
    )


def build_sync_responses(requests: DataFrame, selected: DataFrame) -> DataFrame:
    """Build a response to each request from ``select_submissions``. Only the first request per id can succeed."""
    results = count_inserted(selected).select(
        "log_id",
        "first_request",
        "inserted",
        all_non_empty("tag_list").alias("has_list"),
    )
    is_duplicate = (F.col("inserted") > 0) & (
        F.col("request_id") > F.col("first_request")
    )
    # The calling forms depend on the exact wording of these messages.
    reason = first_failure_reason(
        {
            "Missing log_id": F.col("log_id").isNull(),
            "Already processed or not found": F.col("first_request").isNull()
            | is_duplicate,
            "No rfid_list in temp record": ~F.col("has_list"),
            "Empty rfid list after split": F.col("inserted") == 0,
        }
    )
    status = (
        F.when(F.col("log_id").isNull(), "error")
        .when(reason.isNull(), "success")
        .otherwise("skipped")
    )
    joined = requests.select("request_id", "log_id").join(results, "log_id", "left")
    return joined.select(
        "request_id",
        "log_id",
        status.alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("inserted")).otherwise(0).alias("inserted"),
    )
