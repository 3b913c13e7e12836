"""Jobs that sync form submissions: staged tag lists become log rows, and the submissions are acknowledged.

Acknowledged rows move from their staging table to an append-only table, so a sync reads and rewrites only
the rows that can still change. ``read_all_handheld`` and ``read_all_picks`` return the union of both tables.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.functions.times import timestamp_ntz_lit
from linentrace.operators.keyed import flag_matched
from linentrace.operators.requests import parse_submission_requests
from linentrace.operators.skips import split_rejected
from linentrace.operators.submissions import (
    TAG_ORDER,
    ack_picks,
    ack_submissions,
    build_sync_responses,
    to_rejected_rows,
    count_inserted,
    filter_finished_picks,
    get_job_rooms,
    validate_handheld_submissions,
    validate_picks,
    select_submissions,
    to_tag_log,
)
from linentrace.plans.steps import (
    StepReport,
    append_in_order,
    append_skips,
    prefilter_history,
    get_unanswered_requests,
)
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import (
    CLEANING_TOURS,
    HANDHELD_STAGING,
    PICK_STAGING,
    SUBMISSION_OUTCOMES,
    SYNC_ANSWERS,
    TAG_LOG,
    Table,
)

# The tag log with lineage columns for each synced tag, and the acknowledged staging rows with their sync metadata.
SYNCED_TAGS = TAG_LOG.plus(
    "submission_seq bigint, tag_pos int, id_generated boolean, cleaning_id string"
)
ACKED_HANDHELD = replace(
    HANDHELD_STAGING.plus("id_generated boolean"),
    name="handheld_acked",
    starts_empty=True,
)
ACKED_PICKS = replace(
    PICK_STAGING.plus("id_generated boolean, closed_by_seq bigint"),
    name="picks_acked",
    starts_empty=True,
)


class _StagingQueue(NamedTuple):
    """A staging table, its acknowledge function, the SQL predicate for acknowledged rows, and their target table."""

    waiting: Table
    acknowledge: Callable[[DataFrame, DataFrame], DataFrame]
    is_acked: str
    acked: Table


_HANDHELD_QUEUE = _StagingQueue(
    HANDHELD_STAGING, ack_submissions, "processed IS TRUE", ACKED_HANDHELD
)
_PICK_QUEUE = _StagingQueue(
    PICK_STAGING, ack_picks, "is_formatted IS TRUE", ACKED_PICKS
)


def sync_handheld(store: Store, now: datetime) -> StepReport:
    """Log every tag of the pending handheld submissions. Those without tags go to the skip log and stay pending."""
    with store.step("handheld_sync") as step:
        return _sync_submissions(
            step,
            _HANDHELD_QUEUE,
            validate_handheld_submissions(step.read(HANDHELD_STAGING)),
            now,
        )


def sync_picking(store: Store, now: datetime) -> StepReport:
    """Log every tag of the finished pick lists, using the cleaning job's room as the location.

    Lists with no tags or an unknown cleaning job go to the skip log and stay pending.
    """
    with store.step("picking_sync") as step:
        return _sync_submissions(
            step, _PICK_QUEUE, validate_staged_picks(step, step.read(PICK_STAGING)), now
        )


def sync_selected_submissions(store: Store, now: datetime) -> StepReport:
    """Sync the handheld submissions referenced by unanswered requests, and write a response to each request."""
    with store.step("handheld_sync_on_request") as step:
        requests = step.cache(
            parse_submission_requests(
                get_unanswered_requests(step, SYNC_ANSWERS)
            ).select("request_id", "log_id")
        )
        selected = select_submissions(step.read(HANDHELD_STAGING), requests)
        report = _sync_submissions(step, _HANDHELD_QUEUE, selected, now)
        newly_logged = flag_logged(step, selected).filter("NOT logged")
        step.append_if_any(SYNC_ANSWERS, build_sync_responses(requests, newly_logged))
    return report


def read_all_handheld(source: Store | Step) -> DataFrame:
    """Read all handheld staging rows, pending or acknowledged. ``id_generated`` marks ids assigned by a sync."""
    return _union_acked_and_pending(
        source.read(ACKED_HANDHELD), source.read(HANDHELD_STAGING)
    )


def read_all_picks(source: Store | Step) -> DataFrame:
    """Read all picking staging rows. Rows of a synced job get the ``log_id`` of its latest list across all syncs."""
    acked = source.read(ACKED_PICKS)
    closed = ack_picks(acked, acked.filter(F.col("seq") == F.col("closed_by_seq")))
    return _union_acked_and_pending(closed, source.read(PICK_STAGING))


def validate_staged_picks(step: Step, staging: DataFrame) -> DataFrame:
    """Validate the finished pick lists in ``staging`` against the stored cleaning tours."""
    finished = filter_finished_picks(staging)
    tours = prefilter_history(
        step, step.read(CLEANING_TOURS), finished, ["cleaning_id"]
    )
    return validate_picks(finished, get_job_rooms(tours))


def flag_logged(step: Step, validated: DataFrame) -> DataFrame:
    """Flag validated submissions as ``logged`` if a batch sync or a stream already wrote their tags to the log."""
    outcomes = prefilter_history(
        step, step.read(SUBMISSION_OUTCOMES).filter("inserted > 0"), validated, ["seq"]
    )
    return flag_matched(validated, outcomes, ["flow", "seq"], "logged")


def _union_acked_and_pending(acked: DataFrame, pending: DataFrame) -> DataFrame:
    return acked.unionByName(
        pending.withColumn("id_generated", F.lit(False)), allowMissingColumns=True
    )


def _sync_submissions(
    step: Step, queue: _StagingQueue, validated: DataFrame, now: datetime
) -> StepReport:
    """Log the valid submissions that no stream has logged yet, and acknowledge all valid submissions."""
    flagged = step.cache(flag_logged(step, validated))
    valid, rejected = split_rejected(flagged)
    new_tag_count = F.sum(F.when(~F.col("logged"), F.col("inserted")))
    n_tags, n_rejected, n_pending = (
        count_inserted(flagged)
        .agg(new_tag_count, F.count("reason"), F.count("*"))
        .first()
    )
    if n_tags:
        unlogged = valid.filter("NOT logged")
        append_in_order(
            step, SYNCED_TAGS, to_tag_log(unlogged, timestamp_ntz_lit(now)), TAG_ORDER
        )
        step.append(SUBMISSION_OUTCOMES, count_inserted(unlogged))
    if n_pending > n_rejected:
        staging = queue.acknowledge(step.read(queue.waiting), valid)
        is_acked = F.expr(queue.is_acked)
        step.replace(queue.waiting, staging.filter(~is_acked))
        step.append(queue.acked, staging.filter(is_acked))
    if n_rejected:
        append_skips(step, to_rejected_rows(rejected), now)
    return StepReport.of(step.name, n_tags or 0, n_rejected)
