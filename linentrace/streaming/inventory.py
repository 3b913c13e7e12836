"""Streaming updates to the tag log and item table from submissions and log rows.

Streaming and batch jobs share the ledger and the submission outcomes, so neither reprocesses the other's rows.
A stream ignores only its own ledger rows: its checkpoint already tracks what it has applied, and deduplicating
against them would drop the rest of a submission that is split across two micro-batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linentrace.domain import CYCLE_FLOWS, HANDHELD
from linentrace.functions.times import timestamp_ntz_lit
from linentrace.operators.items import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    apply_incremental_updates,
    collapse_updates_per_tag,
    to_item_updates,
)
from linentrace.operators.ledger import (
    filter_unprocessed,
    get_pending_logs,
    to_ledger_rows,
    split_valid_logs,
)
from linentrace.operators.skips import split_rejected
from linentrace.operators.submissions import (
    TAG_ORDER,
    to_rejected_rows,
    count_inserted,
    filter_finished_picks,
    validate_handheld_submissions,
    to_tag_log,
)
from linentrace.plans.forms import SYNCED_TAGS, flag_logged, validate_staged_picks
from linentrace.plans.steps import (
    append_in_order,
    append_skips,
    assign_arrival_numbers,
    prefilter_history,
)
from linentrace.sources.store import Step, Store
from linentrace.sources.tables import (
    HANDHELD_STAGING,
    PICK_STAGING,
    STREAMED_LEDGER,
    SUBMISSION_OUTCOMES,
    TAG_ITEMS,
    TAG_LOG,
    Table,
)
from linentrace.streaming.runner import Schedule, follow, start_stream

# History of each tag's winning updates, used to rank late-arriving rows.
_WINNER_SCHEMA = (
    "rfid_id string, seq bigint, received_at timestamp_ntz, day date, turn int, status string, "
    "hardware_key string, listing_id string, wh_name string, resets_epc boolean"
)
HANDHELD_WINNERS = Table("handheld_winners", _WINNER_SCHEMA, starts_empty=True)
LOG_WINNERS = Table("log_winners", _WINNER_SCHEMA, starts_empty=True)
WINNER_ORDERING = {HANDHELD_WINNERS: ARRIVAL_ORDER, LOG_WINNERS: EVENT_TIME_ORDER}


def stream_handheld(store: Store, schedule: Schedule) -> StreamingQuery:
    """Log and apply new handheld submissions, keeping the latest per tag by arrival order."""

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        now = schedule.clock()
        accepted_df, rejected_df = split_rejected(
            _claim_unlogged_submissions(step, validate_handheld_submissions(batch_df))
        )
        log_df = step.cache(
            assign_arrival_numbers(
                step,
                SYNCED_TAGS,
                to_tag_log(accepted_df, F.col("submitted_at")),
                TAG_ORDER,
            )
        )
        step.append(SYNCED_TAGS, log_df)
        valid_df, invalid_df = _claim_pending_logs(step, log_df, [HANDHELD], now)
        # Rank by submission sequence number, because the log's own sequence numbers depend on batch order.
        _apply_log_rows(
            step, HANDHELD_WINNERS, valid_df.withColumn("seq", F.col("submission_seq"))
        )
        skipped_df = to_rejected_rows(rejected_df)
        append_skips(
            step, skipped_df.unionByName(invalid_df.select(skipped_df.columns)), now
        )

    unprocessed_df = filter_unprocessed(follow(store, HANDHELD_STAGING, schedule))
    return start_stream(store, "handheld_stream", unprocessed_df, apply_batch, schedule)


def stream_picking(store: Store, schedule: Schedule) -> StreamingQuery:
    """Log finished pick lists against their rooms and record each outcome in ``SUBMISSION_OUTCOMES``."""

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        now = schedule.clock()
        accepted_df, rejected_df = split_rejected(
            _claim_unlogged_submissions(step, validate_staged_picks(step, batch_df))
        )
        append_in_order(
            step,
            SYNCED_TAGS,
            to_tag_log(accepted_df, timestamp_ntz_lit(now)),
            TAG_ORDER,
        )
        append_skips(step, to_rejected_rows(rejected_df), now)

    finished_df = filter_finished_picks(follow(store, PICK_STAGING, schedule))
    return start_stream(store, "picking_stream", finished_df, apply_batch, schedule)


def stream_inventory(
    store: Store, schedule: Schedule, flows: Sequence[str] = CYCLE_FLOWS
) -> StreamingQuery:
    """Apply new log rows for ``flows`` in event-time order, so late data never overwrites a newer update."""

    def apply_batch(step: Step, batch_df: DataFrame) -> None:
        now = schedule.clock()
        valid_df, invalid_df = _claim_pending_logs(step, batch_df, flows, now)
        _apply_log_rows(step, LOG_WINNERS, valid_df)
        append_skips(step, invalid_df, now)

    unprocessed_df = filter_unprocessed(follow(store, TAG_LOG, schedule)).filter(
        F.col("flow").isin(*flows)
    )
    return start_stream(
        store, "inventory_stream", unprocessed_df, apply_batch, schedule
    )


def _claim_unlogged_submissions(step: Step, validated_df: DataFrame) -> DataFrame:
    """Return submissions not yet logged by a batch sync, recording their outcomes so later syncs skip them."""
    unlogged_df = step.cache(flag_logged(step, validated_df).filter("NOT logged"))
    step.append(SUBMISSION_OUTCOMES, count_inserted(unlogged_df))
    return unlogged_df


def _claim_pending_logs(
    step: Step, log_df: DataFrame, flows: Sequence[str], now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the rows that no other job has applied into valid and invalid, and add the valid ones to the ledger."""
    other_jobs_ledger_df = step.read(STREAMED_LEDGER).filter(
        ~F.col("stream").eqNullSafe(step.name)
    )
    pending_df = get_pending_logs(
        log_df, prefilter_history(step, other_jobs_ledger_df, log_df, ["log_id"]), flows
    )
    valid_df, invalid_df = split_valid_logs(step.cache(pending_df))
    step.append(
        STREAMED_LEDGER,
        to_ledger_rows(valid_df, now).withColumn("stream", F.lit(step.name)),
    )
    return valid_df, invalid_df


def _apply_log_rows(step: Step, state_table: Table, valid_df: DataFrame) -> None:
    """Rank ``valid_df`` against each tag's stored updates, then write the changes to the state and item tables."""
    ordering = WINNER_ORDERING[state_table]
    updates_df = to_item_updates(valid_df).withColumn("fresh", F.lit(True))
    history_df = prefilter_history(
        step, step.read(state_table), valid_df, ["rfid_id"]
    ).withColumn("fresh", F.lit(False))
    was_reset = F.bool_or(~F.col("fresh") & F.col("resets_epc"))
    latest_df = collapse_updates_per_tag(
        history_df.unionByName(updates_df), ordering, was_reset=was_reset
    )
    changed_df = step.cache(latest_df.filter("fresh OR resets_epc AND NOT was_reset"))
    step.append(state_table, changed_df)
    step.replace(TAG_ITEMS, apply_incremental_updates(step.read(TAG_ITEMS), changed_df))
