"""Common job helpers for step reporting and appending to shared log tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.operators.keyed import prefilter_by_batch_keys
from linentrace.operators.skips import find_new_skips
from linentrace.operators.timeline import assign_row_numbers
from linentrace.sources.store import Step
from linentrace.sources.tables import API_REQUESTS, REJECTED_REQUESTS, SKIP_LOG, Table

SUCCESS = "success"
SKIPPED = "skipped"
ERROR = "error"


@dataclass(frozen=True)
class StepReport:
    """A step's status and its counts of processed rows, rejected rows and matched items."""

    step: str
    status: str
    n_done: int | None = None
    n_skipped: int | None = None
    matched_items: int | None = None
    reason: str | None = None

    @classmethod
    def of(cls, step: str, n_done: int, n_skipped: int = 0) -> "StepReport":
        """Build a report from row counts. The status is ``SKIPPED`` only if there were no pending rows."""
        if n_done or n_skipped:
            return cls(step, SUCCESS, n_done, n_skipped)
        return cls(step, SKIPPED, 0, 0, reason="no unprocessed rows")


def prefilter_history(
    step: Step, history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune an unbounded ``history`` table to the rows that could match ``batch`` on ``keys``.

    A step's first run processes the whole backlog and needs the full history. Later batches are small,
    so pruning avoids shuffling the remaining rows and skips reading most of them.
    """
    return (
        prefilter_by_batch_keys(history, batch, keys)
        if step.name in step.base.steps
        else history
    )


def assign_arrival_numbers(
    step: Step, table: Table, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign arrival numbers to ``df``, continuing from the high-water mark of ``table``'s first column.

    New rows therefore win tie-breaks against all existing rows. Ties among new rows are resolved by ``order``.
    """
    arrival_col = table.columns[0]
    mark_key = f"{table.name}.highest_{arrival_col}"
    max_new_arrival = (
        step.take_new(table, f"{mark_key}_as_of").agg(F.max(arrival_col)).first()[0]
    )
    step.marks[mark_key] = max(step.marks.get(mark_key, 0), max_new_arrival or 0)
    projected = df.select(*dict.fromkeys([*order, *table.columns[1:]]))
    return assign_row_numbers(projected, arrival_col, step.marks[mark_key], *order)


def append_in_order(
    step: Step, table: Table, df: DataFrame, order: Sequence[str]
) -> None:
    """Append ``df`` to ``table``, assigning the next arrival numbers by ``order``."""
    step.append(table, assign_arrival_numbers(step, table, df, order))


def append_skips(step: Step, rejected: DataFrame, now: datetime) -> None:
    """Append ``rejected`` rows to the skip log, excluding those already logged."""
    existing_skips = prefilter_history(step, step.read(SKIP_LOG), rejected, ["log_id"])
    step.append_if_any(SKIP_LOG, find_new_skips(rejected, existing_skips, now))


def exclude_existing_rows(
    step: Step, table: Table, df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not already in the unbounded history ``table``."""
    return df.join(
        prefilter_history(step, step.read(table), df, [key]), key, "left_anti"
    )


def get_unanswered_requests(step: Step, response_table: Table) -> DataFrame:
    """Return the API requests received since this step last ran that have no row in ``response_table``."""
    return exclude_existing_rows(
        step, response_table, step.take_new(API_REQUESTS, step.name), "request_id"
    )


def quarantine_requests(step: Step, rejected: DataFrame) -> None:
    """Quarantine ``rejected`` requests with their bodies and reasons, excluding those already recorded."""
    step.append_if_any(
        REJECTED_REQUESTS,
        exclude_existing_rows(step, REJECTED_REQUESTS, rejected, "request_id"),
    )
