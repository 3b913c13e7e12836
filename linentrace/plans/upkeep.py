"""Maintenance jobs for the ledger and the skip log."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from linentrace.operators.ledger import (
    deduplicate_ledger,
    get_pending_logs,
    split_valid_logs,
)
from linentrace.operators.skips import RETENTION, expire_skips, find_new_skips
from linentrace.plans.steps import StepReport
from linentrace.sources.store import Store
from linentrace.sources.tables import LEDGER, SKIP_LOG, STREAMED_LEDGER, TAG_LOG

COMPACTED_LEDGER = STREAMED_LEDGER.plus("n_rows bigint, last_processed_at timestamp")
SKIP_LOG_WITH_SEQ = SKIP_LOG.plus("seq bigint")


def log_invalid_rows(store: Store, now: datetime) -> StepReport:
    """Append invalid pending rows from all flows to the skip log, excluding those already logged.

    Writes nothing if there are no new skips. ``SKIP_LOG_WITH_SEQ`` includes the ``seq`` of each source log row.
    """
    with store.step("skip_log_append") as step:
        _, invalid = split_valid_logs(
            get_pending_logs(step.read(TAG_LOG), step.read(LEDGER))
        )
        new_skips = step.cache(find_new_skips(invalid, step.read(SKIP_LOG), now))
        report = StepReport.of(step.name, new_skips.count())
        if report.n_done:
            step.append(SKIP_LOG_WITH_SEQ, new_skips)
    return report


def expire_skip_log(
    store: Store, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Delete skip log rows older than ``retention``."""
    with store.step("skip_log_retention") as step:
        step.replace(SKIP_LOG, expire_skips(step.read(SKIP_LOG), now, retention))


def compact_ledger(store: Store) -> None:
    """Deduplicate the ledger by stage, submission and tag. Readers see the old version until the write completes."""
    with store.step("ledger_compaction") as step:
        step.replace(
            COMPACTED_LEDGER,
            repartition_evenly(
                deduplicate_ledger(step.read(COMPACTED_LEDGER)), LEDGER.sorted_by
            ),
        )


def repartition_evenly(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` into evenly sized partitions, range-partitioned and sorted by ``sort_cols`` if given."""
    return df.orderBy(*sort_cols) if sort_cols else df.hint("rebalance")
