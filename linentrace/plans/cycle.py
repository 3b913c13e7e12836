"""The scheduled cycle, which processes all pending scans from staging through to the item table."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from linentrace.domain import CYCLE_FLOWS, HANDHELD, PICKING
from linentrace.plans.forms import sync_handheld, sync_picking
from linentrace.plans.inventory import update_inventory
from linentrace.plans.steps import ERROR, StepReport
from linentrace.sources.store import Store

_LOGGER = logging.getLogger(__name__)
_SYNC_STEPS_BY_FLOW = {HANDHELD: sync_handheld, PICKING: sync_picking}


class CycleError(RuntimeError):
    """Raised when at least one step of a cycle failed."""


def run_full_update(
    store: Store, now: datetime, flows: Sequence[str] = CYCLE_FLOWS
) -> list[StepReport]:
    """For each of ``flows`` in order, sync its submissions if it has any, then apply its log rows.

    Each step sees the writes of earlier steps. A failed step changes nothing and is reported with the
    status ``error``; the remaining steps still run, so that one broken table does not block all flows.
    """
    reports = []
    for flow in flows:
        for step_name, run_step in _get_flow_steps(flow).items():
            try:
                reports.append(run_step(store, now))
            except Exception as error:
                _LOGGER.exception("step %s failed", step_name)
                reports.append(StepReport(step_name, ERROR, reason=str(error)))
    return reports


def raise_on_error(reports: Sequence[StepReport]) -> None:
    """Raise ``CycleError`` if any of ``reports`` has the status ``error``."""
    failures = [
        f"{report.step}: {report.reason}"
        for report in reports
        if report.status == ERROR
    ]
    if failures:
        raise CycleError("; ".join(failures))


def _get_flow_steps(flow: str) -> dict[str, Callable[[Store, datetime], StepReport]]:
    sync_steps = (
        {f"{flow}_sync": _SYNC_STEPS_BY_FLOW[flow]}
        if flow in _SYNC_STEPS_BY_FLOW
        else {}
    )
    return sync_steps | {f"{flow}_update": partial(update_inventory, flow=flow)}
