"""Command-line interface for running batch jobs, streams and queries, and for importing and exporting data."""

import json
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from linentrace.consolidation import compact_table
from linentrace.domain import CYCLE_FLOWS, FLOWS
from linentrace.functions.times import to_site_date
from linentrace.plans import (
    cycle,
    exchange,
    forms,
    gate,
    inventory,
    reports,
    stock,
    upkeep,
)
from linentrace.plans.steps import ERROR, StepReport
from linentrace.queries.catalog import QUERIES
from linentrace.session import session_builder
from linentrace.sources.store import Store
from linentrace.sources.tables import INCOMING_TABLES
from linentrace.streaming.arrivals import stream_arrivals
from linentrace.streaming.gate import stream_messages, stream_reads, stream_sync_loads
from linentrace.streaming.inventory import (
    stream_handheld,
    stream_inventory,
    stream_picking,
)
from linentrace.streaming.relay import stream_buffer, stream_visits
from linentrace.streaming.runner import Schedule
from linentrace.streaming.totals import stream_alerts, stream_deltas

# Each job takes the store and the parsed arguments, and returns a report, a list of reports or None.
JOBS = {
    "cycle": lambda store, args: cycle.run_full_update(
        store, args.now, args.flow or CYCLE_FLOWS
    ),
    "sync-handheld": lambda store, args: forms.sync_handheld(store, args.now),
    "sync-picking": lambda store, args: forms.sync_picking(store, args.now),
    "sync-requested": lambda store, args: forms.sync_selected_submissions(
        store, args.now
    ),
    "update": lambda store, args: [
        inventory.update_inventory(store, args.now, flow, args.strict)
        for flow in args.flow or FLOWS
    ],
    "update-if-newer": lambda store, args: inventory.update_if_newer(store, args.now),
    "replay": lambda store, args: inventory.replay_corrected(store, args.now),
    "backfill": lambda store, args: inventory.backfill(store, args.now),
    "register-tags": lambda store, args: inventory.register_tags(store),
    "gate-screen": lambda store, args: gate.screen_gate_payloads(store),
    "gate-ingest": lambda store, args: gate.ingest_gate_payloads(store),
    "gate-ingest-sheet": lambda store, args: gate.ingest_gate_sheet(store),
    "gate-receive": lambda store, args: gate.receive_gate_messages(store, args.now),
    "gate-sync-by-id": lambda store, args: gate.sync_gate_sheet(store, args.now),
    "gate-sync-worksheet": lambda store, args: gate.sync_gate_worksheet(
        store, args.now
    ),
    "gate-sync-latest": lambda store, args: gate.sync_gate_staging(store, args.now),
    "gate-sync-delayed": lambda store, args: gate.sync_gate_delayed(store, args.now),
    "gate-publish": lambda store, args: gate.publish_gate_log(store),
    "relay-flush": lambda store, args: gate.flush_relay(store),
    "stock-sync": lambda store, args: stock.sync_stockhouse(store, args.now),
    "stock-long-form": lambda store, args: stock.publish_long_form(store),
    "stock-dates": lambda store, args: stock.quarantine_undated_entries(store),
    "log-invalid": lambda store, args: upkeep.log_invalid_rows(store, args.now),
    "expire-skips": lambda store, args: upkeep.expire_skip_log(store, args.now),
    "compact-ledger": lambda store, args: upkeep.compact_ledger(store),
    "picking-lists": lambda store, args: reports.refresh_picking_lists(store),
    "tag-sketches": lambda store, args: reports.refresh_tag_sketches(store),
    "demand-forecast": lambda store, args: reports.refresh_demand_forecast(
        store, to_site_date(args.now)
    ),
    "return-forecast": lambda store, args: reports.refresh_return_forecast(
        store, args.now - timedelta(days=7), args.now
    ),
    "segments": lambda store, args: reports.refresh_segments(store),
}

# Each transfer takes the store and the path of an external file or directory.
TRANSFERS = {
    "import-stock-form": exchange.import_stock_form,
    "import-gate-sheet": exchange.import_gate_sheet,
    "import-balances": exchange.import_balances,
    "export-balances": exchange.export_balances,
    "export-log": exchange.export_tag_log,
    "archive-log": exchange.archive_tag_log,
}

STREAMS = {
    "handheld": stream_handheld,
    "picking": stream_picking,
    "inventory": stream_inventory,
    "gate-messages": stream_messages,
    "gate-reads": stream_reads,
    "sync-loads": stream_sync_loads,
    "relay-buffer": stream_buffer,
    "relay-visits": stream_visits,
    "skip-alerts": stream_alerts,
    "stock-deltas": stream_deltas,
}

INCOMING_TABLES_BY_NAME = {table.name: table for table in INCOMING_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.command(session_builder().getOrCreate(), args) or 0


def _run_batch_job(spark: SparkSession, args: Namespace) -> int:
    """Run a batch job and print the report of each step as a line of JSON."""
    return _print_reports(JOBS[args.job](Store(spark, args.data, args.state), args))


def _run_transfer(spark: SparkSession, args: Namespace) -> int:
    """Import or export a worksheet, or export or archive the tag log."""
    return _print_reports(
        TRANSFERS[args.transfer](Store(spark, args.data, args.state), args.path)
    )


def _print_reports(result: StepReport | list[StepReport] | None) -> int:
    step_reports = [result] if isinstance(result, StepReport) else result or []
    for report in step_reports:
        print(json.dumps(asdict(report), ensure_ascii=False))
    return int(any(report.status == ERROR for report in step_reports))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job."""
    trigger_interval = None if args.once else timedelta(seconds=args.every)
    schedule = Schedule(trigger_interval, args.inbox, args.files_per_batch)
    STREAMS[args.stream](
        Store(spark, args.data, args.state), schedule
    ).awaitTermination()


def _ingest_inbox(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files from the inbox into their tables."""
    store = Store(spark, args.data, args.state)
    for name in args.tables:
        stream_arrivals(
            store, INCOMING_TABLES_BY_NAME[name], Schedule(every=None, inbox=args.inbox)
        ).awaitTermination()


def _compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact each of the given tables into a single directory."""
    for name in args.tables:
        compact_table(Store(spark, args.data, args.state), name)


def _print_status(spark: SparkSession, args: Namespace) -> None:
    """Print the latest commit manifest, which lists the directories of every changed table."""
    print(
        json.dumps(
            asdict(Store(spark, args.data, args.state).latest_receipt()), indent=1
        )
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and write the result or show its first rows."""
    result = QUERIES[args.query](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="linentrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, requires_state: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the opening tables"
        )
        if requires_state:
            subparser.add_argument(
                "--state", required=True, help="folder in which the changes are kept"
            )
        return subparser

    run_parser = add_command("run", _run_batch_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
    run_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="run time; site time if zoneless",
    )
    run_parser.add_argument(
        "--flow",
        action="append",
        help="for cycle and update: a flow to run; may be repeated",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="for update: fail on several rows for one item",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "stream", choices=STREAMS, metavar="stream", help=", ".join(STREAMS)
    )
    stream_parser.add_argument(
        "--inbox", help="folder whose tables are followed; by default the data folder"
    )
    stream_parser.add_argument(
        "--every", type=float, default=300, help="seconds from one batch to the next"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="work off the waiting files and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one batch"
    )

    transfer_parser = add_command("transfer", _run_transfer)
    transfer_parser.add_argument(
        "transfer", choices=TRANSFERS, metavar="transfer", help=", ".join(TRANSFERS)
    )
    transfer_parser.add_argument(
        "path", help="the worksheet, the new export folder or the archive"
    )

    land_parser = add_command("land", _ingest_inbox)
    land_parser.add_argument(
        "--inbox", required=True, help="folder in which new files arrive, by table"
    )
    land_parser.add_argument(
        "tables",
        nargs="+",
        choices=INCOMING_TABLES_BY_NAME,
        metavar="table",
        help=", ".join(INCOMING_TABLES_BY_NAME),
    )

    add_command("consolidate", _compact_tables).add_argument(
        "tables", nargs="+", metavar="table", help="as named by status"
    )
    add_command("status", _print_status)

    query_parser = add_command("query", _run_query, requires_state=False)
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser
