"""Compaction of tables that accumulate one directory per append from a batch or streaming step."""

from functools import partial

from linentrace.operators.items import collapse_updates_per_tag
from linentrace.operators.keyed import get_last_per_key
from linentrace.operators.relay import get_latest_visits
from linentrace.plans.upkeep import repartition_evenly
from linentrace.sources.store import Store
from linentrace.sources.tables import LEDGER, SKIP_LOG, TAG_LOG, ExtensibleTable
from linentrace.streaming.gate import SYNC_LOADS
from linentrace.streaming.inventory import WINNER_ORDERING
from linentrace.streaming.relay import VISITS
from linentrace.streaming.totals import AGGREGATE_KEYS

_SORT_KEYS = {table.name: table.sorted_by for table in (LEDGER, SKIP_LOG, TAG_LOG)}

# Deduplication function for each table in which later rows supersede earlier ones.
_DEDUPLICATORS = {
    VISITS.name: get_latest_visits,
    **{
        table.name: partial(collapse_updates_per_tag, order=order)
        for table, order in WINNER_ORDERING.items()
    },
    **{
        table.name: partial(get_last_per_key, keys=keys, order=["revision"])
        for table, keys in (AGGREGATE_KEYS | {SYNC_LOADS: ["request_id"]}).items()
    },
}


def compact_table(store: Store, name: str) -> None:
    """Compact the Parquet table ``name`` into one directory of evenly sized files.

    Superseded rows are dropped, and the output is sorted by the table's sort keys, if any.
    """
    table = ExtensibleTable(name, schema="", starts_empty=True)
    with store.step(f"{name}_consolidation") as step:
        if not step.holds(table):
            raise ValueError(f"there is no table {name}")
        df = (
            _DEDUPLICATORS[name](step.read(table))
            if name in _DEDUPLICATORS
            else step.read(table)
        )
        step.replace(table, repartition_evenly(df, _SORT_KEYS.get(name, ())))
