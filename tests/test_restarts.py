"""Tests that jobs are idempotent when rerun or restarted after an interruption."""

import pytest

from linentrace.operators.ledger import (
    exclude_ledgered_null_aware,
    exclude_ledgered_tags,
)
from linentrace.plans import upkeep
from linentrace.sources.store import Store
from linentrace.sources.tables import (
    GATE_STAGING,
    HANDHELD_STAGING,
    LEDGER,
    SKIP_LOG,
    STOCK_BALANCES,
    TAG_ITEMS,
    TAG_LOG,
)
from tests.support import collect_rows


def test_compaction_shrinks_ledger_without_changing_anti_join_results(spark, odd_dir):
    store = Store.fresh(spark, odd_dir)
    upkeep.compact_ledger(store)
    compacted_rows = collect_rows(store.read(upkeep.COMPACTED_LEDGER))
    upkeep.compact_ledger(store)
    assert collect_rows(store.read(upkeep.COMPACTED_LEDGER)) == compacted_rows
    assert len(compacted_rows) < store.given(LEDGER).count()
    for exclude_fn in (exclude_ledgered_null_aware, exclude_ledgered_tags):
        before_df, after_df = (
            exclude_fn(store.read(TAG_LOG), ledger_df)
            for ledger_df in (store.given(LEDGER), store.read(LEDGER))
        )
        assert collect_rows(after_df) == collect_rows(before_df)
