"""Test that store steps commit atomically and that conflicting concurrent commits are rejected."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from linentrace.consolidation import compact_table
from linentrace.sources.files import get_shared_dir, temporary_dir
from linentrace.sources.store import ConcurrentStepError
from linentrace.sources.tables import TAG_ITEMS, Table
from tests.support import make_df, collect_values

NUMBERS = Table("numbers", "n bigint")
NOTES = Table("notes", "n bigint", starts_empty=True)


def append_numbers(store, *numbers):
    with store.step("add") as step:
        step.append(NUMBERS, make_df(store.spark, NUMBERS, *[(n,) for n in numbers]))


def take_new(store):
    with store.step("take") as step:
        return collect_values(step.take_new(NUMBERS, "taken"), "n")


def test_writes_update_store_without_modifying_input_tables(store_of):
    store = store_of({NUMBERS: [(1,)]})
    append_numbers(store, 2)
    assert collect_values(store.read(NUMBERS), "n") == [1, 2]
    assert collect_values(store.written(NUMBERS), "n") == [2]
    with store.step("replace") as step:
        step.replace(NUMBERS, step.read(NUMBERS).selectExpr("n * 10 AS n"))
    assert collect_values(store.read(NUMBERS), "n") == [10, 20]
    assert collect_values(store.given(NUMBERS), "n") == [1]


def test_failed_write_rolls_back_entire_step(store_of):
    store = store_of({NUMBERS: [(1,)]})
    with pytest.raises(Exception, match="disk full"), store.step("broken") as step:
        step.replace(NUMBERS, make_df(store.spark, NUMBERS, (2,)))
        step.append(
            NOTES,
            step.read(NUMBERS).selectExpr(
                "CAST(raise_error('disk full') AS bigint) AS n"
            ),
        )
    assert collect_values(store.read(NUMBERS), "n") == [1]
    assert store.read(NOTES).isEmpty()


def test_concurrent_step_that_commits_last_is_rejected(store_of):
    store = store_of({NUMBERS: [(1,)]})
    with pytest.raises(ConcurrentStepError), store.step("slow") as slow_step:
        slow_step.replace(NUMBERS, slow_step.read(NUMBERS))
        append_numbers(store, 2)
    assert collect_values(store.read(NUMBERS), "n") == [1, 2]


def test_incremental_read_returns_new_rows_once_and_all_rows_after_compaction(store_of):
    store = store_of({NUMBERS: [(1,)]})
    assert take_new(store) == [1]
    append_numbers(store, 2)
    append_numbers(store, 3)
    assert take_new(store) == [2, 3]
    assert take_new(store) == []
    compact_table(store, NUMBERS.name)
    assert len(store.paths(NUMBERS)) == 1
    assert take_new(store) == [1, 2, 3]


def test_finds_latest_commit_even_after_old_commits_expire(store_of, tmp_path):
    store = store_of({})
    for version in range(1, 20):
        with store.step("count") as step:
            step.marks["count"] = step.marks.get("count", 0) + 1
        assert (store.latest_receipt().number, store.latest_receipt().marks) == (
            version,
            {"count": version},
        )
    min(tmp_path.glob("state/receipts/*.json")).unlink()
    assert store.latest_receipt().number == 19


def test_noop_step_writes_nothing(store_of, tmp_path):
    store = store_of({NUMBERS: [(1,)]})
    with store.step("idle") as step:
        step.append_if_any(NOTES, step.read(NUMBERS).filter("n > 1"))
    assert not (tmp_path / "state").exists()


def test_read_rejects_schema_mismatch(store_of):
    store = store_of(
        {Table(TAG_ITEMS.name, "rfid_id bigint, status string"): [(1, "receiving")]}
    )
    with pytest.raises(ValueError, match="rfid_id string, epc string"):
        store.read(TAG_ITEMS)


def test_shared_dir_uses_session_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_temporary_dir_cleanup_removes_only_its_own_directory(spark):
    with temporary_dir(spark) as outer_dir:
        with temporary_dir(spark) as inner_dir:
            Path(inner_dir, "file").touch()
        assert Path(outer_dir).exists() and not Path(inner_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)
