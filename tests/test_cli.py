"""Tests that the CLI runs jobs and reports their status."""

import json

import pytest

from linentrace import cli
from linentrace.sources.tables import HANDHELD_STAGING, TAG_ITEMS
from tests.support import write_parquet_file, collect_rows, override_spark_conf


@pytest.fixture
def store(spark, store_of):
    # The CLI applies its own config to the shared Spark session, so restore the time zone afterwards.
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield store_of(
            {
                TAG_ITEMS: [("A",), ("B",)],
                HANDHELD_STAGING: [(1, "s1", "A", "Dock", "W1", False)],
            }
        )


def run_cli(store, *args) -> int:
    return cli.main([*args, "--data", store.data_dir, "--state", store.state_dir])


def test_land_and_run_cycle_report_each_step(store, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "inbox", HANDHELD_STAGING, [(2, "s2", "B", "Dock", "W1", False)]
    )
    assert (
        run_cli(store, "land", "handheld_staging", "--inbox", str(tmp_path / "inbox"))
        == 0
    )
    assert (
        run_cli(
            store, "run", "cycle", "--flow", "handheld", "--now", "2025-06-01T09:00"
        )
        == 0
    )
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(report["step"], report["n_done"]) for report in reports] == [
        ("handheld_sync", 2),
        ("handheld_update", 2),
    ]
    assert set(collect_rows(store.read(TAG_ITEMS), "read_timestamp")) == {
        ("2025-06-01 09:00:00.000000",)
    }

    assert run_cli(store, "consolidate", "tag_log") == run_cli(store, "status") == 0
    (folder,) = json.loads(capsys.readouterr().out)["folders"]["tag_log"]
    assert "consolidation" in folder


def test_failed_step_returns_nonzero_exit_code(store):
    assert run_cli(store, "run", "cycle", "--flow", "picking") == 1


def test_stream_once_processes_available_data(store):
    assert run_cli(store, "stream", "handheld", "--once") == 0
    assert collect_rows(store.read(TAG_ITEMS), "rfid_id", "status") == [
        ("A", "receiving"),
        ("B", None),
    ]


def test_query_writes_result_to_output_directory(store, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "inventory_sku_breakdown",
                "--data",
                store.data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_rows(store.spark.read.parquet(output_dir), "grain", "n_items") == [
        ("listing", 2),
        ("sku", 2),
        ("total", 2),
    ]
