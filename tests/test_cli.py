"""Tests for the command-line interface."""

import json
from datetime import datetime

import pytest

from planwright import cli
from planwright.schemas import WORK_HISTORY, WORK_ITEMS
from planwright.streaming.shop_floor import read_ingested_reports
from tests.support import make_records, collect_sorted, write_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def given(tables):
    return tables(
        sales_orders=make_records("order_no status", (7, "A")),
        order_lines=make_records("line_seq order_no product_code qty", (1, 7, "P", 2)),
        work_items=make_records("id order_no", (40, 1)),
    )


def test_cycle_loads_rules_from_settings_file_and_prints_counts(
    given, targets, tmp_path, capsys
):
    (tmp_path / "site.toml").write_text("[rules]\nfirst_order = 1\n")
    path_args = [
        "--source",
        given.folder,
        "--target",
        targets.root,
        "--start-from",
        given.folder,
    ]
    assert (
        cli.main(
            [
                "--settings",
                str(tmp_path / "site.toml"),
                "cycle",
                *path_args,
                "--run-date",
                "2025-01-01",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["load_work_items"]["inserted"] == 1
    assert collect_sorted(targets.read(WORK_ITEMS), "id", "order_no") == [
        (40, 1),
        (41, 7),
    ]


def test_failed_step_returns_nonzero_exit_code(targets, tmp_path, capsys):
    path_args = ["--source", str(tmp_path / "absent"), "--target", targets.root]
    assert cli.main(["cycle", *path_args, "--only", "recipe_sync"]) == 1
    assert "error" in json.loads(capsys.readouterr().out)["recipe_sync"]


def test_stream_once_ingests_available_files(given, targets, tmp_path):
    reports = make_records(
        "history_id work_item_id event_ts", (1, 40, datetime(2025, 1, 1)), (2, 99, None)
    )
    write_rows(
        tmp_path / "new" / "work_history" / "first.parquet", WORK_HISTORY, reports
    )
    path_args = [
        "--source",
        given.folder,
        "--target",
        targets.root,
        "--start-from",
        given.folder,
    ]
    stream_args = [
        "--arrivals",
        str(tmp_path / "new"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    assert (
        cli.main(["stream", "report_ingest", *path_args, *stream_args, "--once"]) == 0
    )
    assert collect_sorted(
        read_ingested_reports(targets), "history_id", "disposition"
    ) == [(1, "accepted"), (2, "unknown_item")]


def test_report_writes_parquet(spark, given, tmp_path):
    assert (
        cli.main(
            [
                "report",
                "order_billing_status",
                "--data",
                given.folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        (7, "P", 2, 0, 2, "unbilled")
    ]


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.discover_queries())
