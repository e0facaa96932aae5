"""Tests for the work sync, the subsequent purge, and the job cycle that runs them."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from planwright.jobs.work_sync import (
    REJECTED_WORK,
    LoadReport,
    refresh_work_items,
    seed_work_status,
    sync_work,
)
from planwright.plans import work_load
from planwright.queries.cycles import concurrent_job_runs
from planwright.queries.work import work_sync_first_load
from planwright.rules import PACKING_CATEGORY, PACKING_KEYWORD, DEFAULT_RULES
from planwright.schemas import (
    ORDER_LINES,
    PLANNING_TABLES,
    SALES_ORDERS,
    WORK_ITEMS,
    WORK_STATUS,
)
from planwright.sources.catalog import CatalogTargets
from planwright.sources.parquet import ParquetTables
from tests.support import make_records, collect_sorted, run_reference_sql, write_rows

RUN_DATE = date(2024, 8, 31)
LINE_COLUMNS = "line_seq order_no product_code qty unit_price"


def collect_tables(source, tables=PLANNING_TABLES):
    return {table.name: collect_sorted(source.read(table)) for table in tables}


def test_line_without_routing_or_lookup_data_loads_with_defaults(tables, targets):
    erp = tables(
        sales_orders=make_records("order_no status", (20000, "A")),
        order_lines=make_records(LINE_COLUMNS, (1, 20000, "P", 10.9, 1.005)),
        billing_docs=make_records("doc_no doc_type order_no", (1, "F", 20000)),
        billing_lines=make_records("doc_no product_code billed_qty", (1, "P", 4.5)),
    )
    sync_work(erp, targets)
    assert collect_sorted(targets.read(WORK_ITEMS)) == [
        (
            1,
            20000,
            "A",
            "1970-01-01",
            "1970-01-01",
            "",
            "P",
            10,
            4,
            6,
            Decimal("1.01"),
            "",
            "",
            "",
            "OTRO",
            None,
            0,
        )
    ]
    assert collect_sorted(targets.read(WORK_STATUS)) == [
        (1, "PENDIENTE", 0, 10, None, None, None, None, None)
    ]


def test_keeps_first_valid_step_per_key_and_quarantines_only_earlier_steps(
    tables, targets
):
    erp = tables(
        sales_orders=make_records("order_no status", (20000, "A")),
        order_lines=make_records(
            LINE_COLUMNS,
            (4, 20000, "A", 1, 1e9),
            (3, 20000, "B", 1, 5),
            (2, 20000, "C", 1, 1e9),
            (1, 20000, "D", 1, 5),
        ),
        routings=make_records("product_code process_code", ("D", "R"), ("D", "R")),
        catalog_entries=make_records(
            "code kind description", ("R", "PROCESS", "Embalar")
        ),
    )
    report, _ = sync_work(
        erp, targets, DEFAULT_RULES.with_category(PACKING_KEYWORD, PACKING_CATEGORY)
    )
    assert report == LoadReport(
        processed=5,
        distinct_orders=1,
        stored_keys=0,
        inserted=1,
        skipped=4,
        excluded=2,
        duplicates=1,
        rejected=1,
        inserted_pct=20.0,
    )
    assert collect_sorted(targets.read(WORK_ITEMS), "product_code") == [("B",)]
    assert collect_sorted(
        targets.read(REJECTED_WORK), "line_seq", "unit_price", "reject_reason"
    ) == [(4, 1e9, "unit_price")]


def test_report_matches_reference_sql_and_sync_is_idempotent(
    spark, awkward_dir, targets
):
    erp = ParquetTables(spark, awkward_dir)
    first_report, _ = sync_work(erp, targets.adopt(erp))
    [summary] = run_reference_sql(awkward_dir, "work_load_summary").to_pylist()
    for metric, value in summary.items():
        assert getattr(first_report, metric) == float(value)

    before = targets.begin()
    second_report, seed_report = sync_work(erp, targets)
    assert (second_report.inserted, seed_report.inserted) == (0, 0)
    for table in (WORK_ITEMS, WORK_STATUS):
        assert targets.begin().folders(table) == before.folders(table)


def test_ids_stay_contiguous_when_order_closes_mid_run(tables, targets, monkeypatch):
    erp = tables(
        sales_orders=make_records("order_no status", (20000, "A"), (20001, "A")),
        order_lines=make_records(
            LINE_COLUMNS, (1, 20000, "P", 1, 1), (2, 20001, "P", 1, 1)
        ),
    )
    original_numbered_winners = work_load.numbered_winners

    def close_order_before_assigning_ids(*args):
        write_rows(
            Path(erp.path(SALES_ORDERS)),
            SALES_ORDERS,
            make_records("order_no status", (20000, "C"), (20001, "A")),
        )
        write_rows(
            Path(erp.path(ORDER_LINES)),
            ORDER_LINES,
            make_records(LINE_COLUMNS, (2, 20001, "P", 1, 1)),
        )
        return original_numbered_winners(*args)

    monkeypatch.setattr(work_load, "numbered_winners", close_order_before_assigning_ids)
    report, _ = sync_work(erp, targets)
    assert (report.inserted, report.duplicates) == (2, 0)
    assert collect_sorted(targets.read(WORK_ITEMS), "id", "order_no") == [
        (1, 20000),
        (2, 20001),
    ]


def test_load_into_catalog_tables_is_idempotent(spark, tables, tmp_path):
    erp = tables(
        sales_orders=make_records("order_no status", (20000, "A")),
        order_lines=make_records(LINE_COLUMNS, (1, 20000, "P", 3, 1)),
    )
    for _ in range(2):
        sync_work(erp, CatalogTargets(spark, str(tmp_path), "first_load"))
        assert collect_sorted(
            spark.table("first_load.work_items"), "id", "ordered_qty"
        ) == [(1, 3)]
        assert collect_sorted(
            spark.table("first_load.work_status"), "id", "to_produce_qty"
        ) == [(1, 3)]


def test_first_load_query_leaves_no_database_in_catalog(spark, empty_dir):
    databases_before = collect_sorted(spark.sql("SHOW DATABASES"))
    assert work_sync_first_load(spark, empty_dir).count() == 0
    assert collect_sorted(spark.sql("SHOW DATABASES")) == databases_before


def test_seeding_resets_both_quantities_if_either_is_null_and_preserves_other_columns(
    tables, targets
):
    source = tables(
        work_items=make_records(
            "id order_no ordered_qty", *[(item_id, 1, 10) for item_id in range(1, 5)]
        ),
        work_status=make_records(
            "id state produced_qty to_produce_qty notes",
            (2, None, 3, None, "a"),
            (3, "LISTO", None, 7, "b"),
            (4, "EN PROCESO", 3, 7, "c"),
            (9, None, None, None, "no item"),
        ),
    )
    report = seed_work_status(targets.adopt(source))
    assert (report.inserted, report.reset) == (1, 2)
    assert collect_sorted(
        targets.read(WORK_STATUS),
        "id",
        "state",
        "produced_qty",
        "to_produce_qty",
        "notes",
    ) == [
        (1, "PENDIENTE", 0, 10, None),
        (2, None, 0, 10, "a"),
        (3, "LISTO", 0, 10, "b"),
        (4, "EN PROCESO", 3, 7, "c"),
        (9, None, None, None, "no item"),
    ]


def test_refresh_is_idempotent(spark, small_dir, targets):
    erp = ParquetTables(spark, small_dir)
    assert (
        refresh_work_items(erp, targets.adopt(erp)).filter("action = 'updated'").count()
        > 0
    )
    assert refresh_work_items(erp, targets).filter("action = 'updated'").count() == 0
    assert collect_sorted(targets.read(WORK_STATUS)) == collect_sorted(
        erp.read(WORK_STATUS)
    )


@pytest.fixture
def aged(tables):
    due_dates = [
        "2024-02-28",
        "2024-02-29",
        None,
        "2024-02-30",
        "2020-01-01",
        "2020-01-01",
        "2020-01-01 08:00",
    ]
    return tables(
        work_items=make_records(
            "id order_no due_date",
            *[(item_id, 1, due) for item_id, due in enumerate(due_dates, start=1)]
        ),
        work_status=make_records(
            "id state",
            *[(item_id, "LISTO") for item_id in (1, 2, 3, 4, 99)],
            (5, "PENDIENTE"),
            (6, None)
        ),
        work_history=make_records(
            "history_id work_item_id",
            (1, 1),
            (1, 1),
            (2, 2),
            (3, 7),
            (4, None),
            (5, 99),
        ),
    )


def test_concurrent_jobs_cause_no_lost_updates(spark, medium_dir):
    items = concurrent_job_runs(spark, medium_dir).collect()
    assert any(item.posted_qty for item in items)
    assert not any(item.update_lost for item in items)
    assert not spark.streams.active
