"""Tests for reports on small tables, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from planwright.queries import backlog, bom, quality, shop_floor, work
from tests.support import approx_rows, make_records, collect_sorted

LINE_COLUMNS = "line_seq order_no product_code qty"
BOM_COLUMNS = "src_seq product_code material_code material_qty"
REPORT_COLUMNS = "history_id work_item_id event_ts state produced_qty"


def august_timestamp(day, hour=0):
    return datetime(2025, 8, day, hour)


def test_standard_time_review_covers_all_processes_with_non_negative_times(
    spark, tables
):
    timings = [("two", 10, 15), ("two", 30, 35), ("one", 5, 9)]
    timings += [("down", 10, 30), ("down", 20, 10), ("up", 1, 1), ("up", 2, 7)]
    source = tables(
        catalog_entries=make_records(
            "code kind",
            *[(code, "PROCESS") for code in ("two", "one", "down", "up", "none")],
        ),
        work_items=make_records(
            "id process_code",
            *[(item_id, row[0]) for item_id, row in enumerate(timings)],
        ),
        work_status=make_records(
            "id state produced_qty total_time",
            *[
                (item_id, "LISTO", units, Decimal(minutes))
                for item_id, (_, units, minutes) in enumerate(timings)
            ],
        ),
    )
    review_df = quality.standard_time_review(spark, source.folder)
    assert collect_sorted(
        review_df, "process_code", "item_count", "setup_minutes", "measured_seconds"
    ) == approx_rows(
        ("down", 2, 20.0, 0),
        ("none", 0, None, None),
        ("one", 1, None, None),
        ("two", 2, 5.0, 60.0),
        ("up", 2, 0, 180.0),
    )


def test_order_with_unknown_due_date_is_not_late(spark, tables):
    source = tables(
        work_items=make_records(
            "id order_no category due_date run_time",
            (1, 1, "X", "1970-01-01", 1),
            (2, 2, "X", "2025-09-02", 1),
        ),
        work_status=make_records(
            "id produced_qty to_produce_qty", (1, 0, 20), (2, 0, 30)
        ),
        work_history=make_records(
            REPORT_COLUMNS, (1, 1, august_timestamp(1), "EN PROCESO", 900)
        ),
    )
    assert collect_sorted(work.order_completion_forecast(spark, source.folder)) == [
        (1, 1, None, "X", 2, None),
        (2, 1, date(2025, 9, 2), "X", 5, 3),
    ]


def test_productivity_counts_completed_items_with_missing_times(spark, tables):
    source = tables(
        work_items=make_records(
            "id category run_time",
            (1, "X", 360),
            (2, "X", None),
            (3, "X", 360),
            (4, "X", 360),
            (5, "X", 1),
        ),
        work_status=make_records(
            "id state user_name produced_qty total_time",
            (1, "LISTO", "ana", 10, Decimal(30)),
            (2, "LISTO", "ana", 10, Decimal(600)),
            (3, "LISTO", "bo", 10, Decimal(90)),
            (4, "LISTO", "cy", 10, None),
            (5, "EN PROCESO", "cy", 10, Decimal(1)),
        ),
    )
    assert collect_sorted(
        shop_floor.operator_productivity(spark, source.folder)
    ) == approx_rows(
        ("X", "ana", 2, 1, 1, 0.5, 2),
        ("X", "bo", 1, 1, 1, 1.5, 2 / 3),
        ("X", "cy", 1, 0, None, None, None),
    )


@pytest.fixture
def boxes(tables):
    """Create orders and a BOM: two lids and a sheet per box, half a sheet per lid. Sheets are also sold directly."""
    return tables(
        sales_orders=make_records(
            "order_no status due_ts",
            (20000, "A", august_timestamp(6)),
            (20001, "A", august_timestamp(13)),
        ),
        order_lines=make_records(
            LINE_COLUMNS,
            (1, 20000, "box", 10),
            (2, 20000, "lid", 2),
            (3, 20000, "sheet", 4),
            (4, 20001, "sheet", 7),
        ),
        bom=make_records(
            BOM_COLUMNS,
            (1, "box", "lid", 2),
            (2, "box", "sheet", 1),
            (3, "lid", "sheet", 0.5),
        ),
    ).folder


def test_weekly_schedule_sums_to_gross_requirement(spark, boxes):
    assert collect_sorted(bom.weekly_material_schedule(spark, boxes)) == [
        ("sheet", date(2025, 8, 4), 25, 25),
        ("sheet", date(2025, 8, 11), 7, 32),
    ]
    assert ("sheet", 11, 21, 32, 2) in collect_sorted(
        bom.material_requirements(spark, boxes)
    )


def test_material_where_used_counts_distinct_orders(spark, boxes):
    assert collect_sorted(bom.material_where_used(spark, boxes)) == [
        ("lid", 1, 1, 1, 1),
        ("sheet", 2, 2, 2, 1),
    ]


def test_products_with_identical_material_sets_are_grouped(spark, tables):
    entries = [("A", "x"), ("A", "y"), ("B", "y"), ("B ", "x"), ("C", "x")]
    source = tables(
        bom=make_records(
            BOM_COLUMNS,
            *[(index, *entry, index) for index, entry in enumerate(entries)],
        )
    )
    assert collect_sorted(bom.identical_bom_groups(spark, source.folder)) == [
        ("A", "A", 2, 2),
        ("B", "A", 2, 2),
    ]


def test_credit_note_returns_order_to_backlog_in_later_month(spark, tables):
    source = tables(
        sales_orders=make_records(
            "order_no status order_ts", (1, "C", datetime(2025, 6, 30, 23))
        ),
        order_lines=make_records(LINE_COLUMNS, (1, 1, "P", 10)),
        billing_docs=make_records(
            "doc_no doc_type order_no doc_ts",
            (1, "F", 1, datetime(2025, 7, 1)),
            (2, "N", 1, august_timestamp(5)),
        ),
        billing_lines=make_records(
            "doc_no product_code billed_qty", (1, "P", 10), (2, "P", -3)
        ),
    )
    assert collect_sorted(
        backlog.month_end_backlog(spark, source.folder, first_day=date(2025, 5, 1))
    ) == [
        (date(2025, 5, 31), 0, 0, 0),
        (date(2025, 6, 30), 1, 1, 10),
        (date(2025, 7, 31), 0, 0, 0),
        (date(2025, 8, 31), 1, 1, 3),
    ]


@pytest.fixture
def reported(tables):
    """Create work history for one order: cutting completes, gluing completes, then cutting is reopened."""
    return tables(
        work_items=make_records("id order_no category", (1, 1, "cut"), (2, 1, "glue")),
        work_history=make_records(
            REPORT_COLUMNS,
            (1, 1, august_timestamp(27, 8), "EN PROCESO", 0),
            (2, 1, august_timestamp(28, 8), "LISTO", 10),
            (3, 2, august_timestamp(28, 14), "PAUSADO", 0),
            (4, 2, august_timestamp(30, 9), "LISTO", 10),
            *[(5, 1, august_timestamp(31, 9), "EN PROCESO", 2)] * 2,
        ),
    ).folder


def test_daily_wip_counts_items_from_start_to_completion_and_after_reopening(
    spark, reported
):
    assert collect_sorted(shop_floor.daily_work_in_progress(spark, reported)) == [
        (date(2025, 8, 27), "cut", 1, 0),
        (date(2025, 8, 28), "glue", 1, 1),
        (date(2025, 8, 29), "glue", 1, 1),
        (date(2025, 8, 31), "cut", 1, 0),
    ]


def test_rework_rates_count_duplicate_events_once(spark, reported):
    assert collect_sorted(shop_floor.rework_rates(spark, reported)) == [
        ("cut", "2025-08", 1, 1, 1, 2),
        ("glue", "2025-08", 1, 0, 0, 0),
    ]


def test_handoff_wait_time_spans_first_completion_to_next_start(spark, reported):
    assert collect_sorted(shop_floor.category_handoffs(spark, reported)) == [
        ("cut", "glue", 1, 0, 6)
    ]


def test_flags_stale_and_duplicate_orders(spark, tables):
    orders = [
        (20000, datetime(2024, 8, 1)),
        (20001, august_timestamp(1)),
        (20002, august_timestamp(3)),
        (20003, august_timestamp(4)),
    ]
    source = tables(
        sales_orders=make_records(
            "order_no order_ts status customer_code",
            *[(*order, "A", "C") for order in orders],
        ),
        order_lines=make_records(
            LINE_COLUMNS,
            (1, 20000, "P", 5),
            (2, 20001, "P", 5),
            (3, 20002, "P", 2),
            (4, 20002, "P", 3),
        ),
    )
    assert collect_sorted(quality.stale_open_orders(spark, source.folder)) == [
        (20000, "C", date(2024, 8, 1), 1, 5, "dormant"),
        (20003, "C", date(2025, 8, 4), 0, 0, "nothing_to_bill"),
    ]
    assert collect_sorted(quality.repeated_orders(spark, source.folder)) == [
        (20001, "C", 20000, 1, 365, False),
        (20002, "C", 20001, 1, 2, True),
    ]
