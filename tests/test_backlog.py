"""Tests for the business rules that determine the order backlog."""

from planwright.plans.backlog import open_order_backlog, pending_work
from planwright.queries import backlog
from planwright.rules import Rules
from tests.support import make_records, collect_sorted

LINE_COLUMNS = "line_seq order_no product_code qty"


def test_invoices_net_of_credit_notes_apply_to_each_matching_order_line(tables):
    erp = tables(
        sales_orders=make_records("order_no status", (20000, "A")),
        order_lines=make_records(
            LINE_COLUMNS,
            (1, 20000, "unbilled", 10),
            (2, 20000, "credited ", 10),
            (3, 20000, "billed", 10),
            (4, 20000, "twice", 5),
            (5, 20000, "twice", 8),
            (6, 20000, None, 1),
        ),
        billing_docs=make_records(
            "doc_no doc_type order_no",
            (1, "F", 20000),
            (2, "N", 20000),
            (3, "S", 20000),
        ),
        billing_lines=make_records(
            "doc_no product_code billed_qty",
            (1, "credited", 10),
            (2, "credited  ", -3),
            (3, "credited", 5),
            (1, "billed", 12),
            (1, "twice", 6),
            (1, None, 1),
        ),
    )
    assert collect_sorted(
        open_order_backlog(erp), "line_seq", "billed_qty", "pending_qty"
    ) == [
        (1, None, 10),
        (2, 7, 3),
        (5, 6, 2),
        (6, None, 1),
    ]


def test_rules_control_order_filtering_and_categories(tables):
    order_numbers = [13214, 13215, 13388, 20000, 20001]
    erp = tables(
        sales_orders=make_records("order_no status", *zip(order_numbers, "AAAP")),
        order_lines=make_records(
            LINE_COLUMNS, *[(order_no, order_no, "P", 1) for order_no in order_numbers]
        ),
        routings=make_records("product_code process_code", ("P", "R")),
        catalog_entries=make_records(
            "code kind description", ("R", "PROCESS", "Barnizar")
        ),
    )

    def collect_pending(**overrides):
        return collect_sorted(
            pending_work(erp, Rules(**overrides)), "order_no", "category"
        )

    assert collect_pending() == [(13215, "OTRO")]
    assert collect_pending(first_order=0, excluded_orders=()) == [
        (13214, "OTRO"),
        (13215, "OTRO"),
        (13388, "OTRO"),
    ]
    assert collect_pending(open_status="P", step_keywords=[("BARNI", "BARNIZADO")]) == [
        (20000, "BARNIZADO")
    ]


def test_pending_work_is_sorted_with_nulls_first(spark, awkward_dir):
    result = (
        backlog.pending_work(spark, awkward_dir)
        .toArrow()
        .select(["order_no", "product_code", "process_code"])
    )
    assert [tuple(row.values()) for row in result.to_pylist()] == collect_sorted(result)
