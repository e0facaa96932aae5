"""Test order and billing reports against hand-computed results for five synthetic orders."""

from datetime import date, datetime
from math import nan

import pytest

from planwright.queries import backlog, quality, recipes
from tests.support import approx_rows, make_records, collect_sorted


def day(month, day_of_month):
    return datetime(2025, month, day_of_month)


@pytest.fixture(scope="module")
def result_of(run_on_rows):
    """Query results for a backlog of line 2 (18 boxes), line 3 (5 lids), line 4 (7 units, null product) and line 6 (4 boxes)."""
    return run_on_rows(
        backlog.billed_quantities,
        backlog.billing_line_allocation,
        backlog.order_billing_status,
        backlog.shared_document_numbers,
        backlog.product_abc_classes,
        backlog.invoice_lead_time,
        backlog.backlog_aging,
        backlog.routing_step_categories,
        backlog.pending_order_profile,
        backlog.category_weekly_load,
        quality.order_price_outliers,
        quality.duplicate_customer_backlog,
        quality.backlog_master_data_gaps,
        quality.source_reference_audit,
        recipes.sheet_demand,
        sales_orders=make_records(
            "order_no status order_ts due_ts customer_code",
            (20001, "A", day(6, 2), day(8, 1), "C1 "),
            (20002, "A", day(6, 10), day(7, 31), "C2"),
            (20003, "A", day(7, 1), None, None),
            (20004, "C", day(6, 20), day(6, 21), "C1"),
            (20005, "A", None, day(8, 31), "C3"),
        ),
        order_lines=make_records(
            "line_seq order_no product_code qty unit_price",
            (1, 20001, "BOX", 10, 2),
            (2, 20001, "BOX ", 30, 2),
            (3, 20002, "LID", 5, None),
            (4, 20003, None, 7, 1),
            (5, 20004, "BOX", 68, 2),
            (6, 20005, "BOX", 4, 11),
            (7, 20004, "BOX", nan, 0.3),
            (8, 20004, "TRAY", 3, 100),
        ),
        billing_docs=make_records(
            "doc_no doc_type order_no doc_ts",
            (1, "F", 20001, day(6, 12)),
            (2, "N", 20001, day(6, 5)),
            (3, "F", 20004, day(6, 22)),
            (3, "G", 20002, day(6, 11)),
            (4, "F", 20002, day(6, 1)),
            (5, "F", 99, None),
        ),
        billing_lines=make_records(
            "doc_no product_code billed_qty",
            (1, "BOX", 15),
            (2, "BOX ", -3),
            (3, "BOX", 68),
            (3, "TRAY", 16),
            (5, "LID", 4),
            (5, "CAP", nan),
        ),
        customers=make_records(
            "customer_code customer_name",
            ("C1", "Cartón, S.A."),
            ("C2", "CARTON SA"),
            ("C3", "Otra"),
        ),
        catalog_entries=make_records(
            "code kind description run_time",
            ("P1", "PROCESS", "troquelado e impresión", 360),
            ("P2", "PROCESS", "Embalar troquelado", None),
            ("BOX", "ITEM", "Caja", None),
            ("SHEET", "ITEM", "Placa", None),
        ),
        routings=make_records(
            "product_code process_code",
            ("BOX", "P1"),
            ("BOX", "P1"),
            ("BOX", "P2 "),
            ("TRAY", "P9"),
        ),
        bom=make_records(
            "src_seq product_code material_code material_qty", (1, "BOX", "SHEET", 0.5)
        ),
    )


def test_sums_signed_invoice_and_note_quantities(result_of):
    assert collect_sorted(result_of(backlog.billed_quantities)) == [
        (99, "CAP", None, 1),
        (99, "LID", 4, 1),
        (20001, "BOX", 12, 2),
        (20004, "BOX", 68, 1),
        (20004, "TRAY", 16, 1),
    ]


def test_allocates_billed_quantity_to_oldest_line_first(result_of):
    allocation = collect_sorted(
        result_of(backlog.billing_line_allocation),
        "line_seq",
        "allocated_qty",
        "pending_qty",
    )
    assert allocation == [
        (1, 10, 0),
        (2, 2, 28),
        (3, 0, 5),
        (5, 68, 0),
        (6, 0, 4),
        (8, 3, 0),
    ]


def test_billing_status_covers_all_ordered_or_billed_products(result_of):
    assert collect_sorted(result_of(backlog.order_billing_status)) == [
        (99, "CAP", 0, 0, 0, "not_ordered"),
        (99, "LID", 0, 4, -4, "not_ordered"),
        (20001, "BOX", 40, 12, 28, "partly_billed"),
        (20002, "LID", 5, 0, 5, "unbilled"),
        (20004, "BOX", 68, 68, 0, "complete"),
        (20004, "TRAY", 3, 16, -13, "over_billed"),
        (20005, "BOX", 4, 0, 4, "unbilled"),
    ]


def test_reports_document_number_shared_with_non_billable_document(result_of):
    assert collect_sorted(result_of(backlog.shared_document_numbers)) == [
        (3, 2, 1, "F,G", 1, 2, 84)
    ]


def test_class_b_starts_at_exactly_80_percent_cumulative_share(result_of):
    assert collect_sorted(result_of(backlog.product_abc_classes)) == approx_rows(
        ("BOX", 80, 1, 0.8, "A"), ("LID", 4, 3, 1.0, "C"), ("TRAY", 16, 2, 0.96, "B")
    )


def test_lead_times_ignore_notes_and_invoices_older_than_the_order(result_of):
    assert collect_sorted(result_of(backlog.invoice_lead_time)) == approx_rows(
        ("2025-06", 3, 2, 1, 6.0, 9.2), ("2025-07", 1, 0, 0, None, None)
    )


def test_aging_bucket_upper_bounds_are_inclusive(result_of):
    assert collect_sorted(result_of(backlog.backlog_aging)) == [
        ("", "no_date", 1, 1, 7, 7),
        ("C1", "days_1_30", 1, 1, 18, 36),
        ("C2", "days_31_90", 1, 1, 5, 0),
        ("C3", "not_due", 1, 1, 4, 44),
    ]


def test_keyword_precedence_determines_category(result_of):
    assert collect_sorted(
        result_of(backlog.routing_step_categories),
        "product_code",
        "process_code",
        "category",
    ) == [
        ("BOX", "P1", "IMPRESION"),
        ("BOX", "P1", "IMPRESION"),
        ("BOX", "P2", "OTRO"),
        ("TRAY", "P9", "OTRO"),
    ]


def test_order_profile_counts_duplicate_steps_and_unrouted_lines(result_of):
    assert collect_sorted(result_of(backlog.pending_order_profile)) == [
        (20001, 1, 1, 3, 2),
        (20002, 1, 1, 1, 1),
        (20003, 1, 1, 1, 1),
        (20005, 1, 1, 3, 2),
    ]


def test_load_accumulates_over_weeks_starting_on_monday(result_of):
    assert collect_sorted(result_of(backlog.category_weekly_load)) == approx_rows(
        ("IMPRESION", date(2025, 7, 28), 2, 1, 0, 3.6, 3.6),
        ("IMPRESION", date(2025, 8, 25), 2, 1, 0, 0.8, 4.4),
        ("OTRO", date(1969, 12, 29), 1, 1, 1, 0, 0),
        ("OTRO", date(2025, 7, 28), 2, 2, 2, 0, 0),
        ("OTRO", date(2025, 8, 25), 1, 1, 1, 0, 0),
    )


def test_flags_price_outliers_beyond_factor_of_five_from_median(result_of):
    assert collect_sorted(result_of(quality.order_price_outliers)) == [
        (6, 20005, "BOX", 11, 2, 5, "high"),
        (7, 20004, "BOX", 0.3, 2, 5, "low"),
    ]


def test_customer_deduplication_ignores_accents_and_punctuation(result_of):
    assert collect_sorted(result_of(quality.duplicate_customer_backlog)) == [
        ("cartonsa", "C1", 2, 2, 23)
    ]


def test_reports_master_data_gaps_only_for_pending_products(result_of):
    assert collect_sorted(result_of(quality.backlog_master_data_gaps)) == [
        ("LID", False, False, False, 1, 5, day(7, 31))
    ]


def test_counts_null_and_orphaned_foreign_keys_separately(result_of):
    assert collect_sorted(result_of(quality.source_reference_audit)) == [
        ("billing_docs.order_no", 6, 0, 1, 1),
        ("billing_lines.doc_no", 6, 0, 0, 0),
        ("bom.material_code", 1, 0, 0, 0),
        ("bom.product_code", 1, 0, 0, 0),
        ("order_lines.order_no", 8, 0, 0, 0),
        ("order_lines.product_code", 8, 1, 2, 2),
        ("routings.process_code", 4, 0, 1, 1),
        ("routings.product_code", 4, 0, 1, 1),
        ("sales_orders.customer_code", 5, 1, 0, 0),
    ]


def test_sheet_demand_covers_pending_lines_with_a_recipe(result_of):
    assert collect_sorted(result_of(recipes.sheet_demand)) == [
        ("SHEET", "2025-08", 11, 2, 2, 0)
    ]
