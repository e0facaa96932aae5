"""Test work list reports and job dry runs against hand-computed results for five existing items."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from planwright.queries import cycles, quality, retention, shop_floor, work
from tests.support import approx_rows, make_records, collect_sorted


def day(month, day_of_month):
    return datetime(2025, month, day_of_month)


@pytest.fixture(scope="module")
def result_of(run_on_rows):
    """Query results for tables where a sync inserts line 1's packing step as ID 8, since an orphaned status row has ID 7."""
    return run_on_rows(
        cycles.sync_cycle,
        cycles.sync_cycle_restart,
        cycles.work_sync_after_purge,
        work.work_load_outcomes,
        work.packing_step_exclusion,
        work.status_seed_merge,
        work.work_item_refresh,
        work.untracked_pending_products,
        work.work_queue,
        retention.purge_preview,
        retention.purge_archive,
        quality.target_constraint_audit,
        quality.work_item_drift,
        shop_floor.status_history_mismatch,
        shop_floor.order_progress,
        shop_floor.sheet_usage_variance,
        shop_floor.on_time_completion,
        shop_floor.work_state_intervals,
        sales_orders=make_records(
            "order_no status due_ts",
            (20001, "A", day(9, 10)),
            (20002, "A", day(1, 15)),
            (20003, "C", day(2, 28)),
        ),
        order_lines=make_records(
            "line_seq order_no product_code qty",
            (1, 20001, "BOX", 10),
            (2, 20001, "LID", 5),
            (3, 20002, "LID", 8),
            (4, 20003, "LID", 6),
            (5, 20001, "BIG", 3e9),
        ),
        routings=make_records(
            "product_code process_code",
            ("BOX", "PRINT"),
            ("BOX", "PACK"),
            ("LID", "PRINT"),
            ("BIG", "PACK"),
        ),
        catalog_entries=make_records(
            "code kind description run_time",
            ("PRINT", "PROCESS", "Impresión", 2),
            ("PACK", "PROCESS", "Embalado", 1),
        ),
        work_items=make_records(
            "id order_no category product_code due_date ordered_qty run_time",
            (1, 20001, "IMPRESION", "BOX", "2025-08-20", 9, 2),
            (2, 20002, "IMPRESION", "LID", "2025-01-15", 8, 2),
            (3, 20003, "IMPRESION", "LID", "2025-02-28", 6, 2),
            (4, 20003, "IMPRESION", "CAP", "2025-02-27", 4, 2),
            (5, 20009, "PEGADO", "BOX", "2025-02-30", 3, None),
        ),
        work_status=make_records(
            "id state produced_qty to_produce_qty sheet sheets_used",
            (1, "EN PROCESO", 4, 9, "S1 ", 3),
            (2, "LISTO", 8, 8, "S1", 5),
            (3, "LISTO", 6, 6, None, None),
            (5, "PAUSADO", 2, None, None, None),
            (7, "PENDIENTE", 0, 1, None, None),
        ),
        work_history=make_records(
            "history_id work_item_id event_ts state produced_qty",
            (1, 1, day(8, 1), "EN PROCESO", 1),
            (2, 1, day(8, 2), "EN PROCESO", 3),
            (3, 1, day(8, 3), "PAUSADO", None),
            (4, 2, day(1, 18), "LISTO", 8),
            (4, 2, day(1, 18), "LISTO", 8),
            (5, 3, day(2, 28), "LISTO", 5),
            (6, None, day(8, 1), "LISTO", 1),
        ),
        recipes=make_records(
            "product_code material_code material_qty", ("BOX", "S1", Decimal("0.5"))
        ),
    )


def test_sync_cycle_row_counts_reconcile(result_of):
    assert collect_sorted(result_of(cycles.sync_cycle)) == [
        ("recipes", 1, 0, 0, 0, 1),
        ("work_history", 7, 0, 0, 2, 5),
        ("work_items", 5, 1, 0, 1, 5),
        ("work_status", 5, 2, 1, 1, 6),
    ]


def test_restarted_cycle_seeds_expired_item_before_purging(result_of):
    assert collect_sorted(
        result_of(cycles.sync_cycle_restart),
        "id",
        "state",
        "to_produce_qty",
        "history_rows",
    ) == [
        (1, "EN PROCESO", 9, 3),
        (3, "LISTO", 6, 1),
        (4, "PENDIENTE", 4, 0),
        (5, "PAUSADO", 3, 0),
        (8, "PENDIENTE", 10, 0),
    ]


def test_purged_unbilled_item_is_reinserted_with_new_id(result_of):
    reinserted_rows = collect_sorted(result_of(cycles.work_sync_after_purge))
    assert reinserted_rows == [
        (9, 20002, "IMPRESION", "LID", "2025-01-15", "PENDIENTE", 0, 8, 2)
    ]


def test_rejected_step_does_not_block_next_step_with_same_key(result_of):
    assert collect_sorted(
        result_of(work.work_load_outcomes), "line_seq", "category", "outcome"
    ) == [
        (1, "IMPRESION", "duplicate"),
        (1, "OTRO", "inserted"),
        (2, "IMPRESION", "duplicate"),
        (3, "IMPRESION", "duplicate"),
        (5, "OTRO", "rejected"),
    ]


def test_dry_run_excludes_valid_and_invalid_packing_steps(result_of):
    assert collect_sorted(result_of(work.packing_step_exclusion)) == [
        ("EMBALADO", "excluded", 0, 2),
        ("IMPRESION", "duplicate", 3, 3),
        ("OTRO", "inserted", 1, 0),
        ("OTRO", "rejected", 1, 0),
    ]


def test_seeding_adds_missing_status_rows_and_resets_incomplete_ones(result_of):
    assert collect_sorted(
        result_of(work.status_seed_merge),
        "id",
        "state",
        "produced_qty",
        "to_produce_qty",
        "action",
    ) == [
        (1, "EN PROCESO", 4, 9, "unchanged"),
        (2, "LISTO", 8, 8, "unchanged"),
        (3, "LISTO", 6, 6, "unchanged"),
        (4, "PENDIENTE", 0, 4, "insert"),
        (5, "PAUSADO", 0, 3, "reset"),
        (7, "PENDIENTE", 0, 1, "unchanged"),
    ]


def test_only_unfinished_items_with_a_pending_step_are_refreshed(result_of):
    assert collect_sorted(
        result_of(work.work_item_refresh), "id", "due_date", "ordered_qty", "action"
    ) == [
        (1, "2025-09-10", 10, "updated"),
        (2, "2025-01-15", 8, "done"),
        (3, "2025-02-28", 6, "done"),
        (4, "2025-02-27", 4, "unmatched"),
        (5, "2025-02-30", 3, "unmatched"),
    ]


def test_untracked_product_references_item_with_same_key(result_of):
    assert collect_sorted(result_of(work.untracked_pending_products)) == [
        (20001, "IMPRESION", "LID", 1, 5, 1),
        (20001, "OTRO", "BIG", 1, 3e9, 8),
    ]


def test_queue_orders_unfinished_items_by_due_date_per_category(result_of):
    assert collect_sorted(result_of(work.work_queue)) == [
        (1, "IMPRESION", date(2025, 8, 20), 5, 10, 2, 8),
        (4, "IMPRESION", date(2025, 2, 27), 4, 8, 1, 0),
        (5, "PEGADO", None, 3, 0, 1, 0),
        (8, "OTRO", date(2025, 9, 10), 10, 10, 1, 0),
    ]


def test_purge_retains_item_due_on_cutoff_date(result_of):
    assert collect_sorted(result_of(retention.purge_preview)) == [
        (1, date(2025, 8, 20), "keep_recent", 3),
        (2, date(2025, 1, 15), "purge_done", 2),
        (3, date(2025, 2, 28), "keep_recent", 1),
        (4, date(2025, 2, 27), "purge_untracked", 0),
        (5, None, "keep_bad_date", 0),
    ]


def test_purged_rows_are_archived_by_item_due_month(result_of):
    assert collect_sorted(result_of(retention.purge_archive)) == [
        ("work_history", "2025-01", 2, 1),
        ("work_items", "2025-01", 1, 1),
        ("work_items", "2025-02", 1, 1),
        ("work_status", "2025-01", 1, 1),
    ]


def test_audit_reports_each_constraint_violation_with_its_key(result_of):
    assert collect_sorted(result_of(quality.target_constraint_audit)) == [
        ("history_id_repeated", "4", "", 2),
        ("history_without_item", "", "", 1),
        ("item_bad_date", "5", "", 1),
        ("item_key_repeated", "20003", "IMPRESION", 2),
        ("item_without_status", "4", "", 1),
        ("status_without_item", "7", "", 1),
    ]


def test_missing_order_suppresses_other_drift_findings(result_of):
    assert collect_sorted(result_of(quality.work_item_drift), "id", "finding") == [
        (1, "due_date_changed"),
        (1, "quantity_changed"),
        (3, "order_not_open"),
        (4, "due_date_changed"),
        (4, "line_missing"),
        (4, "order_not_open"),
        (5, "order_missing"),
    ]


def test_duplicate_report_does_not_cause_mismatch(result_of):
    assert collect_sorted(result_of(shop_floor.status_history_mismatch)) == [
        (1, "EN PROCESO", "PAUSADO", 4, 4, True, False),
        (3, "LISTO", "LISTO", 6, 5, False, True),
        (5, "PAUSADO", "PENDIENTE", 2, 0, True, True),
    ]


def test_progress_falls_back_to_the_ordered_quantity(result_of):
    assert collect_sorted(result_of(shop_floor.order_progress)) == approx_rows(
        (20001, 1, 0, 0, 9, 4, 4 / 9, "IMPRESION"),
        (20002, 1, 1, 0, 8, 8, 1.0, ""),
        (20003, 2, 1, 1, 10, 6, 0.6, "IMPRESION"),
        (20009, 1, 0, 0, 3, 2, 2 / 3, "PEGADO"),
    )


def test_sheets_not_in_recipe_are_not_counted_as_waste(result_of):
    assert collect_sorted(result_of(shop_floor.sheet_usage_variance)) == [
        ("S1", 2, 1, 3, 2, 1.5)
    ]


def test_completion_on_due_date_counts_as_on_time(result_of):
    assert collect_sorted(result_of(shop_floor.on_time_completion)) == [
        ("category", "IMPRESION", "ALL", 4, 2, 1, 0.25, 3),
        ("detail", "IMPRESION", "2025-01", 1, 1, 0, 0, 3),
        ("detail", "IMPRESION", "2025-02", 2, 1, 1, 0.5, None),
        ("detail", "IMPRESION", "2025-08", 1, 0, 0, 0, None),
        ("total", "ALL", "ALL", 4, 2, 1, 0.25, 3),
    ]


def test_consecutive_reports_with_same_state_merge_into_one_interval(result_of):
    assert collect_sorted(result_of(shop_floor.work_state_intervals)) == [
        (1, 1, "EN PROCESO", day(8, 1), day(8, 3), 2, 4),
        (1, 2, "PAUSADO", day(8, 3), None, 1, 0),
        (2, 1, "LISTO", day(1, 18), None, 1, 8),
        (3, 1, "LISTO", day(2, 28), None, 1, 5),
    ]
