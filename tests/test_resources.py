"""Test netting, release dates and scheduling against hand-computed values and pure-Python simulations."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from planwright.operators.ordered import MAX_UNSLICED_ROWS_CONF
from planwright.queries.supply import net_material_requirements, order_release_dates
from planwright.queries.work import finite_capacity_schedule
from tests.support import (
    approx_rows,
    make_records,
    collect_sorted,
    run_sql,
    settings,
    run_reference_sql,
)

# The edge-case dataset also exercises the large-table code path of every window operation.
DATASET_CASES = [("small_dir", {}), ("awkward_dir", {MAX_UNSLICED_ROWS_CONF: "0"})]


@pytest.fixture
def boxes(tables):
    """Three orders of ten boxes at two sheets per box, with 12 boxes and 20 sheets in stock and 20 sheets on order."""
    due_dates = [
        (20002, datetime(2025, 9, 1)),
        (20001, datetime(2025, 9, 9)),
        (20000, None),
    ]
    return tables(
        sales_orders=make_records(
            "order_no due_ts status", *[(*order, "A") for order in due_dates]
        ),
        order_lines=make_records(
            "line_seq order_no product_code qty",
            *[(order, order, "box", 10) for order, _ in due_dates],
        ),
        catalog_entries=make_records(
            "code kind description", ("sheet", "ITEM", "PLACA")
        ),
        bom=make_records(
            "src_seq product_code material_code material_qty", (1, "box", "sheet", 2)
        ),
        stock_lots=make_records(
            "lot_id item_code on_hand_qty",
            (1, "box ", 15),
            (2, "box", -3),
            (3, "sheet", 20),
        ),
        purchase_lines=make_records(
            "purchase_seq item_code status due_ts qty received_qty",
            (1, "sheet", "A", datetime(2025, 1, 1), 25, 5),
            (2, "sheet", "C", datetime(2025, 9, 5), 99, 0),
        ),
    ).folder


def test_material_demand_is_net_of_product_stock(spark, boxes):
    assert collect_sorted(net_material_requirements(spark, boxes)) == [
        ("box", 0, 30, 30, 12, 0, 18, 20001),
        ("sheet", 1, 0, 36, 20, 20, 0, None),
    ]


def test_allocates_sheets_by_due_date_and_expects_overdue_purchases_next_day(
    spark, boxes
):
    assert collect_sorted(order_release_dates(spark, boxes)) == [
        (20000, 1, 1, None, "sheet"),
        (20001, 1, 0, date(2025, 9, 1), "sheet"),
        (20002, 1, 0, date(2025, 8, 31), "sheet"),
    ]


def compute_expected_net_requirements(data_dir):
    levels = sorted(
        collect_sorted(
            run_reference_sql(data_dir, "material_requirements"),
            "planning_level",
            "code",
        )
    )
    materials = defaultdict(list)
    stock = Counter()
    on_order = Counter()
    orders = defaultdict(Counter)
    for product, material, qty in collect_sorted(
        run_reference_sql(data_dir, "acyclic_links")
    ):
        materials[product].append((material, max(qty, 0)))
    for code, in_stock, _, qty in collect_sorted(
        run_reference_sql(data_dir, "supply_lines")
    ):
        (stock if in_stock else on_order)[code] += qty
    for line in run_reference_sql(data_dir, "open_order_backlog").to_pylist():
        orders[line["due_ts"] or datetime.max, line["order_no"]][
            line["product_code"]
        ] += line["pending_qty"]

    direct_demand = Counter()
    net_demand = Counter()
    first_shortage_order = {}
    for (_, order_no), order_demand in sorted(orders.items()):
        direct_demand.update(order_demand)
        gross_demand = direct_demand.copy()
        for _, code in levels:
            if gross_demand[code] - stock[code] - on_order[code] > 1e-6:
                net_demand[code] = gross_demand[code] - stock[code] - on_order[code]
                first_shortage_order.setdefault(code, order_no)
                gross_demand.update(
                    {
                        material: net_demand[code] * qty
                        for material, qty in materials[code]
                    }
                )
    return sorted(
        (
            code,
            level,
            direct_demand[code],
            gross_demand[code],
            stock[code],
            on_order[code],
            net_demand[code],
            first_shortage_order.get(code),
        )
        for level, code in levels
    )


@pytest.mark.parametrize("folder, changed", DATASET_CASES)
def test_batch_netting_matches_incremental_netting(spark, request, folder, changed):
    data_dir = request.getfixturevalue(folder)
    with settings(spark, changed):
        actual = collect_sorted(net_material_requirements(spark, data_dir))
    assert actual == approx_rows(*compute_expected_net_requirements(data_dir))


def simulate_schedule(data_dir, run_date):
    trimmed_codes_sql = "rtrim(product_code, ' '), rtrim(process_code, ' ')"
    routing_sequence = run_sql(
        data_dir, f"SELECT {trimmed_codes_sql}, step_no FROM routing_sequence"
    )
    step_numbers = {
        row[:2]: row[2]
        for row in reversed(collect_sorted(routing_sequence))
        if None not in row
    }
    items_by_id = {
        item["id"]: item
        for item in run_reference_sql(data_dir, "work_sync").to_pylist()
    }
    queue = []
    routes = defaultdict(list)
    capacity = defaultdict(Counter)
    for entry in sorted(
        run_reference_sql(data_dir, "work_queue").to_pylist(),
        key=lambda entry: entry["queue_position"],
    ):
        item = (
            items_by_id[entry["id"]]
            | entry
            | {"to_go": entry["work_seconds"], "start": None, "finish": None}
        )
        product, process = (
            item[column] and item[column].rstrip(" ")
            for column in ("product_code", "process_code")
        )
        item["step_no"], item["route"] = step_numbers.get((product, process)), []
        if item["step_no"] is not None:
            item["route"] = routes[item["order_no"], product]
            item["route"].append(item)
        queue.append(item)
    for _, category, start, minutes in collect_sorted(
        run_sql(data_dir, "FROM work_shifts WHERE work_minutes > 0")
    ):
        if start and start.date() > run_date:
            capacity[start.date()][category] += 60 * minutes

    for day, available_seconds in sorted(capacity.items()):
        used_seconds = Counter()
        unfinished = [item for item in queue if not item["finish"]]
        for item in [
            it
            for it in unfinished
            if all(
                step["finish"] or step["step_no"] >= it["step_no"]
                for step in it["route"]
            )
        ]:
            category = item["category"]
            if used_seconds[category] < available_seconds[category]:
                item["start"] = item["start"] or (day, used_seconds[category])
                allocated_seconds = min(
                    item["to_go"], available_seconds[category] - used_seconds[category]
                )
                used_seconds[category] += allocated_seconds
                item["to_go"] -= allocated_seconds
                item["finish"] = (
                    None if item["to_go"] else (day, used_seconds[category])
                )
    output_columns = ("id", "order_no", "category", "step_no", "work_seconds")
    unscheduled = (None, None)
    return sorted(
        (
            *map(item.get, output_columns),
            *(item["start"] or unscheduled),
            *(item["finish"] or unscheduled),
        )
        for item in queue
    )
