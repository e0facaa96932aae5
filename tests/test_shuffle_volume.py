"""Test that jobs shuffle only the rows they process, not every row they scan."""

import random
from datetime import date, datetime
from planwright.jobs.shop_floor import (
    build_produced_qty_edits,
    submit_edits,
    apply_pending_edits,
)
from planwright.jobs.work_sync import load_work_items, seed_work_status
from planwright.operators import constraints, joins
from planwright.plans.audits import find_constraint_violations
from planwright.plans.capacity import build_finite_schedule
from planwright.queries.cycles import work_sync_after_purge
from planwright.queries.work import work_sync_first_load
from planwright.schemas import ROUTING_SEQUENCE, WORK_ITEMS, WORK_SHIFTS, WORK_STATUS
from planwright.sources.catalog import CatalogTargets
from planwright.streaming.results import BatchLookup
from tests.support import (
    get_executed_plan,
    create_df,
    make_records,
    collect_sorted,
    count_shuffled_rows,
    settings,
    collect_stage_metrics,
)

NUM_ROWS = 2000
LINE_COLUMNS = "line_seq order_no product_code qty"
STATUS_COLUMNS = "id state produced_qty to_produce_qty"


def test_load_does_not_shuffle_steps_for_existing_keys(spark, tables, targets):
    orders = range(20000, 20200)
    categories = [
        "CALADO",
        "EMPLACADO",
        "ENCOLADO",
        "IMPRESION",
        "MULTIPLE",
        "PEGADO",
        "PLIZADO",
        "TROZADO",
    ]
    keys = [(order, category) for order in orders for category in categories]

    def measure_shuffle(routed_categories):
        erp = tables(
            sales_orders=make_records(
                "order_no status", *[(order, "A") for order in orders]
            ),
            order_lines=make_records(
                LINE_COLUMNS, *[(order, order, "P", 1) for order in orders]
            ),
            billing_docs=make_records("doc_no doc_type order_no", (1, "F", 20000)),
            billing_lines=make_records("doc_no product_code billed_qty", (1, "P", 0)),
            routings=make_records(
                "product_code process_code",
                *[("P", name) for name in routed_categories],
            ),
            catalog_entries=make_records(
                "code kind description",
                *[(name, "PROCESS", name) for name in categories],
            ),
            work_items=make_records(
                "id order_no category",
                *[(item_id, *key) for item_id, key in enumerate(keys)],
            ),
        )
        reports = []
        shuffled_rows = count_shuffled_rows(
            spark, lambda: reports.append(load_work_items(erp, targets.adopt(erp)))
        )
        assert (reports[0].inserted, reports[0].duplicates) == (
            0,
            len(orders) * len(routed_categories),
        )
        return shuffled_rows

    assert measure_shuffle(categories) - measure_shuffle(categories[:1]) < len(orders)


def test_scheduling_an_extra_day_does_not_shuffle_queued_items(spark, tables):
    queue = [(item_id, item_id, "CALADO", 60) for item_id in range(40_000)]

    def measure_shuffle(num_days):
        shifts = [("CALADO", datetime(2025, 9, 1 + day), 1) for day in range(num_days)]
        inputs = tables(
            work_items=make_records("id order_no category run_time", *queue),
            routing_sequence=make_records(
                "product_code process_code step_no", ("P", "R", 1)
            ),
            work_shifts=make_records("category start_ts work_minutes", *shifts),
        )
        items_df = inputs.read(WORK_ITEMS).selectExpr(
            "*", "'PENDIENTE' state", "0 produced_qty", "1 to_produce_qty"
        )

        def run_schedule():
            schedule_df = build_finite_schedule(
                items_df,
                inputs.read(ROUTING_SEQUENCE),
                inputs.read(WORK_SHIFTS),
                date(2025, 9, 1),
            )
            assert collect_sorted(schedule_df.dropna(subset="finish_date"), "id") == [
                (item_id,) for item_id in range(num_days)
            ]

        return count_shuffled_rows(spark, run_schedule)

    assert measure_shuffle(2) - measure_shuffle(1) < 20_000


def test_listing_reinserted_items_does_not_shuffle_other_items(spark, tables):
    items = [
        (item_id, 20000 + item_id, "OTRO", "2025-08-01" if item_id else "2020-01-01")
        for item_id in range(NUM_ROWS)
    ]
    inputs = tables(
        sales_orders=make_records("order_no status", (20000, "A")),
        order_lines=make_records(LINE_COLUMNS, (1, 20000, "P", 1)),
        work_items=make_records("id order_no category due_date", *items),
        work_status=make_records(
            STATUS_COLUMNS, *[(item_id, "LISTO", 1, 1) for item_id in range(NUM_ROWS)]
        ),
    )
    reinserted_df = work_sync_after_purge(spark, inputs.folder)
    assert count_shuffled_rows(spark, reinserted_df.collect) < NUM_ROWS / 10
    assert collect_sorted(reinserted_df, "id", "order_no", "state", "purged_id") == [
        (NUM_ROWS, 20000, "PENDIENTE", 0)
    ]


def test_posting_output_does_not_shuffle_finished_work(
    spark, tables, targets, tmp_path
):
    reports = [
        (item_id, item_id, datetime(2025, 8, 1), "EN PROCESO", 5)
        for item_id in range(NUM_ROWS)
    ]
    inputs = tables(
        work_status=make_records(
            STATUS_COLUMNS,
            *[
                (item_id, "LISTO" if item_id else "EN PROCESO", 1, 9)
                for item_id in range(NUM_ROWS)
            ],
        ),
        work_history=make_records(
            "history_id work_item_id event_ts state produced_qty", *reports
        ),
    )
    targets.adopt(inputs).compact(WORK_STATUS)

    def post_output():
        submit_edits(str(tmp_path / "inbox"), build_produced_qty_edits(inputs))
        apply_pending_edits(str(tmp_path / "inbox"), targets)

    assert count_shuffled_rows(spark, post_output) < NUM_ROWS / 10
    expected = [(item_id, 1 if item_id else 5) for item_id in range(NUM_ROWS)]
    assert collect_sorted(targets.read(WORK_STATUS), "id", "produced_qty") == expected


def test_seeding_does_not_shuffle_notes_of_complete_rows(spark, tables, targets):
    # Generate synthetic notes from random hex digits so they don't compress.
    notes = [random.Random(item_id).randbytes(500).hex() for item_id in range(NUM_ROWS)]
    inputs = tables(
        work_items=make_records("id", *[(item_id,) for item_id in range(NUM_ROWS)]),
        work_status=make_records(
            f"{STATUS_COLUMNS} notes",
            *[(item_id, "LISTO", 1, 1, note) for item_id, note in enumerate(notes)],
        ),
    )
    stages = collect_stage_metrics(
        spark, lambda: seed_work_status(targets.adopt(inputs))
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, notes)) / 10
    )
    assert collect_sorted(targets.read(WORK_STATUS), "id", "notes") == list(
        enumerate(notes)
    )


def test_batch_lookup_does_not_shuffle_unmatched_rows_in_key_range(spark):
    lookup = BatchLookup(
        create_df(spark, "id bigint", [(0,), (NUM_ROWS - 1,), (None,)]), "id"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: lookup.among(spark.range(NUM_ROWS)).collect()
        )
        < NUM_ROWS / 10
    )
    assert collect_sorted(lookup.among(spark.range(NUM_ROWS))) == [
        (0,),
        (NUM_ROWS - 1,),
    ]


def test_initial_load_does_not_shuffle_closed_orders(spark, tables):
    orders = range(20000, 20000 + NUM_ROWS)
    erp = tables(
        sales_orders=make_records(
            "order_no status",
            *[(order, "A" if order == 20000 else "C") for order in orders],
        ),
        order_lines=make_records(
            LINE_COLUMNS, *[(order, order, "P", 3) for order in orders]
        ),
        billing_docs=make_records(
            "doc_no doc_type order_no", *[(order, "F", order) for order in orders]
        ),
        billing_lines=make_records(
            "doc_no product_code billed_qty", *[(order, "P", 1) for order in orders]
        ),
    )

    def run_load():
        assert collect_sorted(
            work_sync_first_load(spark, erp.folder), "id", "order_no", "pending_qty"
        ) == [(1, 20000, 2)]

    assert count_shuffled_rows(spark, run_load) < NUM_ROWS / 10


def test_initial_load_colocates_items_by_order_and_writes_them_once(spark, tables):
    categories = [
        "CALADO",
        "EMPLACADO",
        "ENCOLADO",
        "IMPRESION",
        "MULTIPLE",
        "PEGADO",
        "PLIZADO",
        "TROZADO",
    ]
    # Generate synthetic notes from random hex digits so they don't compress.
    notes = {
        order: random.Random(order).randbytes(1000).hex()
        for order in range(20000, 20100)
    }
    erp = tables(
        sales_orders=make_records(
            "order_no status order_note",
            *[(order, "A", note) for order, note in notes.items()],
        ),
        order_lines=make_records(
            LINE_COLUMNS, *[(order, order, "P", 3) for order in notes]
        ),
        routings=make_records(
            "product_code process_code", *[("P", name) for name in categories]
        ),
        catalog_entries=make_records(
            "code kind description", *[(name, "PROCESS", name) for name in categories]
        ),
    )
    steps = [(category, note, 3) for note in notes.values() for category in categories]

    def run_load():
        loaded_rows = collect_sorted(
            work_sync_first_load(spark, erp.folder),
            "id",
            "category",
            "order_note",
            "to_produce_qty",
        )
        assert loaded_rows == [
            (item_id, *step) for item_id, step in enumerate(steps, start=1)
        ]

    stages = collect_stage_metrics(spark, run_load)
    note_bytes = sum(map(len, notes.values()))
    assert max(stage.shuffleWriteBytes() for stage in stages) < 2 * note_bytes
    rows_written_with_notes = sorted(
        stage.outputRecords()
        for stage in stages
        if stage.outputBytes() > note_bytes / 2
    )
    assert rows_written_with_notes == [len(notes), len(steps)]


def test_load_parallelism_scales_with_input_size(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    orders = range(20000, 20000 + NUM_ROWS)
    erp = tables(
        sales_orders=make_records(
            "order_no status", *[(order, "A") for order in orders]
        ),
        order_lines=make_records(
            LINE_COLUMNS, *[(order, order, "P", 3) for order in orders]
        ),
    )
    targets = CatalogTargets(spark, str(tmp_path), "large_load")
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            load_work_items(erp, targets)
        assert len(targets.read(WORK_ITEMS).inputFiles()) >= NUM_ROWS / 100
        assert collect_sorted(targets.read(WORK_ITEMS), "id", "order_no") == list(
            enumerate(orders, start=1)
        )
    finally:
        spark.sql("DROP DATABASE large_load CASCADE")


def test_audit_distributes_each_rule_across_tasks(spark, tables):
    inputs = tables(
        work_items=make_records(
            "id order_no", *[(item_id, item_id) for item_id in range(NUM_ROWS)]
        ),
        work_status=make_records("id", *[(item_id,) for item_id in range(1, NUM_ROWS)]),
        work_history=make_records(
            "history_id work_item_id",
            *[(item_id, item_id) for item_id in range(NUM_ROWS)],
        ),
    )

    def run_audit():
        assert collect_sorted(find_constraint_violations(inputs)) == [
            ("item_without_status", "0", "", 1)
        ]

    conf_prefix = "spark.sql.adaptive.coalescePartitions"
    with settings(
        spark,
        {
            f"{conf_prefix}.minPartitionSize": "1b",
            f"{conf_prefix}.minPartitionNum": "8",
        },
    ):
        stages = collect_stage_metrics(spark, run_audit)
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= NUM_ROWS / 2
    )


def test_orphan_check_does_not_broadcast_parent_keys(spark):
    orphans_df = constraints.find_orphaned_keys(
        spark.range(NUM_ROWS + 1), "orphan", "id", spark.range(NUM_ROWS), "id"
    )
    assert "Broadcast" not in get_executed_plan(orphans_df)
    assert collect_sorted(orphans_df, "rule", "key_1", "key_2", "row_count") == [
        ("orphan", str(NUM_ROWS), "", 1)
    ]
