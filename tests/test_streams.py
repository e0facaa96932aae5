"""Test streaming jobs with out-of-order rows, a mid-stream failure and a redelivered micro-batch."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from planwright.functions.text import strip
from planwright.plans.work_load import build_work_list
from planwright.queries import streams
from planwright.schemas import (
    BIGINT,
    BILLING_DOCS,
    BILLING_LINES,
    BOM,
    ORDER_LINES,
    RECIPES,
    SALES_ORDERS,
    WORK_HISTORY,
    WORK_ITEMS,
)
from planwright.sources.folders import FolderTargets, PartitionSpec
from planwright.sources.parquet import ParquetTables, stream_parquet
from planwright.streaming import billing, shop_floor, syncs
from planwright.streaming.replay import replay_as_stream
from planwright.streaming.results import MergeOnReadTable, BatchLookup
from planwright.streaming.runner import AVAILABLE_NOW
from tests.support import (
    assert_df_equal,
    create_df,
    make_records,
    collect_sorted,
    count_scanned_rows,
    run_reference_sql,
    write_rows,
)


class FailAfterCommitTargets(FolderTargets):
    """Targets that fail after committing the second micro-batch, before Spark marks it complete in the checkpoint."""

    def publish(self, version, entries):
        published = super().publish(version, entries)
        if any("last_batch" in name and value == 1 for name, value in entries.items()):
            raise OSError("power cut")
        return published


@pytest.fixture
def given(spark, awkward_dir):
    return ParquetTables(spark, awkward_dir)


@pytest.fixture
def shuffled(spark, given, tmp_path):
    """Return a function that streams a table's rows in random order across three micro-batches."""

    def create_stream(table):
        rows = given.read(table).toArrow().to_pylist()
        random.Random(2).shuffle(rows)
        for batch_index in range(3):
            write_rows(
                tmp_path / table.name / f"{batch_index}.parquet",
                table,
                rows[batch_index::3],
            )
        return stream_parquet(
            spark, str(tmp_path / table.name), table, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_with_a_crash(spark, targets, tmp_path):
    def run(job, *inputs):
        checkpoint = str(tmp_path / "checkpoint")
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(
                *inputs,
                FailAfterCommitTargets(spark, targets.root),
                checkpoint,
                AVAILABLE_NOW,
            ).awaitTermination()
        restarted_query = job(*inputs, targets, checkpoint, AVAILABLE_NOW)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


def assert_matches_batch_load(actual_df, data_dir):
    """Assert that existing items are unchanged and each new key has one item, with a new ID and a valid step for that key."""
    items = actual_df.toArrow().to_pandas()
    expected = run_reference_sql(data_dir, "work_sync").to_pandas()[actual_df.columns]
    existing_items, new_items = (
        items[items.is_new == flag].sort_values("id", ignore_index=True)
        for flag in (False, True)
    )
    assert existing_items.equals(
        expected[~expected.is_new].sort_values("id", ignore_index=True)
    )
    expected = expected[expected.is_new]
    assert sorted(zip(new_items.order_no, new_items.category)) == sorted(
        zip(expected.order_no, expected.category)
    )
    assert list(new_items.id) == sorted(expected.id)
    assert set(zip(new_items.state, new_items.produced_qty)) == {("PENDIENTE", 0)}
    step_columns = ["order_no", "category", "product_code", "ordered_qty"]
    steps = collect_sorted(
        run_reference_sql(data_dir, "work_row_validation"),
        *step_columns,
        "reject_reason",
    )
    assert {
        (*item, None) for item in new_items[step_columns].itertuples(index=False)
    } <= set(steps)


def test_work_items(given, shuffled, run_with_a_crash, targets, awkward_dir):
    targets.adopt(given)
    run_with_a_crash(syncs.stream_work_items, shuffled(ORDER_LINES), given)
    assert_matches_batch_load(
        build_work_list(targets, given.read(WORK_ITEMS)), awkward_dir
    )


def test_work_items_from_sample_tables(spark, small_dir):
    assert_matches_batch_load(streams.work_sync_stream(spark, small_dir), small_dir)


def test_backlog(given, shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(billing.stream_backlog, shuffled(BILLING_LINES), given)
    assert_df_equal(
        billing.get_current_backlog(targets).drop("ordered_qty"),
        run_reference_sql(awkward_dir, "backlog_billing_stream"),
    )


def test_invoice_matches(shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(
        billing.stream_invoice_matches, shuffled(SALES_ORDERS), shuffled(BILLING_DOCS)
    )
    assert_df_equal(
        billing.invoiced_orders(targets),
        run_reference_sql(awkward_dir, "order_invoice_stream"),
    )
    assert (
        targets.read(billing.PENDING_INVOICES)
        .join(targets.read(billing.ARRIVED_ORDERS), "order_no")
        .isEmpty()
    )


def test_report_ingest(given, shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(shop_floor.stream_report_ingest, shuffled(WORK_HISTORY), given)
    assert_df_equal(
        shop_floor.read_ingested_reports(targets),
        run_reference_sql(awkward_dir, "work_history_ingest_stream"),
    )


def test_live_status(shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(shop_floor.stream_live_status, shuffled(WORK_HISTORY))
    assert_df_equal(
        shop_floor.live_status(targets),
        run_reference_sql(awkward_dir, "work_status_stream"),
    )


def test_hourly_output(given, shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(shop_floor.stream_hourly_output, shuffled(WORK_HISTORY), given)
    assert_df_equal(
        shop_floor.HOURLY_OUTPUT.current(targets),
        run_reference_sql(awkward_dir, "hourly_output_stream"),
    )


def test_stalls(shuffled, run_with_a_crash, targets, awkward_dir):
    run_with_a_crash(shop_floor.stream_stalls, shuffled(WORK_HISTORY))
    assert_df_equal(
        shop_floor.get_stall_alerts(targets, datetime(2025, 9, 1)),
        run_reference_sql(awkward_dir, "stalled_work_stream"),
    )


def test_stall_alert_fires_without_new_data_and_is_retracted_by_late_report(
    spark, targets, tmp_path
):
    def ingest_report(history_id, day, state):
        report = make_records(
            "history_id work_item_id event_ts state",
            (history_id, 1, datetime(2025, 1, day), state),
        )
        write_rows(tmp_path / "reports" / f"{history_id}.parquet", WORK_HISTORY, report)
        report_stream = stream_parquet(spark, str(tmp_path / "reports"), WORK_HISTORY)
        shop_floor.stream_stalls(
            report_stream, targets, str(tmp_path / "checkpoint"), AVAILABLE_NOW
        ).awaitTermination()

    def get_alerts_as_of(day):
        return collect_sorted(
            shop_floor.get_stall_alerts(targets, datetime(2025, 1, day)), "history_id"
        )

    ingest_report(1, 1, "EN PROCESO")
    assert (get_alerts_as_of(4), get_alerts_as_of(5)) == ([], [(1,)])
    ingest_report(2, 3, "LISTO")
    assert get_alerts_as_of(5) == []
    assert collect_sorted(
        targets.read(shop_floor.STALLS.table), "revision", "withdrawn"
    ) == [(1, False), (2, True)]


def test_replay_emits_all_rows_across_multiple_batches(given, tmp_path):
    batches = []
    writer = replay_as_stream(given, WORK_HISTORY).writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted(batch_df))
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 3
    assert sorted(map(repr, sum(batches, []))) == sorted(
        map(repr, collect_sorted(given.read(WORK_HISTORY)))
    )


@pytest.mark.parametrize("files", [1, 3])
def test_replay_casts_to_declared_schema_for_any_file_count(spark, tmp_path, files):
    (tmp_path / "billing_lines.parquet").mkdir()
    lines = pyarrow.table(
        {"doc_no": [7], "product_code": ["P"], "billed_qty": [Decimal("2.5")]}
    )
    for file_index in range(files):
        pyarrow.parquet.write_table(
            lines, tmp_path / "billing_lines.parquet" / f"{file_index}.parquet"
        )
    rows = []
    stream = replay_as_stream(ParquetTables(spark, str(tmp_path)), BILLING_LINES)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(collect_sorted(batch_df))
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).start().awaitTermination()
    assert (stream.dtypes, rows) == (
        BILLING_LINES.empty(spark).dtypes,
        [(7, "P", 2.5)] * files,
    )


def test_stream_fails_when_later_file_is_missing_a_column(spark, targets, tmp_path):
    write_rows(
        tmp_path / "reports" / "whole.parquet",
        WORK_HISTORY,
        make_records("history_id", (1,)),
    )
    report_stream = stream_parquet(spark, str(tmp_path / "reports"), WORK_HISTORY)
    valid_table = pyarrow.parquet.read_table(tmp_path / "reports" / "whole.parquet")
    pyarrow.parquet.write_table(
        valid_table.drop_columns("event_ts"), tmp_path / "reports" / "untimed.parquet"
    )
    query = shop_floor.stream_hourly_output(
        report_stream, targets, targets, str(tmp_path / "checkpoint"), AVAILABLE_NOW
    )
    with pytest.raises(StreamingQueryException, match="lacks the column event_ts"):
        query.awaitTermination()


def test_batch_lookup_with_outlier_key_scans_same_row_count_in_10x_larger_table(
    spark, tmp_path
):
    def measure_scan(num_files):
        num_rows = 20_000 * num_files
        path = str(tmp_path / str(num_files))
        spark.range(0, 10 * num_rows, 10, num_files).toDF("order_no").write.parquet(
            path
        )
        lookup = BatchLookup(
            create_df(spark, "order_no bigint", [(0,), (10 * num_rows - 10,)]),
            "order_no",
        )
        matched_df = lookup.among(spark.read.parquet(path))
        assert collect_sorted(matched_df) == collect_sorted(lookup.rows)
        return count_scanned_rows(matched_df)

    assert 0 < measure_scan(20) == measure_scan(2)


def test_recipe_batch_rewrites_only_the_affected_partition(spark, tables, tmp_path):
    given = tables(
        catalog_entries=make_records("code kind description", ("M", "ITEM", "PLACA")),
        recipes=make_records(
            "product_code material_code", *[(f"P{index}", "M") for index in range(40)]
        ),
    )
    targets = FolderTargets(
        spark, str(tmp_path / "targets"), PartitionSpec(ids_per_part=10, code_parts=4)
    ).adopt(given)
    write_rows(
        tmp_path / "bom" / "entry.parquet",
        BOM,
        make_records("src_seq product_code material_code", (1, "P7", "M")),
    )
    bom_stream = stream_parquet(spark, str(tmp_path / "bom"), BOM)
    syncs.stream_recipes(
        bom_stream, given, targets, str(tmp_path / "checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    write_dirs = [
        folder.rpartition("/")[0] for folder in targets.begin().folders(RECIPES)
    ]
    assert sorted(map(write_dirs.count, set(write_dirs))) == [1, 3]
    assert collect_sorted(targets.read(RECIPES).groupBy("item_desc").count()) == [
        (None, 39),
        ("PLACA", 1),
    ]


def test_compaction_drops_superseded_revisions_and_preserves_current_rows(
    spark, targets
):
    schema = "key bigint, value bigint"
    totals = MergeOnReadTable(
        "totals", {"key": BIGINT, "value": BIGINT}, ["key"], fold_every=3
    )
    for changes in ([(1, 1), (2, 1)], [(1, 0)], [(3, 5)]):
        targets.transact(
            lambda transaction: totals.upsert(
                transaction, create_df(spark, schema, changes)
            )
        )
    assert collect_sorted(totals.current(targets)) == [(1, 0), (2, 1), (3, 5)]
    assert targets.read(totals.table).count() == 3
