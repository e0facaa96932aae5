"""End-to-end job runs: sequential, restarted after an interruption, and concurrent."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from planwright.jobs.cycle import (
    LOAD_ITEMS,
    PURGE,
    SEED_STATUS,
    SYNC_RECIPES,
    run_cycle,
    run_due_jobs,
)
from planwright.jobs.retention_purge import purge_expired
from planwright.jobs.shop_floor import (
    build_produced_qty_edits,
    submit_edits,
    filter_in_progress,
)
from planwright.jobs.work_sync import sync_work
from planwright.operators.number_sets import BitmapSet
from planwright.plans.retention import with_history_rows
from planwright.plans.work_load import ITEM_KEY, PROGRESS_COLUMNS, build_work_list
from planwright.queries.defaults import RUN_DATE, create_scratch_targets
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    PLANNING_TABLES,
    RECIPES,
    WORK_HISTORY,
    WORK_ITEMS,
    WORK_STATUS,
)
from planwright.session import run_in_parallel
from planwright.sources.folders import FolderTargets
from planwright.sources.parquet import OverlayTables, ParquetTables
from planwright.sources.scratch import materialize, new_scratch_path


def sync_cycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the work sync, purge and recipe sync, and return a row count reconciliation for each planning table."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, *PLANNING_TABLES)
    initial_snapshot = targets.begin()
    reports = run_cycle(source, targets, run_date, rules).require_success().reports
    load_report, seed_report, purge_report, recipe_report = (
        reports[step] for step in (LOAD_ITEMS, SEED_STATUS, PURGE, SYNC_RECIPES)
    )
    change_counts = {
        WORK_ITEMS: (load_report.inserted, 0, purge_report.work_items),
        WORK_STATUS: (
            seed_report.inserted,
            seed_report.reset,
            purge_report.work_status,
        ),
        WORK_HISTORY: (0, 0, purge_report.work_history),
        RECIPES: (
            recipe_report.inserted,
            recipe_report.updated,
            recipe_report.duplicates_removed,
        ),
    }
    table_summaries = [
        initial_snapshot.read(table)
        .select(lit(False).alias("after"))
        .union(targets.read(table).select(lit(True)))
        .agg(
            lit(table.name),
            count_if(~col("after")),
            *[lit(count).cast("bigint") for count in counts],
            count_if("after"),
        )
        for table, counts in change_counts.items()
    ]
    return reduce(DataFrame.union, table_summaries).toDF(
        "table_name",
        "rows_before",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "rows_after",
    )


def sync_cycle_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Interrupt a cycle between loading items and seeding their status, rerun it, and return the final items."""
    source = ParquetTables(spark, data_dir)
    interrupted_targets = create_scratch_targets(source, *PLANNING_TABLES)
    run_cycle(
        source, interrupted_targets, run_date, rules, steps=[LOAD_ITEMS]
    ).require_success()

    targets = FolderTargets(spark, interrupted_targets.root)
    run_cycle(source, targets, run_date, rules).require_success()
    items = targets.read(WORK_ITEMS).join(targets.read(WORK_STATUS), "id", "left")
    return with_history_rows(
        items.select("id", *ITEM_KEY, "due_date", *PROGRESS_COLUMNS),
        targets.read(WORK_HISTORY),
    )


def work_sync_after_purge(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sync, purge and resync, and return the purged items reinserted with a new id because they are still unbilled."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, WORK_ITEMS, WORK_STATUS, WORK_HISTORY)
    sync_work(source, targets, rules)
    items_before_purge = targets.read(WORK_ITEMS)
    purge_expired(targets, run_date, rules)
    sync_work(source, targets, rules)

    new_items = materialize(
        BitmapSet(items_before_purge, "id").outside(targets.read(WORK_ITEMS), "id")
    )
    new_status = BitmapSet(new_items, "id").inside(targets.read(WORK_STATUS), "id")
    previous_items = BitmapSet(new_items, "order_no").inside(
        items_before_purge, "order_no"
    )
    # A key is reinserted only if all of its items were purged.
    purged_ids = previous_items.groupBy(ITEM_KEY).agg(F.max("id").alias("purged_id"))
    new_rows_overlay = OverlayTables(
        targets, {WORK_ITEMS: new_items, WORK_STATUS: new_status}
    )
    reinserted_items = build_work_list(new_rows_overlay, previous_items).join(
        purged_ids, ITEM_KEY, "left"
    )
    return reinserted_items.select(
        "id", *ITEM_KEY, "product_code", "due_date", *PROGRESS_COLUMNS, "purged_id"
    )


def concurrent_job_runs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Submit shop floor edits while the periodic jobs run, rerun the jobs, and check for lost updates.

    Returns the items that were in progress, with their initial, submitted and final produced quantities.
    """
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, *PLANNING_TABLES)
    initial_quantities = filter_in_progress(targets.read(WORK_STATUS)).select(
        "id", col("produced_qty").alias("earlier_qty")
    )
    inbox = new_scratch_path(spark, "inbox")

    def run_jobs() -> None:
        run_due_jobs(source, targets, run_date, rules, inbox).require_success()

    def submit_qty_edits() -> DataFrame:
        edits = materialize(build_produced_qty_edits(source))
        submit_edits(inbox, edits)
        return edits.withColumnRenamed("produced_qty", "posted_qty")

    _, submitted_edits = run_in_parallel(spark, run_jobs, submit_qty_edits)
    run_jobs()
    comparison = initial_quantities.join(submitted_edits, "id", "left").join(
        targets.read(WORK_STATUS).select("id", *PROGRESS_COLUMNS), "id", "left"
    )
    return comparison.withColumn(
        "update_lost",
        ~col("produced_qty").eqNullSafe(coalesce("posted_qty", "earlier_qty")),
    )
