"""Work sync queries, dry runs and related reports."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from planwright.jobs.work_sync import (
    REJECTED_WORK,
    load_work_items,
    refresh_work_items,
    seed_work_status,
    sync_work,
)
from planwright.operators.joins import left_join_by_id_range
from planwright.plans import capacity, demand, work_load
from planwright.plans.backlog import (
    DESCRIPTION_COLUMNS,
    QUANTITY_COLUMNS,
    restrict_to_orders,
    open_orders,
    pending_work,
)
from planwright.queries.defaults import RUN_DATE, create_scratch_targets
from planwright.rules import PACKING_CATEGORY, PACKING_KEYWORD, DEFAULT_RULES, Rules
from planwright.schemas import (
    ROUTING_SEQUENCE,
    WORK_HISTORY,
    WORK_ITEMS,
    WORK_SHIFTS,
    WORK_STATUS,
    Tables,
)
from planwright.sources.catalog import CatalogTargets
from planwright.sources.parquet import ParquetTables
from planwright.sources.scratch import materialize, new_scratch_path


def work_sync(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the work sync and return every work item with its progress and whether this run inserted it."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, WORK_ITEMS, WORK_STATUS)
    existing_items = targets.read(WORK_ITEMS)
    sync_work(source, targets, rules)
    return work_load.build_work_list(targets, existing_items)


def work_sync_first_load(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the full backlog into an empty, temporary catalog database and return the items joined to their status.

    The table files are stored outside the database directory, so the result stays readable after the drop without a copy.
    """
    database = f"planning_{uuid.uuid4().hex}"
    targets = CatalogTargets(
        spark,
        new_scratch_path(spark, "targets"),
        database,
        new_scratch_path(spark, "database"),
    )
    try:
        load_report, _ = sync_work(ParquetTables(spark, data_dir), targets, rules)
        items, status = (
            spark.table(targets.table_name(table))
            for table in (WORK_ITEMS, WORK_STATUS)
        )
        return left_join_by_id_range(items, status, "id", load_report.inserted)
    finally:
        spark.sql(f"DROP DATABASE {targets.database} CASCADE")


def work_row_validation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert pending steps to work item rows, with a reject reason for those that fail validation."""
    return work_load.to_work_rows(pending_work(ParquetTables(spark, data_dir), rules))


def work_quarantine(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load work items and return the rejected steps, whose order lines need manual correction."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, WORK_ITEMS, WORK_STATUS)
    load_work_items(source, targets, rules)
    return targets.read(REJECTED_WORK).select(
        "line_seq",
        "order_no",
        "product_code",
        "process_code",
        "category",
        "reject_reason",
        "steps",
    )


def work_load_outcomes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each pending step by whether the work sync would insert, skip or reject it."""
    source = ParquetTables(spark, data_dir)
    return work_load.classify_load_outcomes(
        pending_work(source, rules), source.read(WORK_ITEMS), rules
    )


def work_load_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row with counts of the steps the work sync would insert and skip, by reason."""
    items = ParquetTables(spark, data_dir).read(WORK_ITEMS)
    return work_load.summarize_load(work_load_outcomes(spark, data_dir, rules), items)


def packing_step_exclusion(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how load outcomes would change if packing steps had their own category, which is excluded from the load."""
    source = ParquetTables(spark, data_dir)
    proposed_rules = rules.with_category(PACKING_KEYWORD, PACKING_CATEGORY)
    return work_load.compare_keyword_rules(
        pending_work(source, rules), source.read(WORK_ITEMS), rules, proposed_rules
    )


def status_seed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing status rows, reset incomplete ones, and return the table with the action applied to each row."""
    targets = create_scratch_targets(
        ParquetTables(spark, data_dir), WORK_ITEMS, WORK_STATUS
    )
    actions = seed_work_status(targets).changes.select("id", "action")
    return (
        targets.read(WORK_STATUS)
        .join(actions, "id", "left")
        .fillna({"action": "unchanged"})
    )


def work_item_refresh(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Refresh the due dates and quantities of unfinished work items, and return the action applied to each."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, WORK_ITEMS, WORK_STATUS)
    actions = refresh_work_items(source, targets, rules)
    return (
        targets.read(WORK_ITEMS)
        .select("id", *work_load.ITEM_KEY, "due_date", *QUANTITY_COLUMNS)
        .join(actions, "id")
    )


def untracked_pending_products(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pending products missing from a freshly synced work list, which keeps one product per order and category."""
    source = ParquetTables(spark, data_dir)
    pending_steps = materialize(pending_work(source, rules).drop(*DESCRIPTION_COLUMNS))
    items = work_load.preview_loaded_items(
        pending_steps, source.read(WORK_ITEMS), source.read(WORK_STATUS), rules
    )
    return work_load.find_untracked_products(pending_steps, items)


def work_queue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the post-sync dispatch list: unfinished items per category by due date, with the work queued ahead of each."""
    return demand.work_queue(_preview_work_sync(ParquetTables(spark, data_dir), rules))


def order_completion_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each unfinished order's remaining days and bottleneck category from recent throughput."""
    source = ParquetTables(spark, data_dir)
    return demand.forecast_order_completion(
        _preview_work_sync(source, rules), source.read(WORK_HISTORY), run_date
    )


def finite_capacity_schedule(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Schedule each queued item's start and finish from the day after the run date, subject to shifts and routing order."""
    source = ParquetTables(spark, data_dir)
    routing_sequence = source.read(ROUTING_SEQUENCE)
    shifts = source.read(WORK_SHIFTS)
    return capacity.build_finite_schedule(
        _preview_work_sync(source, rules),
        routing_sequence,
        shifts,
        run_date + timedelta(days=1),
    )


def _preview_work_sync(source: Tables, rules: Rules) -> DataFrame:
    """Return the items with their status as they would be after a sync, without writing to either table."""
    status = source.read(WORK_STATUS)
    pending_steps = pending_work(
        restrict_to_orders(open_orders(source, rules), source, rules), rules
    )
    items = work_load.preview_loaded_items(
        pending_steps, source.read(WORK_ITEMS), status, rules
    )
    return work_load.seed_status_rows(items, status)
