"""Streaming jobs, each backfilled from the source tables in several micro-batches and run to completion."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from planwright.functions.text import strip
from planwright.plans.work_load import ITEM_KEY, build_work_list
from planwright.queries.defaults import RUN_DATE, create_scratch_targets
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    BOM,
    ORDER_LINES,
    RECIPES,
    SALES_ORDERS,
    WORK_HISTORY,
    WORK_ITEMS,
    WORK_STATUS,
)
from planwright.sources.parquet import ParquetTables
from planwright.sources.scratch import new_scratch_path
from planwright.streaming import billing, shop_floor, syncs
from planwright.streaming.replay import replay_as_stream
from planwright.streaming.runner import AVAILABLE_NOW


def work_sync_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load work items from a stream of order lines and return the final work list."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, WORK_ITEMS, WORK_STATUS)
    existing_items = targets.read(WORK_ITEMS)
    order_lines = replay_as_stream(source, ORDER_LINES)
    syncs.stream_work_items(
        order_lines, source, targets, _new_checkpoint_path(spark), AVAILABLE_NOW, rules
    ).awaitTermination()
    return build_work_list(targets, existing_items).select(
        "id",
        *ITEM_KEY,
        "product_code",
        "ordered_qty",
        "is_new",
        "state",
        "produced_qty",
    )


def recipe_sync_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert recipes from a stream of BOM entries and return the final recipes."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, RECIPES)
    syncs.stream_recipes(
        replay_as_stream(source, BOM),
        source,
        targets,
        _new_checkpoint_path(spark),
        AVAILABLE_NOW,
        rules,
    ).awaitTermination()
    # Trim descriptions because their stored padding depends on arrival order.
    return targets.read(RECIPES).withColumn("item_desc", strip("item_desc"))


def backlog_billing_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Close and reopen order lines as billing lines arrive, and return the final backlog."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    billing_lines = replay_as_stream(source, BILLING_LINES)
    billing.stream_backlog(
        billing_lines,
        source,
        targets,
        _new_checkpoint_path(spark),
        AVAILABLE_NOW,
        rules,
    ).awaitTermination()
    return billing.get_current_backlog(targets).drop("ordered_qty")


def order_invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming orders to invoices issued within 30 days of the order, keeping unmatched orders."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    orders = replay_as_stream(source, SALES_ORDERS)
    billing_docs = replay_as_stream(source, BILLING_DOCS)
    billing.stream_invoice_matches(
        orders, billing_docs, targets, _new_checkpoint_path(spark), AVAILABLE_NOW
    ).awaitTermination()
    return billing.invoiced_orders(targets)


def work_history_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each report exactly once into a daily partition or quarantine, and return all ingested reports."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    reports = replay_as_stream(source, WORK_HISTORY)
    shop_floor.stream_report_ingest(
        reports, source, targets, _new_checkpoint_path(spark), AVAILABLE_NOW
    ).awaitTermination()
    return shop_floor.read_ingested_reports(targets)


def work_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each item's latest state and total produced quantity as reports arrive, and return the final status."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    reports = replay_as_stream(source, WORK_HISTORY)
    shop_floor.stream_live_status(
        reports, targets, _new_checkpoint_path(spark), AVAILABLE_NOW
    ).awaitTermination()
    return shop_floor.live_status(targets)


def hourly_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate output per hour and step category from the report stream, including late-arriving reports."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    reports = replay_as_stream(source, WORK_HISTORY)
    shop_floor.stream_hourly_output(
        reports, source, targets, _new_checkpoint_path(spark), AVAILABLE_NOW
    ).awaitTermination()
    return shop_floor.HOURLY_OUTPUT.current(targets)


def stalled_work_stream(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Detect unfinished items with no report in the stream for over three days, as of the end of the run date."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source)
    shop_floor.stream_stalls(
        replay_as_stream(source, WORK_HISTORY),
        targets,
        _new_checkpoint_path(spark),
        AVAILABLE_NOW,
    ).awaitTermination()
    return shop_floor.get_stall_alerts(
        targets, datetime.combine(run_date + timedelta(days=1), time())
    )


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")
