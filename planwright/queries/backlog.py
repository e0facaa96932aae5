"""Queries for orders, billing and the unbilled backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import backlog, billing, demand
from planwright.queries.defaults import FIRST_DAY, RUN_DATE
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import BILLING_DOCS, BILLING_LINES, ORDER_LINES, SALES_ORDERS
from planwright.sources.parquet import ParquetTables


def billed_quantities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the net billed quantity per order and product across invoices, credit notes and debit notes."""
    tables = ParquetTables(spark, data_dir)
    return billing.aggregate_billed_quantities(
        tables.read(BILLING_DOCS), tables.read(BILLING_LINES), rules
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return open order lines that are not fully billed, with their pending quantity."""
    return backlog.open_order_backlog(ParquetTables(spark, data_dir), rules).select(
        "line_seq",
        "order_no",
        "customer_code",
        "order_ts",
        "due_ts",
        "product_code",
        *backlog.QUANTITY_COLUMNS,
        "unit_price",
    )


def routing_step_categories(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product's routing steps with their description, run time and keyword-based category."""
    return backlog.build_routing_steps(ParquetTables(spark, data_dir), rules)


def pending_work(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pending manufacturing steps for open orders, sorted by order, product and process."""
    pending = backlog.pending_work(ParquetTables(spark, data_dir), rules)
    # Break ties on `line_seq` so the sort can split an arbitrarily large order across partitions.
    return pending.orderBy("order_no", "product_code", "process_code", "line_seq")


def pending_order_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the outstanding products, lines, steps and categories per open order."""
    return backlog.summarize_backlog_by_order(
        backlog.pending_work(ParquetTables(spark, data_dir), rules)
    )


def order_billing_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile ordered and billed quantities, including over-billing and products billed but never ordered."""
    lines = ParquetTables(spark, data_dir).read(ORDER_LINES)
    return billing.billing_status(lines, billed_quantities(spark, data_dir, rules))


def billing_line_allocation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each product's billed total to its order lines, oldest first (FIFO)."""
    lines = ParquetTables(spark, data_dir).read(ORDER_LINES)
    return billing.allocate_billed_quantities(
        lines, billed_quantities(spark, data_dir, rules)
    )


def shared_document_numbers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate document numbers, whose lines the backlog may attribute to the wrong order."""
    tables = ParquetTables(spark, data_dir)
    return billing.find_duplicate_doc_numbers(
        tables.read(BILLING_DOCS), tables.read(BILLING_LINES), rules
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank products by billed quantity and assign ABC classes: A is the top 80% of volume, B the next 15%, C the rest."""
    return billing.assign_abc_classes(billed_quantities(spark, data_dir, rules))


def invoice_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile of days from order to first invoice, per order month."""
    tables = ParquetTables(spark, data_dir)
    return billing.compute_invoice_lead_times(
        tables.read(SALES_ORDERS), tables.read(BILLING_DOCS)
    )


def backlog_aging(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's pending quantity and value, bucketed by time overdue."""
    return demand.compute_backlog_aging(
        open_order_backlog(spark, data_dir, rules), run_date
    )


def month_end_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the unbilled backlog at each month end in the reporting period."""
    return demand.compute_month_end_backlog(
        ParquetTables(spark, data_dir), first_day, run_date, rules
    )


def category_weekly_load(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute standard hours due per step category and week, with a running total of required capacity."""
    return demand.compute_weekly_load(
        backlog.pending_work(ParquetTables(spark, data_dir), rules)
    )
