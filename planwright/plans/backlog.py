"""Derive pending manufacturing steps from orders and billing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number

from planwright.functions.numbers import finite_or_null, null_to_zero
from planwright.functions.text import classify_by_keywords, code, to_string_or_empty
from planwright.operators.joins import semi_join, skew_join
from planwright.operators.number_sets import BitmapSet
from planwright.plans.billing import ORDER_PRODUCT_KEY, aggregate_billed_quantities
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    CATALOG_ENTRIES,
    CUSTOMERS,
    ORDER_LINES,
    ROUTINGS,
    SALES_ORDERS,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.parquet import OverlayTables
from planwright.sources.scratch import materialize

QUANTITY_COLUMNS = ("ordered_qty", "billed_qty", "pending_qty")
# Descriptive columns of backlog lines and pending steps. They drive no logic but account for most of the row size.
LINE_TEXT_COLUMNS = ("status", "order_note", "product_detail", "customer_name")
DESCRIPTION_COLUMNS = (*LINE_TEXT_COLUMNS, "process_desc")


class BacklogSnapshot(NamedTuple):
    """The backlog as normalized, materialized tables: open orders, their outstanding lines, and processes.

    `variant` distinguishes processes whose codes differ only in padding.
    """

    orders: DataFrame
    lines: DataFrame
    processes: DataFrame


def open_orders(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the open orders in scope for planning, with their customer names."""
    order_no = col("order_no")
    in_scope = (order_no >= rules.first_order) & ~order_no.isin(*rules.excluded_orders)
    orders = erp.read(SALES_ORDERS).filter(
        (col("status") == rules.open_status) & in_scope
    )
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join when the name is unused.
    customer_names = (
        erp.read(CUSTOMERS)
        .groupBy(code("customer_code"))
        .agg(F.min("customer_name").alias("customer_name"))
    )
    return skew_join(
        orders.withColumn("customer_code", code("customer_code")),
        customer_names,
        "customer_code",
        "left",
    )


def join_order_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Join the given order headers to all their lines, regardless of billing status."""
    return skew_join(_clean_order_lines(order_lines), orders, "order_no")


def _clean_order_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        "line_seq",
        "order_no",
        code("product_code"),
        finite_or_null("qty").alias("ordered_qty"),
        finite_or_null("unit_price").alias("unit_price"),
        "product_detail",
    )


def filter_outstanding(lines: DataFrame) -> DataFrame:
    """Keep lines whose ordered quantity exceeds the billed quantity, adding the difference as `pending_qty`."""
    pending = lines.withColumn(
        "pending_qty", col("ordered_qty") - null_to_zero("billed_qty")
    )
    return pending.filter(col("pending_qty") > 0)


def open_order_backlog(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the open order lines that are not fully billed.

    Billing references an order and a product but not a line, so the full billed total is subtracted from
    every line of that product. Documents for other orders are filtered out before the join to billing lines.
    """
    orders = open_orders(erp, rules)
    in_scope = col("order_no") >= rules.first_order
    docs = semi_join(erp.read(BILLING_DOCS).filter(in_scope), orders, "order_no")
    billed = aggregate_billed_quantities(docs, erp.read(BILLING_LINES), rules).drop(
        "line_count"
    )
    return filter_outstanding(
        skew_join(
            join_order_lines(orders, erp.read(ORDER_LINES).filter(in_scope)),
            billed,
            ORDER_PRODUCT_KEY,
            "left",
        )
    )


def build_backlog_snapshot(
    erp: Tables, rules: Rules = DEFAULT_RULES
) -> BacklogSnapshot:
    """Snapshot `open_order_backlog`, reading each table once to isolate the result from later ERP changes."""
    variant = row_number().over(
        Window.partitionBy("process_code").orderBy("process_desc", "run_time")
    )
    process_variants = processes(erp, rules).select(variant.alias("variant"), "*")
    orders, catalog = run_in_parallel(
        process_variants.sparkSession,
        lambda: materialize(open_orders(erp, rules)),
        lambda: materialize(process_variants),
    )
    filtered_erp = restrict_to_orders(orders, erp, rules)
    billed = aggregate_billed_quantities(
        filtered_erp.read(BILLING_DOCS), filtered_erp.read(BILLING_LINES), rules
    ).drop("line_count")
    outstanding_lines = filter_outstanding(
        skew_join(
            _clean_order_lines(filtered_erp.read(ORDER_LINES)),
            billed,
            ORDER_PRODUCT_KEY,
            "left",
        )
    )
    return BacklogSnapshot(orders, materialize(outstanding_lines), catalog)


def restrict_to_orders(
    orders: DataFrame, erp: Tables, rules: Rules = DEFAULT_RULES
) -> Tables:
    """Return a view of the ERP with order lines and billing filtered to the open `orders` before any shuffle."""
    order_numbers = BitmapSet(orders, "order_no")
    in_scope = col("order_no") >= rules.first_order
    docs = materialize(
        order_numbers.inside(erp.read(BILLING_DOCS).filter(in_scope), "order_no")
    )
    filtered_tables = {
        ORDER_LINES: order_numbers.inside(
            erp.read(ORDER_LINES).filter(in_scope), "order_no"
        ),
        BILLING_DOCS: docs,
        BILLING_LINES: BitmapSet(docs, "doc_no").inside(
            erp.read(BILLING_LINES), "doc_no"
        ),
    }
    return OverlayTables(erp, filtered_tables)


def classify_step(description_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Derive a step's category from its description using the keyword rules."""
    return classify_by_keywords(
        description_col, rules.step_keywords, rules.default_category
    )


def processes(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the catalog's processes, classifying each once rather than once per product."""
    return (
        erp.read(CATALOG_ENTRIES)
        .filter(col("kind") == "PROCESS")
        .select(
            code("code", "process_code"),
            col("description").alias("process_desc"),
            finite_or_null("run_time").alias("run_time"),
            classify_step("description", rules).alias("category"),
        )
    )


def build_routing_steps(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enrich each routing row with its process description, run time and category."""
    steps = _join_routings_to_catalog(erp, processes(erp, rules)).fillna(
        {"category": rules.default_category}
    )
    return steps.select(
        "product_code", "process_code", "process_desc", "run_time", "category"
    )


def _join_routings_to_catalog(erp: Tables, catalog: DataFrame) -> DataFrame:
    routings = erp.read(ROUTINGS).select(code("product_code"), code("process_code"))
    return skew_join(routings, catalog, "process_code", "left")


def pending_work(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the pending manufacturing steps. Fully billed lines are filtered out before the fan-out into steps."""
    return with_routing_steps(open_order_backlog(erp, rules), erp, rules)


def with_routing_steps(
    backlog: DataFrame, erp: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per backlog line and routing step. Lines with no routing get one row in the default category."""
    return _join_lines_to_steps(backlog, build_routing_steps(erp, rules), rules).select(
        "line_seq",
        "order_no",
        "status",
        "order_ts",
        "due_ts",
        "order_note",
        "product_code",
        *QUANTITY_COLUMNS,
        "unit_price",
        "product_detail",
        "customer_name",
        "process_code",
        "category",
        "process_desc",
        "run_time",
    )


def build_slim_steps(
    snapshot: BacklogSnapshot, erp: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of `with_routing_steps` without the date and text columns available in the snapshot."""
    steps = _join_routings_to_catalog(erp, snapshot.processes.drop("process_desc"))
    return _join_lines_to_steps(snapshot.lines.drop("product_detail"), steps, rules)


def _join_lines_to_steps(lines: DataFrame, steps: DataFrame, rules: Rules) -> DataFrame:
    return skew_join(lines, steps, "product_code", "left").fillna(
        {"category": rules.default_category}
    )


def summarize_backlog_by_order(pending_steps: DataFrame) -> DataFrame:
    """Count outstanding products, lines, steps and categories per order. Null product codes count as one product."""
    return pending_steps.groupBy("order_no").agg(
        count_distinct(to_string_or_empty("product_code")).alias("product_count"),
        count_distinct("line_seq").alias("line_count"),
        count("*").alias("step_rows"),
        count_distinct("category").alias("category_count"),
    )
