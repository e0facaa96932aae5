"""Billing aggregations and reconciliation against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    to_date,
    when,
)

from planwright.functions.dates import format_year_month
from planwright.functions.numbers import finite_or_null, null_to_zero, total
from planwright.functions.text import code, concat_distinct
from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups
from planwright.rules import INVOICE, DEFAULT_RULES, Rules
from planwright.sources.scratch import materialize_with_metrics

ORDER_PRODUCT_KEY = ["order_no", "product_code"]
QUANTITY_TOLERANCE = 1e-6


def get_billing_details(
    docs: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join billing lines to their billable documents, excluding rows with a null order or product.

    Lines have no document type, so when documents share a number, its lines count once per document.
    """
    billable_docs = docs.filter(
        col("doc_type").isin(*rules.billable_types) & isnotnull("order_no")
    )
    lines = lines.select(
        "doc_no", code("product_code"), finite_or_null("billed_qty").alias("billed_qty")
    )
    return skew_join(lines.filter(isnotnull("product_code")), billable_docs, "doc_no")


def aggregate_billed_quantities(
    docs: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the net billed quantity per order and product. Credit quantities are already negative."""
    return (
        get_billing_details(docs, lines, rules)
        .groupBy(ORDER_PRODUCT_KEY)
        .agg(F.sum("billed_qty").alias("billed_qty"), count("*").alias("line_count"))
    )


def filter_billable_lines(order_lines: DataFrame) -> DataFrame:
    """Keep the order lines that billing can reference: those with a non-null order and product."""
    lines = order_lines.select(
        "line_seq", "order_no", code("product_code"), finite_or_null("qty").alias("qty")
    )
    return lines.filter(isnotnull("order_no") & isnotnull("product_code"))


def billing_status(order_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Reconcile ordered and billed quantities per order and product, including products billed but never ordered."""
    ordered = (
        filter_billable_lines(order_lines)
        .groupBy(ORDER_PRODUCT_KEY)
        .agg(total("qty").alias("ordered_qty"))
    )
    ordered_qty = null_to_zero("ordered_qty")
    billed_qty = null_to_zero("billed_qty")
    balance = ordered_qty - billed_qty
    status = (
        when(isnull("ordered_qty"), "not_ordered")
        .when(F.abs(balance) <= QUANTITY_TOLERANCE, "complete")
        .when(balance < 0, "over_billed")
        .when(billed_qty <= QUANTITY_TOLERANCE, "unbilled")
        .otherwise("partly_billed")
    )
    return ordered.join(billed, ORDER_PRODUCT_KEY, "full").select(
        *ORDER_PRODUCT_KEY,
        ordered_qty.alias("ordered_qty"),
        billed_qty.alias("billed_qty"),
        balance.alias("balance"),
        status.alias("billing_status"),
    )


def allocate_billed_quantities(order_lines: DataFrame, billed: DataFrame) -> DataFrame:
    """Allocate each billed total across the order's lines for that product, oldest line first (FIFO)."""
    lines = filter_billable_lines(order_lines).filter(col("qty") > 0)
    lines_with_totals = OrderedGroups(
        lines, ORDER_PRODUCT_KEY, ["line_seq"]
    ).with_totals_before(lines, qty_before=col("qty"))
    remaining_qty = greatest(null_to_zero("billed_qty") - col("qty_before"), lit(0))
    allocated_qty = least("qty", remaining_qty)
    return skew_join(lines_with_totals, billed, ORDER_PRODUCT_KEY, "left").select(
        *lines.columns,
        allocated_qty.alias("allocated_qty"),
        (col("qty") - allocated_qty).alias("pending_qty"),
    )


def find_duplicate_doc_numbers(
    docs: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate document numbers involving a billable document, with the quantity counted under each."""
    is_billable = col("doc_type").isin(*rules.billable_types)
    duplicates = docs.groupBy("doc_no").agg(
        count("*").alias("doc_count"), count_if(is_billable).alias("billable_docs")
    )
    duplicates = duplicates.filter((col("doc_count") > 1) & (col("billable_docs") > 0))
    duplicate_details = (
        skew_join(docs, duplicates, "doc_no")
        .groupBy(*duplicates.columns)
        .agg(
            concat_distinct("doc_type").alias("doc_types"),
            count_distinct(when(is_billable, col("order_no"))).alias("affected_orders"),
        )
    )
    quantities = lines.groupBy("doc_no").agg(
        count("*").alias("line_count"), F.sum(finite_or_null("billed_qty")).alias("qty")
    )
    return duplicate_details.join(quantities, "doc_no", "left").select(
        *duplicate_details.columns,
        null_to_zero("line_count").alias("line_count"),
        (null_to_zero("qty") * col("billable_docs")).alias("counted_qty"),
    )


def assign_abc_classes(
    billed: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by net billed quantity and assign ABC classes by the cumulative share of higher-ranked products."""
    products = billed.groupBy("product_code").agg(
        F.sum("billed_qty").alias("billed_qty")
    )
    products, metrics = materialize_with_metrics(
        products.filter(col("billed_qty") > 0).withColumn(
            "largest_first", -col("billed_qty")
        ),
        size=count("*"),
        billed_qty=F.sum("billed_qty"),
    )
    ranking = OrderedGroups(
        products, [], ["largest_first", "product_code"], metrics["size"]
    )
    ranked = ranking.with_totals_before(
        products, products_before=lit(1), qty_before=col("billed_qty")
    )
    preceding_share = col("qty_before") / metrics["billed_qty"]
    return ranked.select(
        "product_code",
        "billed_qty",
        (col("products_before") + 1).alias("product_rank"),
        ((col("qty_before") + col("billed_qty")) / metrics["billed_qty"]).alias(
            "cumulative_share"
        ),
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_invoice_lead_times(orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute invoiced and late order counts, and median and p90 days to first invoice, per order month."""
    orders = orders.filter(isnotnull("order_ts")).select(
        "order_no",
        "order_ts",
        "due_ts",
        format_year_month(to_date("order_ts")).alias("order_month"),
    )
    first_invoices = (
        skew_join(docs.filter(col("doc_type") == INVOICE), orders, "order_no")
        .filter(col("doc_ts") >= col("order_ts"))
        .groupBy(*orders.columns)
        .agg(to_date(F.min("doc_ts")).alias("invoiced_on"))
    )
    # Exact percentiles keep one counter per distinct value, which is cheap because whole days have low cardinality.
    lead_days = datediff("invoiced_on", to_date("order_ts"))
    invoice_stats = first_invoices.groupBy("order_month").agg(
        count("*").alias("invoiced_orders"),
        count_if(col("invoiced_on") > to_date("due_ts")).alias("late_orders"),
        percentile(lead_days, 0.5).alias("median_days"),
        percentile(lead_days, 0.9).alias("p90_days"),
    )
    return (
        orders.groupBy("order_month")
        .agg(count("*").alias("order_count"))
        .join(invoice_stats, "order_month", "left")
        .fillna(0, ["invoiced_orders", "late_orders"])
    )
