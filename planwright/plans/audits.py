"""Data integrity checks for the planning tables and their upstream ERP tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    to_date,
    when,
)

from planwright.functions.dates import format_iso_date, subtract_months, parse_date
from planwright.functions.numbers import finite_or_null, null_to_zero, total
from planwright.functions.text import code
from planwright.operators.constraints import (
    measure_referential_integrity,
    report_violations,
    find_orphaned_keys,
    find_duplicate_keys,
)
from planwright.operators.joins import semi_join, skew_join, with_exists_flag
from planwright.operators.ordered import OrderedGroups
from planwright.operators.similarity import FINGERPRINT_COLUMNS, fingerprint_sets
from planwright.plans.backlog import open_order_backlog, open_orders
from planwright.plans.billing import ORDER_PRODUCT_KEY, filter_billable_lines
from planwright.plans.recipes import RECIPE_KEY
from planwright.plans.work_load import ITEM_KEY, normalize_product_code
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    BOM,
    CATALOG_ENTRIES,
    CUSTOMERS,
    MAX_CODE_LENGTH,
    ORDER_LINES,
    RECIPES,
    ROUTINGS,
    SALES_ORDERS,
    TEXT,
    WORK_HISTORY,
    WORK_ITEMS,
    WORK_STATUS,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.scratch import materialize, materialize_with_count

# (referencing table, foreign key column, referenced entity)
ERP_FOREIGN_KEYS = (
    (ORDER_LINES, "order_no", "order"),
    (BILLING_DOCS, "order_no", "order"),
    (SALES_ORDERS, "customer_code", "customer"),
    (BILLING_LINES, "doc_no", "document"),
    (ROUTINGS, "process_code", "process"),
    (ORDER_LINES, "product_code", "item"),
    (ROUTINGS, "product_code", "item"),
    (BOM, "product_code", "item"),
    (BOM, "material_code", "item"),
)


def find_constraint_violations(planning: Tables) -> DataFrame:
    """Return one row per violated constraint and offending key in the planning tables.

    Each check runs as a separate job. Spark divides a job's tasks among the branches of a union, which
    would leave a single task to count all the keys of a table.
    """
    items = planning.read(WORK_ITEMS)
    status = planning.read(WORK_STATUS)
    history = planning.read(WORK_HISTORY)
    recipes = planning.read(RECIPES).select(*[code(name) for name in RECIPE_KEY])
    invalid_dates = items.filter(
        isnotnull("due_date") & parse_date("due_date").isNull()
    )
    long_codes = recipes.filter(
        greatest(*[length(name) for name in RECIPE_KEY]) > MAX_CODE_LENGTH
    )
    violations = [
        find_duplicate_keys(items, "item_key_repeated", *ITEM_KEY),
        report_violations(invalid_dates, "item_bad_date", "id"),
        find_orphaned_keys(items, "item_without_status", "id", status, "id"),
        find_orphaned_keys(status, "status_without_item", "id", items, "id"),
        find_orphaned_keys(
            history, "history_without_item", "work_item_id", items, "id"
        ),
        find_duplicate_keys(history, "history_id_repeated", "history_id"),
        find_duplicate_keys(recipes, "recipe_key_repeated", *RECIPE_KEY),
        report_violations(long_codes, "recipe_code_too_long", *RECIPE_KEY),
    ]
    materialized = run_in_parallel(
        items.sparkSession, *[partial(materialize, df) for df in violations]
    )
    return reduce(DataFrame.unionByName, materialized)


def measure_erp_referential_integrity(erp: Tables) -> DataFrame:
    """Count the null and orphaned values of each ERP foreign key."""
    catalog = erp.read(CATALOG_ENTRIES)
    parent_keys = {
        "order": erp.read(SALES_ORDERS).select("order_no"),
        "customer": erp.read(CUSTOMERS).select(code("customer_code")),
        "document": erp.read(BILLING_DOCS).select("doc_no"),
        "process": catalog.filter(col("kind") == "PROCESS").select(code("code")),
        "item": catalog.filter(col("kind") == "ITEM").select(code("code")),
    }
    results = []
    for table, column, entity in ERP_FOREIGN_KEYS:
        child_keys = erp.read(table).select(
            code(column) if table.columns[column] == TEXT else column
        )
        foreign_key_name = lit(f"{table.name}.{column}").alias("link")
        results.append(
            measure_referential_integrity(child_keys, parent_keys[entity]).select(
                foreign_key_name, "*"
            )
        )
    return reduce(DataFrame.unionByName, results)


def detect_item_drift(
    items: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per work item and type of change made to its order since the item was loaded."""
    headers = orders.select(
        "order_no",
        col("status").eqNullSafe(rules.open_status).alias("order_open"),
        format_iso_date("due_ts").alias("order_due"),
    )
    lines = order_lines.select(
        "order_no",
        normalize_product_code(),
        null_to_zero(finite_or_null("qty")).try_cast("int").alias("ordered_qty"),
    )
    item_rows = items.select(
        "id", "order_no", "due_date", normalize_product_code(), "ordered_qty"
    )
    line_key = ["order_no", "product"]
    # Most lines have no matching work item. Filter them out once to avoid shuffling them for both existence checks.
    lines = materialize(
        semi_join(lines, item_rows.select(line_key).distinct(), line_key)
    )
    item_rows = skew_join(item_rows, headers, "order_no", "left")
    item_rows = with_exists_flag(item_rows, lines, line_key, "has_line")
    item_rows = with_exists_flag(item_rows, lines, lines.columns, "has_quantity")
    changes = array(
        when(~col("order_open"), "order_not_open"),
        when(
            ~substring("due_date", 1, 10).eqNullSafe(col("order_due")),
            "due_date_changed",
        ),
        when(~col("has_line"), "line_missing").when(
            ~col("has_quantity"), "quantity_changed"
        ),
    )
    findings = when(isnull("order_open"), array(lit("order_missing"))).otherwise(
        changes
    )
    return item_rows.select(
        "id", explode(findings).alias("finding"), "order_no"
    ).filter(isnotnull("finding"))


def find_orders_to_close(
    erp: Tables, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find open orders with nothing left to bill, or with no order, due or document date in the retention period.

    Dormant orders matter most: the purge deletes their completed work items and the next sync reinserts them.
    """
    backlog_totals = (
        open_order_backlog(erp, rules)
        .groupBy("order_no")
        .agg(count("*").alias("open_lines"), F.sum("pending_qty").alias("pending_qty"))
    )
    latest_doc_dates = (
        erp.read(BILLING_DOCS).groupBy("order_no").agg(F.max("doc_ts").alias("doc_ts"))
    )
    last_active_date = to_date(greatest("order_ts", "due_ts", "doc_ts"))
    is_recent = last_active_date >= subtract_months(run_date, rules.retention_months)
    reason = when(col("open_lines") == 0, "nothing_to_bill").when(
        last_active_date.isNull() | ~is_recent, "dormant"
    )
    return (
        open_orders(erp, rules)
        .join(backlog_totals, "order_no", "left")
        .join(latest_doc_dates, "order_no", "left")
        .fillna(0)
        .withColumns({"last_active_on": last_active_date, "reason": reason})
        .filter(isnotnull("reason"))
        .select(
            "order_no",
            "customer_code",
            "last_active_on",
            "open_lines",
            "pending_qty",
            "reason",
        )
    )


def find_duplicate_orders(
    orders: DataFrame, order_lines: DataFrame, suspect_days: int = 3
) -> DataFrame:
    """Find orders that repeat the products and quantities of the same customer's earlier order, with the gap in days.

    Repeats within `suspect_days` are flagged as possible duplicate entries. Each order is compared only with
    the previous one with the same fingerprint, so recurring orders don't produce every possible pair.
    """
    quantities = (
        filter_billable_lines(order_lines)
        .groupBy(ORDER_PRODUCT_KEY)
        .agg(total("qty").alias("qty"))
    )
    fingerprints = fingerprint_sets(
        quantities.select("order_no", struct("product_code", "qty")).toDF(
            "owner", "member"
        )
    )
    headers = orders.select("order_no", code("customer_code"), "order_ts").dropna()
    fingerprinted_orders, row_count = materialize_with_count(
        headers.join(fingerprints.withColumnRenamed("owner", "order_no"), "order_no")
    )
    duplicate_groups = OrderedGroups(
        fingerprinted_orders,
        ["customer_code", *FINGERPRINT_COLUMNS],
        ["order_ts", "order_no"],
        row_count,
    )
    days_since_previous = datediff(to_date("order_ts"), to_date("previous.order_ts"))
    return (
        duplicate_groups.with_neighbours(fingerprinted_orders, "order_no", "order_ts")
        .filter(isnotnull("previous"))
        .select(
            "order_no",
            "customer_code",
            col("previous.order_no").alias("earlier_order_no"),
            col("size").alias("product_count"),
            days_since_previous.alias("days_since"),
            (days_since_previous <= suspect_days).alias("suspect"),
        )
    )
