"""Data quality checks for master data: codes, prices, customers and routings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from planwright.functions.numbers import finite_or_null, total
from planwright.functions.text import code, name_key
from planwright.operators.graphs import resolve_chain_ends
from planwright.operators.joins import skew_join, with_exists_flag
from planwright.operators.quantiles import exact_medians
from planwright.operators.spelling import find_pairs_within_one_edit
from planwright.plans.recipes import (
    RECIPE_KEY,
    filter_valid_entries,
    normalize_bom_entries,
    get_catalog_items,
    extract_recipes,
)
from planwright.plans.shop_floor import filter_timed_work
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import BOM, CATALOG_ENTRIES, ROUTINGS, Tables
from planwright.sources.scratch import materialize


def code_corrections(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct active corrections, mapping `old_code` to `new_code`."""
    corrected_items = get_catalog_items(catalog, rules).filter(
        isnotnull("corrected_code")
    )
    return corrected_items.select(
        col("code").alias("old_code"), col("corrected_code").alias("new_code")
    ).distinct()


def compute_correction_impact(
    bom: DataFrame, catalog: DataFrame, recipes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report per correction whether the new code exists, the rows affected, and how many products have entries merged."""
    corrections = code_corrections(catalog, rules)
    entry_counts = (
        normalize_bom_entries(bom).groupBy(RECIPE_KEY).agg(count("*").alias("entries"))
    )
    affected_pairs = skew_join(
        entry_counts.withColumnRenamed("material_code", "old_code"),
        corrections,
        "old_code",
    )
    new_code_pairs = entry_counts.withColumnRenamed("material_code", "new_code")
    bom_usage = (
        with_exists_flag(
            affected_pairs, new_code_pairs, ["product_code", "new_code"], "merged"
        )
        .groupBy(*corrections.columns)
        .agg(
            F.sum("entries").alias("bom_rows"),
            count("product_code").alias("product_count"),
            count_if("merged").alias("merged_products"),
        )
    )
    stored_counts = recipes.groupBy(code("material_code", "old_code")).agg(
        count("*").alias("stored_rows")
    )
    catalog_items = get_catalog_items(catalog).withColumnRenamed("code", "new_code")
    return (
        with_exists_flag(corrections, catalog_items, "new_code", "new_code_listed")
        .join(bom_usage, corrections.columns, "left")
        .join(stored_counts, "old_code", "left")
        .fillna(0)
    )


def resolve_correction_chains(
    catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each corrected code transitively to its final code, flagging chains that run into a cycle."""
    edges = (
        code_corrections(catalog, rules)
        .groupBy("old_code")
        .agg(F.min("new_code"))
        .toDF("source", "target")
    )
    return resolve_chain_ends(edges).select(
        col("source").alias("old_code"),
        col("target").alias("next_code"),
        col("end").alias("final_code"),
        col("hops").cast("int"),
        isnull("end").alias("endless"),
    )


def fuzzy_match_unknown_materials(bom: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each material missing from the catalog to the item codes within an edit distance of one."""
    catalog_codes = get_catalog_items(catalog).select("code")
    bom_usage = bom.groupBy(code("material_code", "unknown_code")).agg(
        count("*").alias("bom_rows")
    )
    unmatched = bom_usage.join(
        catalog_codes.toDF("unknown_code"), "unknown_code", "left_anti"
    )
    matches = materialize(
        find_pairs_within_one_edit(
            unmatched.select("unknown_code"), catalog_codes.toDF("candidate_code")
        )
    )
    candidate_counts = matches.groupBy("unknown_code").agg(
        count("*").alias("candidate_count")
    )
    return skew_join(
        matches, bom_usage.join(candidate_counts, "unknown_code"), "unknown_code"
    )


def find_missing_master_data(
    backlog: DataFrame, erp: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return backlog products that are missing a catalog entry, a routing or a sheet recipe."""
    catalog = erp.read(CATALOG_ENTRIES)
    products_by_flag = {
        "has_entry": get_catalog_items(catalog).withColumnRenamed(
            "code", "product_code"
        ),
        "has_routing": erp.read(ROUTINGS)
        .filter(isnotnull("process_code"))
        .select(code("product_code")),
        "has_recipe": filter_valid_entries(
            extract_recipes(erp.read(BOM), catalog, rules)
        ),
    }
    # Union the four inputs so that one aggregation replaces three joins.
    combined = backlog.select("product_code", "pending_qty", "due_ts")
    for flag, products in products_by_flag.items():
        combined = combined.unionByName(
            products.select("product_code", lit(True).alias(flag)),
            allowMissingColumns=True,
        )
    return (
        combined.filter(isnotnull("product_code"))
        .groupBy("product_code")
        .agg(
            *[(count(flag) > 0).alias(flag) for flag in products_by_flag],
            count("pending_qty").alias("line_count"),
            F.sum("pending_qty").alias("pending_qty"),
            F.min("due_ts").alias("first_due_ts"),
        )
        .filter((col("line_count") > 0) & ~least(*products_by_flag))
    )


def find_price_outliers(
    order_lines: DataFrame, factor: float = 5, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median price."""
    priced_lines = order_lines.select(
        "line_seq",
        "order_no",
        code("product_code"),
        finite_or_null("unit_price").alias("unit_price"),
    ).filter(isnotnull("product_code") & (col("unit_price") > 0))
    medians = exact_medians(priced_lines, ["product_code"], "unit_price").filter(
        col("size") >= min_lines
    )
    price = col("unit_price")
    median = col("median")
    direction = (
        when(price > factor * median, "high")
        .when(price * factor < median, "low")
        .alias("direction")
    )
    return (
        skew_join(priced_lines, medians, "product_code")
        .select(
            *priced_lines.columns,
            median.alias("median_price"),
            col("size").alias("priced_lines"),
            direction,
        )
        .filter(isnotnull("direction"))
    )


def find_duplicate_customers(customers: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return customers that have multiple accounts under the same normalized name, with their combined backlog."""
    accounts = customers.select(
        code("customer_code"), name_key("customer_name").alias("name_key")
    ).distinct()
    backlog_totals = backlog.groupBy("customer_code").agg(
        count("*").alias("lines"), F.sum("pending_qty").alias("qty")
    )
    return (
        accounts.join(backlog_totals, "customer_code", "left")
        .groupBy("name_key")
        .agg(
            F.min("customer_code").alias("master_code"),
            # Exclude accounts with empty names via this count. A filter would make Spark normalize each name twice.
            count_if(col("name_key") != "").alias("account_count"),
            total("lines").alias("line_count"),
            total("qty").alias("pending_qty"),
        )
        .filter(col("account_count") > 1)
    )


def compare_run_times(
    items: DataFrame, status: DataFrame, processes: DataFrame
) -> DataFrame:
    """Compare each process's standard seconds per unit with the value measured from its finished items.

    A linear regression of time on quantity separates setup time from time per unit, which a plain average
    would overstate for small batches. The fit is non-negative least squares. Both coefficients are null
    unless the process has timed items with different quantities.
    """
    units = col("produced_qty").cast("double")
    seconds = col("total_time").cast("double") * 60
    intercept = regr_intercept(seconds, units)
    slope = regr_slope(seconds, units)
    slope_through_origin = F.sum(seconds * units) / F.sum(units * units)
    measured_times = (
        filter_timed_work(status)
        .join(items.select("id", code("process_code")), "id")
        .groupBy("process_code")
        .agg(
            count("*").alias("item_count"),
            (
                when(slope < 0, avg(seconds))
                .when(intercept < 0, 0)
                .otherwise(intercept)
                / 60
            ).alias("setup_minutes"),
            when(slope < 0, 0)
            .when(intercept < 0, slope_through_origin)
            .otherwise(slope)
            .alias("measured_seconds"),
        )
    )
    standard_times = processes.select(
        "process_code", "category", col("run_time").alias("standard_seconds")
    )
    return standard_times.join(measured_times, "process_code", "left").fillna(
        0, "item_count"
    )
