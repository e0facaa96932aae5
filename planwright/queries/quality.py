"""Data quality audits for the planning tables, ERP referential integrity and master data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import audits, master_data
from planwright.plans.backlog import open_order_backlog, processes
from planwright.queries.defaults import RUN_DATE
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BOM,
    CATALOG_ENTRIES,
    CUSTOMERS,
    ORDER_LINES,
    RECIPES,
    SALES_ORDERS,
    WORK_ITEMS,
    WORK_STATUS,
)
from planwright.sources.parquet import ParquetTables


def target_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, orphaned rows and malformed values in the planning tables."""
    return audits.find_constraint_violations(ParquetTables(spark, data_dir))


def source_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and dangling ERP foreign keys, which cause the syncs to silently drop rows or leave fields blank."""
    return audits.measure_erp_referential_integrity(ParquetTables(spark, data_dir))


def work_item_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find stored work items whose order has since been deleted, closed, or had its date, lines or quantity changed."""
    source = ParquetTables(spark, data_dir)
    return audits.detect_item_drift(
        source.read(WORK_ITEMS),
        source.read(SALES_ORDERS),
        source.read(ORDER_LINES),
        rules,
    )


def stale_open_orders(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find orders that should be closed in the ERP because they are fully billed or have long been inactive."""
    return audits.find_orders_to_close(ParquetTables(spark, data_dir), run_date, rules)


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of a customer's earlier order. These may be legitimate reorders or double entries."""
    source = ParquetTables(spark, data_dir)
    return audits.find_duplicate_orders(
        source.read(SALES_ORDERS), source.read(ORDER_LINES)
    )


def code_correction_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many records each material code correction affects and where it causes key collisions."""
    source = ParquetTables(spark, data_dir)
    return master_data.compute_correction_impact(
        source.read(BOM), source.read(CATALOG_ENTRIES), source.read(RECIPES), rules
    )


def code_correction_chains(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each code correction to its final code, flagging multi-step chains and cycles."""
    return master_data.resolve_correction_chains(
        ParquetTables(spark, data_dir).read(CATALOG_ENTRIES), rules
    )


def unknown_material_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new corrections by fuzzy matching each unknown material to item codes within one edit."""
    source = ParquetTables(spark, data_dir)
    return master_data.fuzzy_match_unknown_materials(
        source.read(BOM), source.read(CATALOG_ENTRIES)
    )


def backlog_master_data_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find backlog products that can't be planned because a catalog entry, routing or sheet recipe is missing."""
    source = ParquetTables(spark, data_dir)
    return master_data.find_missing_master_data(
        open_order_backlog(source, rules), source, rules
    )


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: order lines priced above 5x or below 1/5 of the product's median price."""
    return master_data.find_price_outliers(
        ParquetTables(spark, data_dir).read(ORDER_LINES)
    )


def duplicate_customer_backlog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customers duplicated under multiple codes, with the combined backlog of their accounts."""
    source = ParquetTables(spark, data_dir)
    return master_data.find_duplicate_customers(
        source.read(CUSTOMERS), open_order_backlog(source, rules)
    )


def standard_time_review(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each process's measured setup time and seconds per unit with its standard, to help correct the catalog."""
    source = ParquetTables(spark, data_dir)
    return master_data.compare_run_times(
        source.read(WORK_ITEMS), source.read(WORK_STATUS), processes(source, rules)
    )
