"""Approximate profiling queries that accept a small, known error to run in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import estimates
from planwright.plans.backlog import pending_work
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import ORDER_LINES, SALES_ORDERS, WORK_ITEMS, WORK_STATUS
from planwright.sources.parquet import ParquetTables


def approx_backlog_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct order, product and line counts for pending work, per step category and overall."""
    return estimates.estimate_backlog_profile(
        pending_work(ParquetTables(spark, data_dir), rules)
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and customer counts over a trailing 90-day window for each order date."""
    source = ParquetTables(spark, data_dir)
    return estimates.estimate_active_products(
        source.read(ORDER_LINES), source.read(SALES_ORDERS)
    )


def approx_unit_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of actual seconds per unit, for reviewing standard run times."""
    source = ParquetTables(spark, data_dir)
    return estimates.estimate_unit_time_quantiles(
        source.read(WORK_ITEMS), source.read(WORK_STATUS)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find make-to-stock candidates: products that appear on at least 0.1% of order lines."""
    return estimates.estimate_frequent_products(
        ParquetTables(spark, data_dir).read(ORDER_LINES)
    )
