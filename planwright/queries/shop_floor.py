"""Shop floor activity reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import shop_floor
from planwright.queries.defaults import FIRST_DAY, RUN_DATE
from planwright.schemas import RECIPES, WORK_HISTORY, WORK_ITEMS, WORK_STATUS
from planwright.sources.parquet import ParquetTables


def status_history_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status rows whose state or produced quantity does not match the item's history."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.find_status_mismatches(
        source.read(WORK_STATUS), source.read(WORK_HISTORY)
    )


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored order's progress across all of its work items."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_order_progress(
        source.read(WORK_ITEMS), source.read(WORK_STATUS)
    )


def sheet_usage_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute waste per sheet material by comparing actual usage with the usage expected from recipes."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_sheet_usage_variance(
        source.read(WORK_ITEMS), source.read(WORK_STATUS), source.read(RECIPES)
    )


def on_time_completion(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the on-time completion rate per category and due month, with subtotals."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_on_time_completion(
        source.read(WORK_ITEMS), source.read(WORK_HISTORY), run_date
    )


def rework_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often work was reopened after being reported done, per category and month."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_rework(source.read(WORK_ITEMS), source.read(WORK_HISTORY))


def operator_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's completed work and production rate per category, compared with the category baseline."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_operator_output(
        source.read(WORK_ITEMS), source.read(WORK_STATUS)
    )


def category_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions between step categories within orders, with wait times in hours."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.handoffs(source.read(WORK_ITEMS), source.read(WORK_HISTORY))


def work_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work item's state intervals, with the quantity produced in each interval."""
    return shop_floor.build_state_intervals(
        ParquetTables(spark, data_dir).read(WORK_HISTORY)
    )


def daily_work_in_progress(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count the started but unfinished items per category at the end of each day."""
    source = ParquetTables(spark, data_dir)
    return shop_floor.compute_daily_work_in_progress(
        source.read(WORK_ITEMS), source.read(WORK_HISTORY), first_day, run_date
    )
