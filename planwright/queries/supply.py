"""Queries that compare backlog demand with on-hand stock and open purchase orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import supply
from planwright.plans.backlog import open_order_backlog
from planwright.plans.bom import ProductStructure
from planwright.plans.recipes import extract_recipes, get_latest_recipes
from planwright.queries.defaults import RUN_DATE
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import BOM, CATALOG_ENTRIES
from planwright.sources.parquet import ParquetTables


def net_material_requirements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute quantities to make or buy net of stock and open purchases, and the first order each shortage affects."""
    source = ParquetTables(spark, data_dir)
    return supply.compute_net_requirements(
        ProductStructure(source.read(BOM)), open_order_backlog(source, rules), source
    )


def order_release_dates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute when all sheets are available for each open order, allocating stock and purchases by earliest due date."""
    source = ParquetTables(spark, data_dir)
    recipes = get_latest_recipes(
        extract_recipes(source.read(BOM), source.read(CATALOG_ENTRIES), rules)
    )
    return supply.compute_release_dates(
        open_order_backlog(source, rules), recipes, source, run_date
    )
