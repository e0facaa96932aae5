"""Queries for the multi-level bill of materials (BOM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwright.plans import bom
from planwright.plans.backlog import open_order_backlog, build_routing_steps
from planwright.plans.bom import ProductStructure
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import BOM
from planwright.sources.parquet import ParquetTables


def current_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest BOM record per product and material, including non-sheet materials."""
    return bom.get_current_bom(ParquetTables(spark, data_dir).read(BOM))


def bom_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that contain themselves, directly or transitively, grouped by cycle."""
    return ProductStructure(ParquetTables(spark, data_dir).read(BOM)).cycles()


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's BOM through all sub-assemblies into raw material quantities per unit."""
    return ProductStructure(ParquetTables(spark, data_dir).read(BOM)).explosion()


def material_requirements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the backlog's gross requirements for each product, sub-assembly and raw material."""
    tables = ParquetTables(spark, data_dir)
    return ProductStructure(tables.read(BOM)).requirements(
        open_order_backlog(tables, rules)
    )


def weekly_material_schedule(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the backlog's demand for each purchased material across all BOM levels, by due week."""
    tables = ParquetTables(spark, data_dir)
    return ProductStructure(tables.read(BOM)).weekly_purchases(
        open_order_backlog(tables, rules)
    )


def product_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard seconds to make one unit of each product, assuming sub-assemblies are made in parallel."""
    tables = ParquetTables(spark, data_dir)
    return ProductStructure(tables.read(BOM)).critical_paths(
        build_routing_steps(tables)
    )


def material_where_used(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the products, open lines and open orders that a shortage of each material would affect."""
    tables = ParquetTables(spark, data_dir)
    return ProductStructure(tables.read(BOM)).where_used(
        open_order_backlog(tables, rules)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by shared sub-assemblies and must therefore be planned together."""
    return ProductStructure(ParquetTables(spark, data_dir).read(BOM)).families()


def approx_similar_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that share at least 80% of their materials, indicating variants or duplicates."""
    return bom.find_similar_products(ParquetTables(spark, data_dir).read(BOM))


def identical_bom_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with identical materials, returned as groups rather than pairs to keep the result small."""
    return bom.find_identical_products(ParquetTables(spark, data_dir).read(BOM))
