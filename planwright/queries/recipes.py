"""Recipe sync queries and recipe-based reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from planwright.jobs.cycle import counts_of
from planwright.jobs.recipe_sync import (
    RECIPE_CHANGES,
    REJECTED_RECIPES,
    dedupe_stored_recipes,
    sync_recipes,
)
from planwright.plans import demand, recipes
from planwright.plans.backlog import open_order_backlog
from planwright.queries.defaults import create_counts_df, create_scratch_targets
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import BOM, CATALOG_ENTRIES, RECIPES
from planwright.sources.parquet import ParquetTables


def recipe_extract(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the BOM entries for sheet materials, with corrected codes and a reject reason for invalid entries."""
    source = ParquetTables(spark, data_dir)
    return recipes.extract_recipes(
        source.read(BOM), source.read(CATALOG_ENTRIES), rules
    )


def distinct_sheet_recipes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every distinct combination of product, sheet, description and quantity ever entered."""
    return recipe_extract(spark, data_dir, rules).select(*RECIPES.columns).distinct()


def recipe_sync(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the recipe sync and return the stored recipes with the action applied to each."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, RECIPES)
    actions = sync_recipes(source, targets, rules).compared.select(
        *RECIPES.key, "action"
    )
    return targets.read(RECIPES).join(actions, recipes.RECIPE_KEY)


def recipe_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored recipes by product and material, and report the number of rows removed per key."""
    return dedupe_stored_recipes(
        create_scratch_targets(ParquetTables(spark, data_dir), RECIPES)
    )


def recipe_change_log(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the recipe sync and return its change log of inserts and updates, with old and new values."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, RECIPES)
    sync_recipes(source, targets, rules)
    return targets.read(RECIPE_CHANGES).drop("logged_ts")


def recipe_quarantine(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the recipe sync and return the rejected entries with their reject reasons."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, RECIPES)
    sync_recipes(source, targets, rules)
    return targets.read(REJECTED_RECIPES)


def recipe_sync_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the recipe sync twice and return the counts for both runs. The second shows that the sync is idempotent."""
    source = ParquetTables(spark, data_dir)
    targets = create_scratch_targets(source, RECIPES)
    run_counts = [
        {"run_no": run_no, **counts_of(sync_recipes(source, targets, rules))}
        for run_no in (1, 2)
    ]
    return create_counts_df(spark, run_counts).withColumn(
        "run_no", col("run_no").cast("int")
    )


def recipe_versions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each recipe's history, with one version per entry that changed its values."""
    return recipes.build_recipe_history(recipe_extract(spark, data_dir, rules))


def obsolete_recipe_cleanup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the recipe sync, deleting recipes missing from the source extract, and return the reason for each deletion."""
    source = ParquetTables(spark, data_dir)
    report = sync_recipes(
        source, create_scratch_targets(source, RECIPES), rules, drop_obsolete=True
    )
    return recipes.find_obsolete_recipes(
        report.compared, source.read(BOM), source.read(CATALOG_ENTRIES), rules
    )


def sheet_demand(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the backlog's sheet demand per material and due month, using the latest recipes."""
    backlog = open_order_backlog(ParquetTables(spark, data_dir), rules)
    return demand.compute_sheet_demand(
        backlog, recipes.get_latest_recipes(recipe_extract(spark, data_dir, rules))
    )
