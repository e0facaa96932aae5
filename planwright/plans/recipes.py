"""Extract, upsert and version recipes: the number of sheets of each material required per unit of a product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    length,
    rtrim,
    when,
)

from planwright.functions.numbers import finite_or_null
from planwright.functions.text import code, key_label, map_values, match_keywords, strip
from planwright.operators.dedupe import first_per_key, last_per_key
from planwright.operators.joins import skew_join, with_exists_flag
from planwright.operators.merge import INSERT, RETAINED, classify_changes, is_change
from planwright.operators.ordered import OrderedGroups, is_run_start
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import MAX_CODE_LENGTH, RECIPES, DECIMAL_10_3
from planwright.sources.scratch import materialize_with_count

RECIPE_KEY = list(RECIPES.key)
RECIPE_VALUE_COLUMNS = ["item_desc", "material_qty"]


def get_catalog_items(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each catalog item's `code`, `description` and replacement `corrected_code`, if any."""
    overrides = {
        old_code.rstrip(" "): new_code
        for old_code, new_code in rules.code_corrections.items()
    }
    corrected_code = rtrim(
        coalesce(map_values(rtrim("code"), overrides), "corrected_code")
    )
    return catalog.filter(col("kind") == "ITEM").select(
        code("code"), "description", corrected_code.alias("corrected_code")
    )


def normalize_bom_entries(bom: DataFrame) -> DataFrame:
    """Normalize BOM codes for comparison and replace non-finite quantities with null."""
    return bom.select(
        "src_seq",
        code("product_code"),
        code("material_code"),
        finite_or_null("material_qty").alias("material_qty"),
    )


def extract_recipes(
    bom: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract sheet material entries, with corrected codes and a `reject_reason` if they violate the target schema.

    The catalog lookup and description use the original material code. A single correction is applied afterwards.
    """
    sheet_materials = (
        get_catalog_items(catalog, rules)
        .filter(
            match_keywords(
                "description", rules.sheet_keywords, rules.non_sheet_keywords
            )
        )
        .withColumnsRenamed({"code": "material_code", "description": "item_desc"})
    )
    reject_reason = (
        when(isnull("product_code"), "null_product")
        .when(
            greatest(*[length(name) for name in RECIPE_KEY]) > MAX_CODE_LENGTH,
            "code_too_long",
        )
        .when(isnotnull("material_qty") & _cast_material_qty().isNull(), "qty_overflow")
    )
    return (
        skew_join(normalize_bom_entries(bom), sheet_materials, "material_code")
        .withColumn("material_code", coalesce("corrected_code", "material_code"))
        .select(
            "src_seq",
            *RECIPE_KEY,
            *RECIPE_VALUE_COLUMNS,
            reject_reason.alias("reject_reason"),
        )
    )


def _cast_material_qty() -> Column:
    return col("material_qty").try_cast(DECIMAL_10_3)


def filter_valid_entries(extracted: DataFrame) -> DataFrame:
    """Drop rejected rows and round quantities to the target's decimal type."""
    valid_entries = extracted.filter(isnull("reject_reason")).drop("reject_reason")
    return valid_entries.withColumn("material_qty", _cast_material_qty())


def get_latest_recipes(extracted: DataFrame) -> DataFrame:
    """Return the latest valid entry per product and material, with an `entries` count. Quantities are not summed."""
    return last_per_key(
        filter_valid_entries(extracted),
        RECIPE_KEY,
        ["src_seq", "item_desc"],
        count_as="entries",
    )


def dedupe_recipes(recipes: DataFrame) -> DataFrame:
    """Deduplicate stored recipes by product and material, counting the dropped duplicates in `removed_rows`."""
    normalized = recipes.withColumns({name: code(name) for name in RECIPE_KEY})
    deduplicated = first_per_key(
        normalized, RECIPE_KEY, RECIPE_VALUE_COLUMNS, count_as="removed_rows"
    )
    return deduplicated.withColumn("removed_rows", col("removed_rows") - 1)


def compare_recipes(stored_recipes: DataFrame, latest_recipes: DataFrame) -> DataFrame:
    """Diff the latest recipes against the stored ones for an upsert, ignoring whitespace around descriptions."""
    return classify_changes(
        dedupe_recipes(stored_recipes),
        latest_recipes,
        RECIPE_KEY,
        RECIPE_VALUE_COLUMNS,
        {"item_desc": strip},
    )


def merge_recipes(recipe_diff: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a recipe diff onto the target columns. Site-specific columns keep their stored values."""
    return recipe_diff.select(
        *[
            name if name in RECIPES.columns else col("old")[name].alias(name)
            for name in columns
        ]
    )


def build_change_log(recipe_diff: DataFrame) -> DataFrame:
    """Return one record per insert or update, with the old and new values and per-column change flags."""
    is_insert = col("action") == INSERT
    return recipe_diff.filter(is_change()).select(
        *RECIPE_KEY,
        key_label(RECIPE_KEY).alias("key_label"),
        "action",
        col("old.item_desc").alias("old_desc"),
        col("item_desc").alias("new_desc"),
        col("old.material_qty").alias("old_qty"),
        col("material_qty").alias("new_qty"),
        (is_insert | col("changed.item_desc")).alias("desc_changed"),
        (is_insert | col("changed.material_qty")).alias("qty_changed"),
    )


def find_obsolete_recipes(
    recipe_diff: DataFrame,
    bom: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the stored recipes that are no longer extracted from the source, each with a `reason`."""
    entries = normalize_bom_entries(bom)
    corrected_items = get_catalog_items(catalog, rules).filter(
        col("corrected_code") != col("code")
    )
    obsolete = recipe_diff.filter(col("action") == RETAINED).select(*RECIPES.columns)
    obsolete = with_exists_flag(obsolete, entries, "product_code", "product_listed")
    obsolete = with_exists_flag(
        obsolete,
        corrected_items.withColumnRenamed("code", "material_code"),
        "material_code",
        "corrected",
    )
    obsolete = with_exists_flag(obsolete, entries, RECIPE_KEY, "pair_listed")
    reason = (
        when(~col("product_listed"), "product_gone")
        .when(col("corrected"), "code_corrected")
        .when(~col("pair_listed"), "pair_gone")
        .otherwise("filtered_out")
    )
    return obsolete.select(*RECIPES.columns, reason.alias("reason"))


def build_recipe_history(extracted: DataFrame) -> DataFrame:
    """Build each recipe's SCD Type 2 history, with a version for every entry that differs from the previous one."""
    entries, row_count = materialize_with_count(
        filter_valid_entries(extracted).withColumn("item_desc", strip("item_desc"))
    )
    recipe_groups = OrderedGroups(
        entries, RECIPE_KEY, ["src_seq", "item_desc"], row_count
    )
    changes = recipe_groups.with_neighbours(entries, *RECIPE_VALUE_COLUMNS).filter(
        is_run_start(*RECIPE_VALUE_COLUMNS)
    )
    versions = recipe_groups.with_numbers(
        changes.select(*entries.columns), "version_no"
    )
    return recipe_groups.with_neighbours(versions, "src_seq").select(
        *RECIPE_KEY,
        "version_no",
        *RECIPE_VALUE_COLUMNS,
        col("src_seq").alias("from_seq"),
        col("next.src_seq").alias("to_seq"),
    )
