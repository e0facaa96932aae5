"""Tests for recipe and code correction reports, with hand-computed expected results."""

from decimal import Decimal

import pytest

from planwright.queries import quality, recipes
from tests.support import make_records, collect_sorted


@pytest.fixture(scope="module")
def result_of(run_on_rows):
    """Run the reports on data where a sync updates A's sheet recipe, inserts D's and leaves B's unchanged."""
    return run_on_rows(
        recipes.recipe_sync_summary,
        recipes.recipe_extract,
        recipes.distinct_sheet_recipes,
        recipes.recipe_dedupe,
        recipes.recipe_change_log,
        recipes.recipe_versions,
        recipes.obsolete_recipe_cleanup,
        quality.code_correction_impact,
        quality.code_correction_chains,
        quality.unknown_material_matches,
        catalog_entries=make_records(
            "code kind description corrected_code",
            ("S1", "ITEM", "Placa fina", None),
            ("S2", "ITEM", "Placa doble", None),
            ("OLD", "ITEM", "Placa vieja", "S1"),
            ("OLDER", "ITEM", "Placa antigua", "OLD"),
            ("LOOP", "ITEM", "Tinta", "LOOP"),
            ("GLUE", "ITEM", "Adhesivo para placa", None),
        ),
        bom=make_records(
            "src_seq product_code material_code material_qty",
            (1, "A", "S1", 1),
            (2, "A", "S1", 1),
            (3, "A", "OLD", 2.0005),
            (4, "B", "S2", 1),
            (5, "B", "GLUE", 1),
            (6, None, "S1", 1),
            (7, "C", "S2", 1e7),
            (8, "D", "OLDER", 3),
            (9, "D", "s1", 1),
        ),
        recipes=make_records(
            "product_code material_code item_desc material_qty",
            ("A", "S1", "Placa fina", Decimal(1)),
            ("A ", "S1", "Placa gruesa", Decimal("0.5")),
            ("A", "OLD", "Placa vieja", Decimal(2)),
            ("B", "S2", " Placa doble ", Decimal(1)),
            ("B", "GLUE", "Adhesivo", Decimal(1)),
            ("B", "S1", "Placa fina", Decimal(1)),
            ("Z", "S1", "Placa fina", Decimal(1)),
        ),
    )


def test_recipe_extract_selects_sheets_and_applies_single_hop_corrections(result_of):
    assert collect_sorted(result_of(recipes.recipe_extract)) == [
        (1, "A", "S1", "Placa fina", 1, None),
        (2, "A", "S1", "Placa fina", 1, None),
        (3, "A", "S1", "Placa vieja", 2.0005, None),
        (4, "B", "S2", "Placa doble", 1, None),
        (6, None, "S1", "Placa fina", 1, "null_product"),
        (7, "C", "S2", "Placa doble", 1e7, "qty_overflow"),
        (8, "D", "OLD", "Placa antigua", 3, None),
    ]


def test_distinct_sheet_recipes_removes_only_exact_duplicates(result_of):
    assert collect_sorted(result_of(recipes.distinct_sheet_recipes)) == [
        (None, "S1", "Placa fina", 1),
        ("A", "S1", "Placa fina", 1),
        ("A", "S1", "Placa vieja", 2.0005),
        ("B", "S2", "Placa doble", 1),
        ("C", "S2", "Placa doble", 1e7),
        ("D", "OLD", "Placa antigua", 3),
    ]


def test_recipe_dedupe_takes_description_and_quantity_from_same_row(result_of):
    deduplicated_rows = collect_sorted(result_of(recipes.recipe_dedupe))
    assert len(deduplicated_rows) == 6
    assert [row for row in deduplicated_rows if row[-1]] == [
        ("A", "S1", "Placa fina", 1, 1)
    ]


def test_change_log_ignores_padding_only_differences(result_of):
    assert collect_sorted(result_of(recipes.recipe_change_log)) == [
        (
            "A",
            "S1",
            "A:S1",
            "update",
            "Placa fina",
            "Placa vieja",
            1,
            Decimal("2.001"),
            True,
            True,
        ),
        ("D", "OLD", "D:OLD", "insert", None, "Placa antigua", None, 3, True, True),
    ]


def test_recipe_sync_is_idempotent(result_of):
    assert collect_sorted(result_of(recipes.recipe_sync_summary)) == [
        (1, 7, 2, 2, 1, 1, 1, 4, 1),
        (2, 7, 2, 2, 0, 0, 3, 4, 0),
    ]


def test_unchanged_values_do_not_create_new_version(result_of):
    assert collect_sorted(result_of(recipes.recipe_versions)) == [
        ("A", "S1", 1, "Placa fina", 1, 1, 3),
        ("A", "S1", 2, "Placa vieja", Decimal("2.001"), 3, None),
        ("B", "S2", 1, "Placa doble", 1, 4, None),
        ("D", "OLD", 1, "Placa antigua", 3, 8, None),
    ]


def test_cleanup_reports_reason_for_each_obsolete_recipe(result_of):
    assert collect_sorted(
        result_of(recipes.obsolete_recipe_cleanup),
        "product_code",
        "material_code",
        "reason",
    ) == [
        ("A", "OLD", "code_corrected"),
        ("B", "GLUE", "filtered_out"),
        ("B", "S1", "pair_gone"),
        ("Z", "S1", "product_gone"),
    ]


def test_correction_impact_reports_recipe_key_collisions(result_of):
    assert collect_sorted(result_of(quality.code_correction_impact)) == [
        ("LOOP", "LOOP", True, 0, 0, 0, 0),
        ("OLD", "S1", True, 1, 1, 1, 1),
        ("OLDER", "OLD", True, 1, 1, 0, 0),
    ]


def test_correction_chains_resolve_to_final_code(result_of):
    assert collect_sorted(result_of(quality.code_correction_chains)) == [
        ("LOOP", "LOOP", None, None, True),
        ("OLD", "S1", "S1", 1, False),
        ("OLDER", "OLD", "S1", 2, False),
    ]


def test_unknown_codes_match_case_insensitively_within_one_edit(result_of):
    assert collect_sorted(result_of(quality.unknown_material_matches)) == [
        ("s1", "S1", 0, 1, 2),
        ("s1", "S2", 1, 1, 2),
    ]
