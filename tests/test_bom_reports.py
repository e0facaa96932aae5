"""Tests for bill of materials reports against hand-computed results for a kit, two similar products and two cycles."""

import pytest

from planwright.queries import bom
from tests.support import make_records, collect_sorted


@pytest.fixture(scope="module")
def result_of(run_on_rows):
    return run_on_rows(
        bom.current_bom,
        bom.bom_cycles,
        bom.bom_explosion,
        bom.product_critical_path,
        bom.product_families,
        bom.approx_similar_boms,
        bom=make_records(
            "src_seq product_code material_code material_qty",
            (1, "KIT", "BOX", 9),
            (2, "KIT ", "BOX", 2),
            (3, "KIT", "INK", 1),
            (4, "BOX", "INK", 0.5),
            (5, "BOX", "SHEET", 3),
            (6, "BOX", "GLUE", 7),
            (7, "BOX", "GLUE", None),
            (8, "BAG", "INK", 1),
            (9, "BAG", "SHEET", 1),
            (10, "BAG", "GLUE", 1),
            (11, "X", "Y", 1),
            (12, "Y", "X", 1),
            (13, "Y", "INK", 4),
            (14, "SELF", "SELF", 1),
        ),
        routings=make_records(
            "product_code process_code",
            ("KIT", "P1"),
            ("KIT", "P1"),
            ("BOX", "P1"),
            ("BOX", "P2"),
            ("BAG", "P3"),
        ),
        catalog_entries=make_records(
            "code kind run_time",
            ("P1", "PROCESS", 10),
            ("P2", "PROCESS", 5),
            ("P3", "PROCESS", -1),
        ),
    )


def test_current_bom_keeps_latest_record_even_with_null_quantity(result_of):
    deduplicated_rows = [
        row for row in collect_sorted(result_of(bom.current_bom)) if row[-1] > 1
    ]
    assert deduplicated_rows == [("BOX", "GLUE", None, 7, 2), ("KIT", "BOX", 2, 2, 2)]


def test_cycle_detection_excludes_materials_only_consumed_by_a_cycle(result_of):
    assert collect_sorted(result_of(bom.bom_cycles)) == [
        ("SELF", "SELF", 1),
        ("X", "X", 2),
        ("Y", "X", 2),
    ]


def test_explosion_multiplies_quantities_along_paths_and_sums_across_paths(result_of):
    assert collect_sorted(result_of(bom.bom_explosion)) == [
        ("BAG", "GLUE", 1, 1, 1, 1),
        ("BAG", "INK", 1, 1, 1, 1),
        ("BAG", "SHEET", 1, 1, 1, 1),
        ("BOX", "GLUE", 0, 1, 1, 1),
        ("BOX", "INK", 0.5, 1, 1, 1),
        ("BOX", "SHEET", 3, 1, 1, 1),
        ("KIT", "GLUE", 0, 1, 2, 2),
        ("KIT", "INK", 2, 2, 1, 2),
        ("KIT", "SHEET", 6, 1, 2, 2),
        ("Y", "INK", 4, 1, 1, 1),
    ]


def test_critical_path_deduplicates_routing_steps(result_of):
    assert collect_sorted(result_of(bom.product_critical_path)) == [
        ("BAG", 0, 0, 1),
        ("BOX", 15, 15, 1),
        ("KIT", 10, 25, 2),
        ("SELF", 0, 0, 0),
        ("X", 0, 0, 0),
        ("Y", 0, 0, 1),
    ]


def test_product_families_are_linked_by_subassemblies_not_raw_materials(result_of):
    assert collect_sorted(result_of(bom.product_families)) == [
        ("BAG", "BAG", 1),
        ("BOX", "BOX", 2),
        ("KIT", "BOX", 2),
        ("SELF", "SELF", 1),
        ("X", "X", 2),
        ("Y", "X", 2),
    ]


def test_bom_similarity_ignores_quantities(result_of):
    assert collect_sorted(result_of(bom.approx_similar_boms)) == [("BAG", "BOX", 3, 1)]
