"""Tests comparing set similarity and fuzzy code matching with brute-force pairwise results."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest

from planwright.operators import similarity, spelling
from tests.support import get_executed_plan, create_df, collect_sorted


def make_overlapping_sets():
    """Generate variants of base sets of 2 to 30 members by dropping or adding a few members."""
    rng, sets = random.Random(5), []
    for size in [*range(2, 16), 20, 30]:
        base = rng.sample(range(45), size)
        for _ in range(9):
            subset = rng.sample(base, size - rng.randrange(2))
            sets.append({*subset, *rng.sample(range(45), rng.randrange(3))})
    return sets


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_finds_each_similar_pair_once_with_exact_jaccard_similarity(
    spark, threshold, monkeypatch
):
    monkeypatch.setattr(similarity, "OWNERS_PER_BLOCK", 2)
    sets = make_overlapping_sets()
    expected = [
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(threshold))
    ]
    members_df = create_df(
        spark,
        "owner int, member int",
        [(owner, member) for owner, members in enumerate(sets) for member in members],
    )
    assert len(expected) > 30
    assert (
        collect_sorted(similarity.find_similar_sets(members_df, threshold, min_size=3))
        == expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for index, char_b in enumerate(b):
            row.append(
                min(
                    prev_row[index] + (char_a != char_b),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("broadcast_bytes", [0, spelling.MAX_BROADCAST_BYTES])
def test_finds_all_pairs_within_one_edit(spark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("aAñ\N{PACKAGE}", repeat=length)
    ]
    distances = [
        (a, b, edit_distance(a.upper(), b.upper())) for a, b in product(texts, texts)
    ]
    rows = [(text,) for text in [*texts, None]]
    pairs_df = spelling.find_pairs_within_one_edit(
        create_df(spark, "typed string", rows), create_df(spark, "listed string", rows)
    )
    assert collect_sorted(pairs_df) == sorted(
        pair for pair in distances if pair[2] <= 1
    )
    assert ("Broadcast" in get_executed_plan(pairs_df)) == bool(broadcast_bytes)
