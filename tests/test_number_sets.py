"""Tests for bitmap-backed integer sets."""

import pytest

from planwright.operators import number_sets
from planwright.operators.number_sets import BitmapSet
from tests.support import create_df, collect_sorted


@pytest.mark.parametrize("most_words", [0, 100])
def test_membership_is_exact_with_and_without_broadcast(spark, monkeypatch, most_words):
    def make_df(values):
        return create_df(spark, "n bigint", [(value,) for value in values])

    monkeypatch.setattr(number_sets, "MAX_BROADCAST_WORDS", most_words)
    members = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    non_members = [None, -64, 1, 31, 127, 127, 2**32, 2**63 - 2]
    bitmap = BitmapSet(
        make_df([None, *members[4:]]), "n", BitmapSet(make_df(members[:4]), "n")
    )
    assert bitmap.is_broadcast == bool(most_words)
    assert collect_sorted(
        bitmap.inside(make_df(members + non_members), "n")
    ) == collect_sorted(make_df(members))
    assert collect_sorted(
        bitmap.outside(make_df(members + non_members), "n")
    ) == collect_sorted(make_df(non_members))
