"""Tests for MinHash near-duplicate clustering against exact all-pairs Jaccard similarity."""

import itertools
import random

import pytest

from planwright.llm import components, minhash, shingles
from planwright.llm.minhash import (
    compute_min_collisions,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    compute_component_ids,
    generate_text,
    split_words,
)
from tests.support import collect_sorted

SHINGLE_SIZE = 4


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


ROWS = [
    *[(i, edited(generate_text(1, 100), i, i % 6)) for i in range(80)],
    *[(100 + i, edited(edited(generate_text(1, 100), 5, 4), i, 1)) for i in range(5)],
    *[(200 + i, make_numbered_words(5 * i, 5 * i + 60)) for i in range(12)],
    *[
        (300 + i, f"{generate_text(2, 50)} {generate_text(300 + i, 25)}")
        for i in range(20)
    ],
    *[(400 + i, generate_text(3, 30)) for i in range(20)],
    # Boundary cases: the first pair shares 40 of 50 shingles (exactly the threshold), the second 39 of 50.
    (500, make_numbered_words(1000, 1043)),
    (501, make_numbered_words(1000, 1053)),
    (502, make_numbered_words(2000, 2042)),
    (503, make_numbered_words(2000, 2053)),
    (600, "one\n"),
    (601, "one two"),
    (602, "two one"),
    *EDGE_CASE_ROWS,
]


def get_shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + SHINGLE_SIZE])
        for start in range(max(len(words) - SHINGLE_SIZE + 1, bool(words)))
    }


@pytest.fixture(scope="module")
def classes(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minhash, "POSTINGS_PER_TILE", 16)
        patch.setattr(minhash, "POSTINGS_PER_TASK", 2000)
        patch.setattr(shingles, "PAIRS_PER_CELL", 50)
        patch.setattr(components, "FINISHING_LINKS", 40)
        return near_duplicates(documents(spark, ROWS), SHINGLE_SIZE)


def test_connected_components_match_all_pairs_jaccard(classes):
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in ROWS if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    component_ids = compute_component_ids(shingle_sets, edges)
    assert [
        component_ids[doc_id] for doc_id in (211, 319, 501, 503, 602, 9002, 9004)
    ] == [200, 319, 500, 503, 602, 9002, 600]
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]
    assert collect_sorted(classes.drop("text_hash")) == [
        (None, 87, None, True),
        *expected,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, classes):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, classes)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == collect_sorted(
        classes.filter("kept"), "doc_id"
    )


def test_lower_false_negative_rate_requires_fewer_collisions():
    assert (
        compute_min_collisions(128, 0.8, 1e-9)
        < compute_min_collisions(128, 0.8, 1e-4)
        < 0.8 * 128
    )
    assert compute_min_collisions(128, 1.0, 1e-4) == 128


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted(near_duplicates(documents(spark, []))) == []
