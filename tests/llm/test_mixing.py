"""Tests that source targets match an iterative reference allocation and that the data mixture meets them."""

from collections import Counter

import pytest

from planwright.llm.mixing import (
    DataMixture,
    round_robin_weights,
    allocate_source_targets,
    weights_by_source,
)
from planwright.operators.ordered import MAX_UNSLICED_ROWS_CONF
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import create_df, collect_sorted, settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["b"] * 30 + [
    "Z",
    "a",
    "a",
    "é",
    "é",
    "é",
    "é",
    None,
    None,
    None,
    None,
    None,
    None,
]
ROWS = [
    *[
        (i, generate_text(i, 20 + i % 31), SOURCES[i % len(SOURCES)])
        for i in range(600)
    ],
    *[(doc_id, text, "b") for doc_id, text in EDGE_CASE_ROWS],
    (9100, "", "wordless"),
]


def compute_expected_allocation(sizes, weights):
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return DataMixture(documents(spark, ROWS, SCHEMA), round_robin_weights([5, 2, 1]))


def test_each_source_is_within_half_a_document_of_target(mix):
    plan = mix.plan().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_allocation(
        sizes, {"Z": 5, "a": 2, "b": 1, "wordless": 5, "é": 2, None: 1}
    )
    assert targets["Z"] == 3 * sizes["Z"] and targets["b"] < sizes["b"]
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in plan if row.source == source) / 2
        )


def test_mixed_documents_match_planned_copy_counts(spark, mix):
    expected = [
        (doc_id,)
        for doc_id, copies in collect_sorted(mix.plan(), "doc_id", "copies")
        for _ in range(copies)
    ]
    assert mix.documents().columns == documents(spark, [], SCHEMA).columns
    assert collect_sorted(mix.documents(), "doc_id") == expected


def test_mixture_is_independent_of_row_order_and_partitioning(spark, mix):
    with settings(spark, {MAX_UNSLICED_ROWS_CONF: "0"}):
        reordered_mix = DataMixture(
            documents(spark, ROWS[::-1], SCHEMA), round_robin_weights([5, 2, 1])
        )
    assert collect_sorted(reordered_mix.plan()) == collect_sorted(mix.plan())


def test_excess_budget_fills_only_weighted_sources_to_epoch_cap(spark):
    sources_df = create_df(
        spark, "source string, source_size long", [("a", 10), ("b", 20), (None, 30)]
    )
    targets_df = allocate_source_targets(
        weights_by_source({"a": 1, "b": 9})(sources_df), budget=1000.0, max_epochs=2
    )
    assert collect_sorted(targets_df, "source", "target") == [
        (None, 0),
        ("a", 20),
        ("b", 40),
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert (
        collect_sorted(
            DataMixture(documents(spark, [], SCHEMA), round_robin_weights([1])).plan()
        )
        == []
    )
