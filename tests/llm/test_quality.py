"""Tests for the nearest-neighbor quality classifier on held-out documents. The low-quality text is synthetic."""

import pytest

from planwright.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    with_quality_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(doc_id):
    words = generate_text(doc_id, 30 + doc_id % 90).split()
    low_quality_variants = {
        0: "!! ".join(words).upper(),
        1: " | ".join(words),
        2: " ".join(sorted(words[:3] * 20)),
    }
    return low_quality_variants.get(doc_id % 10, " ".join(words))


def is_good(doc_id):
    return int(doc_id % 10 > 2)


ROWS = [*[(doc_id, make_text(doc_id)) for doc_id in range(400)], *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (5, None), (5, 1), (7777, 0), (9001, 0), (9007, 1)]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, is_good(doc_id)) for doc_id in range(300)] + edge_case_labels,
    )
    return fit_quality_model(documents(spark, ROWS), labels_df, max_examples=250)


def test_filter_drops_only_low_quality_held_out_docs_and_preserves_columns(
    spark, model
):
    filtered_df = filter_by_quality(
        documents(spark, ROWS[300:400]), model, min_score=0.3
    )
    assert len(model.labels) == 250
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, [row for row in ROWS[300:400] if is_good(row[0])])
    )


def test_edge_case_rows_have_valid_scores(spark, model):
    scored = collect_sorted(
        with_quality_score(documents(spark, EDGE_CASE_ROWS), model), "doc_id", "score"
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [score for doc_id, score in scored if doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]
    assert [score for doc_id, score in scored if doc_id in (None, -9006, 9007)] == [
        1,
        1,
        1,
        1,
    ]


def test_model_without_training_examples_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 1)])
    )
    assert collect_sorted(
        with_quality_score(documents(spark, [(1, "some words")]), model), "score"
    ) == [(0.5,)]
    assert collect_sorted(with_quality_score(documents(spark, []), model)) == []
