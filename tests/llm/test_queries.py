"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet
import pytest

from planwright.llm import queries, sql
from tests.llm.corpus import split_words
from tests.support import assert_df_equal, run_queries_concurrently

REFERENCE_SQL = {
    queries.repeated_passages: sql.REPEATED_PASSAGES_SQL,
    queries.text_duplicates: sql.TEXT_DUPLICATES_SQL,
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES_SQL,
    queries.source_mix: sql.SOURCE_TARGETS_SQL,
    queries.license_findings: sql.BASE_LICENSE_PHRASES_SQL,
}
QUERIES = (
    *REFERENCE_SQL,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.secret_findings,
    queries.quality_scores,
)
SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    futures = run_queries_concurrently(
        spark, {query: query for query in QUERIES}, medium_dir
    )
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(medium_dir):
    return (
        pyarrow.parquet.read_table(f"{medium_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(result_of, medium_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_df_equal(result_of(query).select(expected.column_names), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_docs(result_of, texts):
    scores = result_of(queries.language_model_scores).to_pandas()
    assert list(scores.held_out) == [
        assign_fold(doc_id) == 1 for doc_id in scores.doc_id
    ]
    assert list(scores.n_tokens) == [
        len(split_words(texts[doc_id])) + 1 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_quality_model_predicts_held_out_labels(result_of, medium_dir):
    labels = pyarrow.parquet.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    scores = result_of(queries.quality_scores).to_pandas().merge(labels)
    assert list(scores.held_out) == [
        assign_fold(doc_id) == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == scores.quality)[scores.held_out].mean() > 0.97


def test_packing_uses_near_optimal_sequence_count(result_of, texts):
    chunks = result_of(queries.packed_sequences).to_pandas()
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert set(chunks.doc_id) == set(texts.index) and sequence_lengths.max() == 4096
    assert len(sequence_lengths) < sequence_lengths.sum() / 4096 + 2


def test_license_labels_include_base_phrase_labels(result_of, texts):
    findings = result_of(queries.license_findings).to_pandas().set_index("doc_id")
    assert set(findings.index[findings.labels.str.contains("apache-2.0")]) == {
        doc_id
        for doc_id, text in texts.items()
        if "Apache License, Version 2.0" in text
    }
    for row in findings.itertuples():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (
            (row.n_base > 0)
            == (row.first_word <= row.last_word < row.n_words)
            == bool(row.base_labels)
        )
        assert (row.score > 0) == bool(row.labels)


def test_base_secret_findings_match_reference_regexes(result_of, texts):
    for row in result_of(queries.secret_findings).to_pandas().itertuples():
        text = texts[row.doc_id]
        matches = [
            *[
                ("assign", match)
                for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
                if len(match[2]) >= 12
            ],
            *[
                ("access", match)
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 18
            ],
            *[
                ("hex", match)
                for match in re.finditer("[0-9a-f]+", text)
                if len(match[0]) >= 16
            ],
        ]
        matches.sort(key=lambda item: item[1].start())
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}" for kind, match in matches
        ]
        kind_counts = Counter(kind for kind, _ in matches)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
