"""Tests for each stage of the corpus pipeline. The low-quality text and the password are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from planwright.llm.storage import MaterializedFrame
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"
CLEAN_ROWS = [(i, generate_text(i, 60 + i)) for i in range(40)]
LOW_QUALITY_ROWS = [
    (i, "!! ".join(generate_text(i, 50).upper().split())) for i in range(100, 125)
]
DUPLICATE_ROWS = [(200, CLEAN_ROWS[1][1]), (201, f"{CLEAN_ROWS[2][1]} and more")]
SECRET_ROW = (300, f"{generate_text(300, 80)} password=madeUp4TheTest9")
ROWS = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *DUPLICATE_ROWS, SECRET_ROW, *EDGE_CASE_ROWS]


def write_corpus(data_dir, spark, rows, labels):
    rows_with_metadata = [
        (*row, None, ["a", "b", None][i % 3], None) for i, row in enumerate(rows)
    ]
    documents(spark, rows_with_metadata, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_ROWS + LOW_QUALITY_ROWS
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), spark, ROWS, labels)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = MaterializedFrame(
            stage(spark, docs_df, data_dir)
        ).rows
    return stage_outputs


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id"))


def test_all_stages_except_last_preserve_schema(after):
    assert [df.dtypes == after["input"].dtypes for df in after.values()] == [
        True
    ] * 5 + [False]


def test_quality_stage_drops_low_quality_and_empty_docs_and_keeps_clean_docs(after):
    retained_ids = count_doc_ids(after["quality"]).keys()
    assert retained_ids >= {
        doc_id for doc_id, _ in (*CLEAN_ROWS, *DUPLICATE_ROWS, SECRET_ROW)
    }
    assert retained_ids.isdisjoint(
        [9001, 9002, 9003, *(doc_id for doc_id, _ in LOW_QUALITY_ROWS)]
    )


def test_deduplication_stage_removes_only_duplicates(after):
    assert count_doc_ids(after["quality"]) - count_doc_ids(
        after["near_duplicates"]
    ) == {200: 1, 201: 1, 9007: 1}


def test_secrets_stage_redacts_only_the_password(after):
    redacted_text = f"{generate_text(300, 80)} password=[SECRET]"
    original_texts = dict(collect_sorted(after["near_duplicates"], "doc_id", "text"))
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (original_texts | {300: redacted_text}).items()
    ]
    assert collect_sorted(after["secrets"], "doc_id", "text", "n_chars") == expected


def test_packing_stage_includes_every_sampled_copy(after):
    assert max(count_doc_ids(after["mixing"]).values()) == 3
    assert count_doc_ids(after["packing"].filter("piece = 0")) == count_doc_ids(
        after["mixing"]
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_corpus(tmp_path, spark, [], []))
        )
        == []
    )
