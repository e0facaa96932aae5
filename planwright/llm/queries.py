"""Predefined queries over the corpus operators. Each takes a SparkSession and a directory of Parquet tables.

The directory contains `documents` (`doc_id`, `text`, `source`), `labels` (`doc_id`, `quality`) and `embeddings`
(`vec_id`, `embedding`). The queries never write to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from planwright.llm.embeddings import find_near_duplicate_vectors
from planwright.llm.language_model import score_documents
from planwright.llm.licenses import scan_licenses
from planwright.llm.minhash import near_duplicates
from planwright.llm.mixing import DataMixture, round_robin_weights
from planwright.llm.packing import pack_pieces
from planwright.llm.quality import QualityModel, fit_quality_model, with_quality_score
from planwright.llm.repeats import remove_repeated_substrings
from planwright.llm.secrets import DETECTORS, LIVE, scan_secrets
from planwright.llm.tokens import tokenize_into_pieces

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3

FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate for rows in `fold`, assigned by the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train a quality model on `docs`, holding out the labels in the test fold."""
    return fit_quality_model(
        docs,
        spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
            ~in_fold(QUALITY_TEST_FOLD)
        ),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four of the five folds."""
    return score_documents(
        read_documents(spark, sf_dir), training=~in_fold(LANGUAGE_TEST_FOLD)
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated substrings of at least 400 bytes."""
    return remove_repeated_substrings(
        read_documents(spark, sf_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's placement in 4096-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, sf_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the words sampled per document, with round-robin source weights 5, 2, 1 and at most three epochs."""
    return DataMixture(
        read_documents(spark, sf_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).plan()


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest detection confidence."""

    def format_labels(labels: str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(read_documents(spark, sf_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("detections.label").alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates(read_documents(spark, sf_dir), width=4, threshold=0.8).drop(
        "text_hash"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts by kind, all spans, and the spans classified as live."""

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind, *_, is_base in DETECTORS
            if is_base
        ],
        sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        format_spans(filter_findings("verdict", LIVE)).alias("live_spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's k-nearest-neighbour quality score and whether it meets `MIN_QUALITY`."""
    docs = read_documents(spark, sf_dir)
    return with_quality_score(docs, train_quality_model(spark, docs, sf_dir)).select(
        "doc_id",
        in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )
