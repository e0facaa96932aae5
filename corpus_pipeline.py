"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last return
documents with the same columns. The first stage drops null and empty texts, and the second drops duplicate
rows. Nulls in other columns and extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from planwright.llm import queries
from planwright.llm.minhash import drop_near_duplicates, near_duplicates
from planwright.llm.mixing import DataMixture, round_robin_weights
from planwright.llm.packing import pack_pieces
from planwright.llm.quality import filter_by_quality
from planwright.llm.secrets import redact_secrets, scan_secrets
from planwright.llm.storage import MaterializedFrame
from planwright.llm.tokens import tokenize_into_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier scores as low quality, and those with no words."""
    return filter_by_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir), queries.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, near_duplicates(docs, width=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs, scan_secrets(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    return DataMixture(docs, round_robin_weights(queries.SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into pieces and assign each piece a sequence and an offset within it."""
    return pack_pieces(
        tokenize_into_pieces(docs, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = MaterializedFrame(stage(spark, docs, sf_dir)).rows
    return docs
