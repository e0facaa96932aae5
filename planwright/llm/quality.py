"""Text quality scoring with k-nearest neighbours in a latent semantic space.

Words, word shapes and repetition indicators are hashed into a fixed-size term vector. Term weights are
reduced with a truncated SVD fitted on a bounded sample of labelled texts. The sample's vectors are
broadcast, and each text is compared with all of them in an exact, blockwise search. The score is the
weighted mean label of the nearest neighbours, with weights that increase with cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from planwright.llm.arrays import (
    combine_hashes,
    from_binary,
    hash_strings,
    split_words,
    counts_to_offsets,
    to_binary,
)
from planwright.llm.batches import Columns, select_id_and_text, map_chunks, map_texts
from planwright.operators.joins import semi_join

WORD_TERMS = SHAPE_TERMS = 384
TERMS = WORD_TERMS + SHAPE_TERMS + 2
TEXTS_PER_BLOCK = 128

# Bit flags for the character class of each byte in a word. Non-ASCII bytes are treated as lowercase.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".,;:'\"()-")] = _PUNCTUATION


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the projection from terms to the latent space and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's k nearest neighbours, including ties with the k-th.

        Texts with no words score 0. Texts with no positive similarity to any labelled example score 0.5.
        """
        terms = _term_weights(texts)
        embeddings = _l2_normalize(terms @ self.projection)
        scores = np.full(len(texts), 0.5)
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if kth else 0, TEXTS_PER_BLOCK):
            similarities = embeddings[start : start + TEXTS_PER_BLOCK] @ self.vectors.T
            rows, neighbour_indices = np.nonzero(
                similarities >= np.partition(similarities, kth)[:, [kth]] - 1e-9
            )
            weights = (
                np.maximum(similarities[rows, neighbour_indices], 0) ** self.sharpness
            )
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices]
            )
            total_weight = np.bincount(rows, weights)
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + TEXTS_PER_BLOCK],
                where=total_weight > 0,
            )
        return scores * terms.any(axis=1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 16.0,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents, sampled by hash from those with a `quality` in `labels`.

    Labels other than 0 and 1, and labels with a null ID or no matching document, are ignored. Multiple labels
    for an ID are averaged, and an ID with multiple texts uses the lexicographically greatest. Each neighbour is
    weighted by its cosine similarity raised to the power `sharpness`.
    """
    texts = select_id_and_text(docs)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = semi_join(
        mean_labels, texts.select("doc_id").distinct(), "doc_id"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    examples = texts.join(broadcast(matched_labels.limit(max_examples)), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = (
        map_chunks(examples, _extract_terms, "doc_id long, label double, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )

    terms = (
        from_binary(sample["terms"], np.float16).reshape(-1, TERMS).astype(np.float32)
    )
    idf = 1 + np.log(
        (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)), dtype=np.float32
    )
    tfidf = _l2_normalize(terms * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, ::-1][
        :, : min(dimensions, len(terms))
    ]
    vectors = _l2_normalize((tfidf @ components).astype(np.float64))
    projection = (idf[:, None] * components).astype(np.float64)
    return QualityModel(
        projection, vectors, sample["label"].to_numpy(), neighbours, sharpness
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with a quality score from 0 to 1, based only on `text`. Null texts score 0."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        output_col,
        map_texts(docs, lambda texts: broadcast_model.value.score(texts), "double"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    scored_df = with_quality_score(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= min_score).select("row.*")


def _extract_terms(chunk: pa.RecordBatch) -> Columns:
    terms = to_binary(
        _term_weights(chunk["text"]).astype(np.float16), np.full(len(chunk), TERMS)
    )
    return {"doc_id": chunk["doc_id"], "label": chunk["label"], "terms": terms}


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term count."""
    words = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    vocab_hashes = hash_strings(words.vocabulary)
    word_terms = (vocab_hashes % WORD_TERMS).astype(np.int64)
    shape_terms = (
        WORD_TERMS + (_hash_word_shapes(words.vocabulary) >> 32) % SHAPE_TERMS
    ).astype(np.int64)

    word_hashes = vocab_hashes[words.ids]
    repeated_word_rows = rows[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    ]
    trigrams = (
        rows[2:].astype(np.uint64) << 40
        | combine_hashes(
            combine_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:]
        )
        >> 24
    )
    trigrams = np.sort(trigrams[rows[2:] == rows[:-2]])
    repeated_trigram_rows = (trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40).astype(
        np.int64
    )

    flat_indices = [
        rows * TERMS + word_terms[words.ids],
        rows * TERMS + shape_terms[words.ids],
        repeated_word_rows * TERMS + TERMS - 2,
        repeated_trigram_rows * TERMS + TERMS - 1,
    ]
    return np.sqrt(
        np.bincount(np.concatenate(flat_indices), minlength=len(texts) * TERMS)
    ).reshape(-1, TERMS)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's length bucket, first byte class, remaining byte classes and trailing punctuation or symbol."""
    data = from_binary(words, np.uint8)
    sizes = pc.binary_length(words).to_numpy()
    starts = counts_to_offsets(sizes)
    byte_classes = _BYTE_CLASSES[data]
    last_indices = starts + sizes - 1
    first_class = byte_classes[starts]
    trailing_symbol = data[last_indices] * (byte_classes[last_indices] >= _PUNCTUATION)
    byte_classes[starts] = 0
    features = [
        first_class,
        np.bitwise_or.reduceat(byte_classes, starts),
        trailing_symbol,
        np.digitize(sizes, [5, 16]).astype(np.uint8),
    ]
    packed = np.stack(features, axis=1).view(np.uint32).ravel().astype(np.uint64)
    return combine_hashes(packed, packed)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
