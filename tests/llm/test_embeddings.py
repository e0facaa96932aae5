"""Tests for near-duplicate embedding search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from planwright.llm import embeddings
from planwright.llm.embeddings import find_near_duplicate_vectors
from planwright.llm.quantizer import Quantizer
from tests.llm.corpus import documents, compute_component_ids
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, random):
    """Generate vectors in random directions with the given cosine similarities to the input unit vectors."""
    orthogonal = random.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def compute_exact_adjacency(vectors):
    normalized = unit(vectors.astype(np.float64))
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_exhaustive_probing_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_TILE", 64)
    random = np.random.default_rng(1)
    base_vectors = unit(random.normal(size=(200, 30)))
    near_threshold = make_vectors_at_cosines(
        base_vectors[:100], random.uniform(0.94, 0.96, (100, 1)), random
    )
    cluster = make_vectors_at_cosines(
        base_vectors[[0] * 150], random.uniform(0.96, 1, (150, 1)), random
    )
    vectors = np.concatenate(
        [
            base_vectors,
            3 * near_threshold,
            cluster,
            base_vectors[[1] * 20],
            2 * base_vectors[2:4],
        ]
    ).astype(np.float32)
    adjacency = compute_exact_adjacency(vectors)
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]

    invalid_vectors = 2 * [
        None,
        [],
        [0.0] * 30,
        [None] + [1.0] * 29,
        [math.nan] * 30,
        [math.inf] + [1.0] * 29,
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 1000),
        (2000, [1.0, 0.0]),
        (2000, [1.0, 0.0]),
        (2001, [5.0, 0.1]),
        (None, [1.0, 0.1]),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in edge_cases[: len(invalid_vectors)]
    ]
    expected += [(2000, 3, 2000, True), (2000, 3, 2000, True), (2001, 3, 2000, False)]
    df = documents(spark, [*enumerate(vectors.tolist()), *edge_cases], SCHEMA)
    assert collect_sorted(find_near_duplicate_vectors(df, deviations=math.inf)) == [
        (None, 3, 2000, False),
        *expected,
    ]


def test_default_probing_has_high_recall_at_threshold(spark):
    random = np.random.default_rng(2)
    base_vectors = unit(random.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosines(base_vectors, np.array(0.9501), random)]
    ).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        documents(spark, enumerate(vectors.tolist()), SCHEMA), max_sample=1000
    )
    actual = np.ravel([row[1] for row in collect_sorted(result_df)])
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def neighbouring_groups(random):
    """Generate two tight clusters at cosine similarity 0.96, each large enough to get its own inverted lists."""
    first_centroid = unit(random.normal(size=(1, 64)))
    centroids = np.concatenate(
        [
            first_centroid,
            make_vectors_at_cosines(first_centroid, np.array(0.96), random),
        ]
    )
    return make_vectors_at_cosines(
        np.repeat(centroids, 300, axis=0), np.array(0.9999), random
    )


def flat_group(random):
    """Generate one large cluster that varies along only two axes."""
    axes = np.linalg.qr(random.normal(size=(64, 3)))[0].T
    return unit(axes[0] + random.uniform(-0.4, 0.4, (1000, 2)) @ axes[1:])


def scattered_pairs(random):
    """Generate pairs just above the similarity threshold, far from the centroid of any inverted list."""
    base_vectors = unit(random.normal(size=(3000, 64)))
    return np.concatenate(
        [base_vectors, make_vectors_at_cosines(base_vectors, np.array(0.9501), random)]
    )


@pytest.mark.parametrize("planted", [neighbouring_groups, flat_group, scattered_pairs])
def test_default_search_finds_all_near_duplicate_pairs(spark, planted):
    random = np.random.default_rng(4)
    vectors = np.concatenate(
        [planted(random), unit(random.normal(size=(8000, 64)))]
    ).astype(np.float32)
    normalized = unit(vectors.astype(np.float64))
    adjacency = np.concatenate(
        [block @ normalized.T >= 0.95 for block in np.array_split(normalized, 20)]
    )
    np.fill_diagonal(adjacency, False)
    component_ids = compute_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    actual = collect_sorted(
        find_near_duplicate_vectors(
            documents(spark, enumerate(vectors.tolist()), SCHEMA)
        )
    )
    assert sum(row[1] for row in actual) == adjacency.sum()
    assert actual == [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_approximate_distances_are_within_quantization_error():
    vectors = unit(np.random.default_rng(3).normal(size=(600, 18)))
    quantizer = Quantizer.fit(vectors[:400], lists=1)
    _, codes, errors = quantizer.encode(vectors)
    approx_distances = np.sqrt(
        np.maximum(quantizer.distances(vectors[:50], 0, codes), 0)
    )
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[None, :50], axis=2)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3).all()


def test_empty_input_returns_no_near_duplicates(spark):
    assert (
        collect_sorted(find_near_duplicate_vectors(documents(spark, [], SCHEMA))) == []
    )
