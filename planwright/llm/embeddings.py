"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Each vector is encoded into one inverted list and probes every list that could contain a near duplicate.
Distances to the indexed vectors are estimated from their PQ codes. A candidate is pruned only if its
estimated distance exceeds the search radius by more than its own quantisation error, so quantisation causes
no false negatives. The remaining candidates are verified with exact cosine similarity in double precision.

Identical vectors are deduplicated before indexing. Short lists are grouped into shards (the `shelf` column),
and a vector is shuffled to a shard once, however many of its lists it probes. Large shards are partitioned
into tiles. Each tile returns link counts and a spanning forest instead of pairs, so the pairs of a large
near-duplicate cluster are never fully materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from planwright.llm.arrays import from_binary, to_binary
from planwright.llm.batches import Columns, map_batches, map_cogroups
from planwright.llm.components import (
    connected_components,
    min_per_component,
    union_pairs,
)
from planwright.llm.quantizer import Quantizer
from planwright.llm.storage import MaterializedFrame
from planwright.operators.joins import skew_join

VECTORS_PER_TILE = 4096
SAMPLES_PER_LIST = 16
_VECTORS_PER_BATCH = 256
_DEDUP_KEY = ["hash", "second_hash"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    deviations: float = math.inf,
    max_sample: int = 16_384,
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least `threshold`.

    For each row, returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
    minimum id in its connected component) and `kept` (whether the row has that id).

    There are no false positives and, by default, no false negatives. If the vectors are uniformly distributed,
    few lists can be pruned and the cost is quadratic in the number of vectors. A finite `deviations` probes
    fewer lists, but can miss all links between two near-duplicate clusters.
    The quantiser is fitted on at most `max_sample` vectors, which also bounds the number of lists.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Each row is treated as a separate vector, even if its id is null or duplicated.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    hash_cols = [
        when(is_valid, xxhash64(lit(name), embedding)).alias(name)
        for name in _DEDUP_KEY
    ]
    hashed_df = vectors.select(col("vec_id").cast("bigint"), "embedding", *hash_cols)
    distinct_df = MaterializedFrame(
        hashed_df.filter(isnotnull("hash"))
        .groupBy(_DEDUP_KEY)
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    ).rows

    dim_col = size("embedding")
    exact_links_df = distinct_df.select(
        "node", (col("copies") - 1).alias("n_links"), col("node").alias("root")
    )
    neighbour_dfs = [
        _search_neighbours(
            distinct_df.filter(dim_col == dim),
            n_vectors,
            threshold,
            deviations,
            max_sample,
        )
        for dim, n_vectors in distinct_df.groupBy(dim_col).count().collect()
    ]
    links_df = MaterializedFrame(
        reduce(DataFrame.union, neighbour_dfs, exact_links_df)
    ).rows
    edges_df = links_df.select(col("node").alias("source"), col("root").alias("target"))
    components_df = connected_components(edges_df).join(
        distinct_df.select("node", "first_id"), "node"
    )
    node_results_df = (
        distinct_df.select("node", "first_id", *_DEDUP_KEY)
        .join(links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
        .join(min_per_component(components_df, "first_id"), "node", "left")
    )
    component_id = coalesce("least", "first_id", "vec_id")
    return skew_join(
        hashed_df.drop("embedding"), node_results_df, _DEDUP_KEY, "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_neighbours(
    vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    deviations: float,
    max_sample: int,
) -> DataFrame:
    """Search distinct vectors of equal dimension, returning `n_links` and the component `root` per `node` and tile."""
    sample = _to_scaled_matrix(
        vectors.orderBy(_DEDUP_KEY).limit(max_sample).select("embedding").toArrow()
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // SAMPLES_PER_LIST))
    quantizer_bc = vectors.sparkSession.sparkContext.broadcast(
        Quantizer.fit(_l2_normalize(sample), n_lists)
    )
    radius = math.sqrt(2 - 2 * threshold)
    shard_by_list = np.arange(n_lists) % math.ceil(n_vectors / VECTORS_PER_TILE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                rows = batch.slice(start, _VECTORS_PER_BATCH)
                unit_vectors = _l2_normalize(_to_scaled_matrix(rows))
                list_ids, codes, errors = quantizer_bc.value.encode(unit_vectors)
                home_shards = shard_by_list[list_ids]
                # Either vector of a pair would find the other, so skip shards numbered below the vector's own.
                probe_mask = quantizer_bc.value.probes(
                    unit_vectors, radius, deviations
                ) & (shard_by_list >= home_shards[:, None])
                yield {
                    **dict(zip(rows.schema.names, rows.columns)),
                    "home": home_shards,
                    "list": list_ids,
                    "code": to_binary(codes, np.full(len(rows), codes.shape[1])),
                    "error": errors,
                    "probes": [
                        np.unique(shard_by_list[row_mask]) for row_mask in probe_mask
                    ],
                }

    input_df = vectors.select("node", "copies", *_DEDUP_KEY, "embedding")
    schema = f"{input_df.schema.toDDL()}, home long, list long, code binary, error double, probes array<long>"
    indexed_df = MaterializedFrame(map_batches(input_df, encode, schema)).rows
    probes = indexed_df.select(
        *input_df.columns, "home", explode("probes").alias("shelf")
    )
    members, probes = _partition_into_tiles(
        indexed_df.drop("probes").withColumn("shelf", col("home")), probes
    )

    def search_tile(members: pa.Table, probes: pa.Table) -> Columns:
        return _search_tile(quantizer_bc.value, threshold, radius, members, probes)

    return map_cogroups(
        members,
        probes,
        ["shelf", "row", "column"],
        search_tile,
        "node long, n_links long, root long",
    )


def _partition_into_tiles(
    members: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's members to grid rows and its probes to grid columns, replicating each across its tiles."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("shelf").agg(ceil(count("*") / VECTORS_PER_TILE).alias(name))

    # Small enough to broadcast: one row per shard, and there are fewer shards than sampled vectors.
    grid_df = broadcast(
        MaterializedFrame(
            count_blocks(members, "rows").join(count_blocks(probes, "columns"), "shelf")
        ).rows
    )

    def assign_tiles(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        partition_col = pmod(xxhash64("node"), col(f"{partition_axis}s")).alias(
            partition_axis
        )
        replica_col = explode(sequence(lit(0), col(f"{replication_axis}s") - 1)).alias(
            replication_axis
        )
        return df.join(grid_df, "shelf").select(
            *[col(name).alias(name) for name in df.columns], partition_col, replica_col
        )

    return assign_tiles(members, "row", "column"), assign_tiles(probes, "column", "row")


def _search_tile(
    quantizer: Quantizer,
    threshold: float,
    radius: float,
    members: pa.Table,
    probes: pa.Table,
) -> Columns:
    """Return link counts and component roots for the linked nodes in one tile.

    Each pair is counted once, when its lower-ranked vector probes the shard of the higher-ranked one.
    """
    if not len(members) or not len(probes):
        return {"node": [], "n_links": [], "root": []}
    combined = pa.concat_tables(
        [
            table.select(["node", "copies", "home", *_DEDUP_KEY])
            for table in (members, probes)
        ]
    )
    nodes, first_indices, node_indices = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copy_counts = combined["copies"].to_numpy()[first_indices]
    # Node ids are non-deterministic across runs, so rank vectors by shard and then by hash.
    ranks = np.argsort(
        np.lexsort(
            [combined[name].to_numpy()[first_indices] for name in (*_DEDUP_KEY, "home")]
        )
    )
    member_indices = node_indices[: len(members)]
    probe_indices = node_indices[len(members) :]
    member_vectors = _to_scaled_matrix(members)
    probe_vectors = _to_scaled_matrix(probes)
    unit_probes = _l2_normalize(probe_vectors).astype(np.float32)
    list_ids = members["list"].to_numpy()
    codes = from_binary(members["code"], np.uint8).reshape(len(members), -1)
    max_sq_distances = ((radius + members["error"].to_numpy()) ** 2 + 1e-4).astype(
        np.float32
    )[:, None]

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(members), _VECTORS_PER_BATCH):
        batch = slice(start, start + _VECTORS_PER_BATCH)
        is_candidate = (
            quantizer.distances(unit_probes, list_ids[batch], codes[batch])
            <= max_sq_distances[batch]
        )
        is_candidate &= ranks[member_indices[batch], None] > ranks[probe_indices]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        matches = np.nonzero(
            is_candidate[np.ix_(rows, columns)]
            & (
                _cosine_similarities(
                    member_vectors[batch][rows], probe_vectors[columns]
                )
                >= threshold
            )
        )
        matched_members = member_indices[batch][rows[matches[0]]]
        matched_probes = probe_indices[columns[matches[1]]]
        np.add.at(n_links, matched_members, copy_counts[matched_probes])
        np.add.at(n_links, matched_probes, copy_counts[matched_members])
        union_pairs(roots, matched_members, matched_probes)
    return {
        "node": nodes[n_links > 0],
        "n_links": n_links[n_links > 0],
        "root": nodes[roots[n_links > 0]],
    }


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix, scaling each by a power of two.

    Scaling preserves cosine similarity and prevents overflow when the elements are squared.
    """
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(columns, axis=1))
    )
