"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Two signatures collide at each coordinate with probability equal to the Jaccard similarity of their shingle
sets. Documents are indexed by (coordinate, value), and candidate pairs with enough collisions are verified
against their full shingle sets. Three optimizations avoid comparing all pairs in a posting list:

* Exact deduplication: identical sets are indexed once.
* Prefix filtering: a pair with m collisions among n coordinates must share one of each document's n - m + 1
  rarest (coordinate, value) keys, so only those are indexed. This excludes values from boilerplate text.
* Component pruning: each list's members are first compared with a pivot, its most typical member. Candidate
  generation then skips pairs that are already connected, so a cluster of near-duplicates takes linear time
  and only documents outside the cluster are probed against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from planwright.llm.arrays import (
    combine_hashes,
    from_binary,
    factorize_hashes,
    run_start_mask,
    counts_to_offsets,
    to_binary,
)
from planwright.llm.batches import (
    Columns,
    batch_by_size,
    select_id_and_text,
    map_batches,
    map_chunks,
    map_groups,
)
from planwright.llm.census import Block, count_keys, map_with_totals, store_blocks
from planwright.llm.components import connected_components, min_per_component
from planwright.llm.shingles import (
    verify_candidate_pairs,
    set_digest,
    build_shingle_sets,
)
from planwright.llm.storage import MaterializedFrame
from planwright.operators.joins import semi_join, skew_join

POSTINGS_PER_TILE = 2048
POSTINGS_PER_TASK = 10_000
SIGNATURES_PER_BLOCK = 4096
_TEXT_KEY = ["doc_id", "text_hash"]


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    coordinates: int = 128,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum ID in the connected component), `kept` (whether
    the document has that ID) and `text_hash`. There are no false positives, and a pair exactly at the threshold
    is missed with probability `false_negative_rate`. Texts that are null or have no words never match. Rows
    sharing an ID count as one document, represented by one deterministically chosen text. Rows with a null ID
    never match and are always kept.
    """
    exact_threshold = Fraction(str(threshold))
    min_collisions = compute_min_collisions(coordinates, threshold, false_negative_rate)
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
    )
    all_signatures = MaterializedFrame(
        map_chunks(texts, partial(_compute_signatures, width, coordinates), schema)
    )
    members = MaterializedFrame(_with_representatives(all_signatures.rows)).rows

    representatives = members.filter(
        (col("doc_id") == col("node")) & (col("n_shingles") > 0)
    )
    signatures = all_signatures.rows.join(
        representatives, _TEXT_KEY, "left_semi"
    ).dropDuplicates(_TEXT_KEY)
    candidates = _with_prefixes(
        signatures, coordinates, coordinates - min_collisions + 1
    )
    all_signatures.drop()

    schema = "doc_id long, n_shingles long, shingles binary"
    shingles_df = map_chunks(
        semi_join(texts, candidates, _TEXT_KEY),
        partial(_compute_shingle_sets, width),
        schema,
    )
    shingle_sets = MaterializedFrame(shingles_df, shingles="n_shingles")
    labels = connected_components(
        _join_on_inverted_index(
            candidates, shingle_sets, exact_threshold, min_collisions
        )
    )
    shingle_sets.drop()

    component_id = coalesce("least", "node")
    return skew_join(members, min_per_component(labels, "node"), "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row of `docs` per cluster found by `near_duplicates`, plus all rows with a null ID."""
    text_hash = xxhash64(coalesce("text", lit(""))).alias("text_hash")
    keyed_df = docs.select(
        col("doc_id").cast("bigint"), text_hash, struct("*").alias("row")
    )
    copy_number = row_number().over(
        Window.partitionBy(_TEXT_KEY).orderBy(xxhash64(to_json("row")))
    )
    deduplicated_df = (
        keyed_df.filter(isnotnull("doc_id"))
        .withColumn("copy", copy_number)
        .filter(col("copy") == 1)
    )
    representatives = deduplicated_df.join(
        clusters.filter("kept"), _TEXT_KEY, "left_semi"
    )
    return representatives.select("row.*").union(docs.filter(isnull("doc_id")))


def compute_min_collisions(
    coordinates: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the highest collision threshold (at least 1) that meets `false_negative_rate` at this similarity."""
    probabilities = (
        math.comb(coordinates, hits)
        * similarity**hits
        * (1 - similarity) ** (coordinates - hits)
        for hits in range(coordinates)
    )
    return max(
        1,
        sum(
            cumulative_prob <= false_negative_rate
            for cumulative_prob in accumulate(probabilities)
        ),
    )


def _compute_signatures(width: int, coordinates: int, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = build_shingle_sets(chunk["text"], width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    starts = counts_to_offsets(sizes)[sizes > 0]
    # Shingles are already hashed, so multiplying by an odd number gives a good permutation. Keep all 64 bits,
    # otherwise unrelated documents would share most posting lists in a corpus with billions of shingles.
    multipliers = (
        np.random.default_rng(0).integers(1 << 64, size=coordinates, dtype=np.uint64)
        | 1
    )
    signatures = np.zeros((len(shingle_sets), coordinates), np.uint64)
    signatures[sizes > 0] = np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers], axis=1
    )
    return {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "n_shingles": sizes,
        "digest": [set_digest(shingles) for shingles in shingle_sets],
        "signature": to_binary(signatures, np.full(len(shingle_sets), coordinates)),
    }


def _compute_shingle_sets(width: int, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = build_shingle_sets(chunk["text"], width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "shingles": to_binary(np.concatenate(shingle_sets), sizes),
    }


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Deduplicate by ID and set `node` to the minimum ID with the same shingle set. Null IDs get a null `node`."""
    max_text = F.max(struct("text_hash", "n_shingles", "digest")).alias("text")
    docs = (
        signatures.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(max_text)
        .select("doc_id", "text.*")
    )
    min_ids = (
        docs.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    null_id_df = signatures.filter(isnull("doc_id"))
    joined_df = skew_join(docs, min_ids, "digest", "left").unionByName(
        null_id_df, allowMissingColumns=True
    )
    return joined_df.select(
        "doc_id", "text_hash", "n_shingles", coalesce("node", "doc_id").alias("node")
    )


def _with_prefixes(
    signatures: DataFrame, coordinates: int, prefix_length: int
) -> DataFrame:
    """Return documents that share any of their rarest (coordinate, value) keys, with posting list IDs in `lists`."""
    passthrough_cols = ("doc_id", "text_hash", "n_shingles")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in map(
            pa.concat_batches, batch_by_size(batches, len, SIGNATURES_PER_BLOCK)
        ):
            buffer = from_binary(batch["signature"], np.uint8).tobytes()
            yield {
                **{name: [batch[name].to_numpy()] for name in passthrough_cols},
                "signatures": [buffer],
                "size": [len(batch)],
            }

    def get_values_and_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(block["signatures"], np.uint64).reshape(-1, coordinates)
        return values, combine_hashes(values, np.arange(coordinates, dtype=np.uint64))

    def count_block_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(get_values_and_keys(block)[1], return_counts=True)

    def select_prefixes(block: Block, totals: list[np.ndarray]) -> Columns:
        values, keys = get_values_and_keys(block)
        frequencies = totals[0][factorize_hashes(keys.ravel())[-1]].reshape(keys.shape)
        sort_keys = frequencies * coordinates + np.arange(coordinates)
        is_indexed = (sort_keys <= np.sort(sort_keys)[:, [prefix_length - 1]]) & (
            frequencies > 1
        )
        rows = np.flatnonzero(is_indexed.any(axis=1))
        # Encode the coordinate in the posting list ID so it can be recovered as ID % coordinates.
        list_ids = (keys[rows] >> 2).astype(
            np.int64
        ) // coordinates * coordinates + np.arange(coordinates)
        return {
            **{name: np.array(block[name])[rows] for name in passthrough_cols},
            "signature": to_binary(values[rows], np.full(len(rows), coordinates)),
            "posted": to_binary(
                is_indexed[rows].view(np.uint8), np.full(len(rows), coordinates)
            ),
            "lists": [
                doc_list_ids[mask]
                for doc_list_ids, mask in zip(list_ids, is_indexed[rows])
            ],
        }

    block_schema = "doc_id array<long>, text_hash array<long>, n_shingles array<long>, signatures binary, size long"
    blocks = store_blocks(
        map_batches(signatures, build_blocks, block_schema), documents="size"
    )
    frequencies = count_keys(
        blocks.rows, count_block_keys, blocks.totals["documents"] * coordinates
    )
    schema = "doc_id long, text_hash long, n_shingles long, signature binary, posted binary, lists array<long>"
    candidates = MaterializedFrame(
        map_with_totals(blocks.rows, [frequencies], select_prefixes, schema)
    )
    blocks.drop()
    frequencies.drop()
    return candidates.rows


def _join_on_inverted_index(
    candidates: DataFrame,
    shingle_sets: MaterializedFrame,
    threshold: Fraction,
    min_collisions: int,
) -> DataFrame:
    """Find verified edges, first to each posting list's pivot and then between the remaining components."""
    postings = candidates.select(
        "doc_id", size("lists").alias("n_lists"), explode("lists").alias("list")
    )
    pivots = postings.groupBy("list").agg(
        F.max(struct("n_lists", "doc_id"))["doc_id"].alias("pivot")
    )
    postings = MaterializedFrame(
        skew_join(postings, pivots, "list").select("list", "doc_id", "pivot")
    ).rows
    pivot_pairs = (
        postings.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    for id_col in ("doc_id", "pivot"):
        pivot_pairs = skew_join(
            pivot_pairs,
            candidates.select("doc_id", "signature").toDF(
                id_col, f"signature_of_{id_col}"
            ),
            id_col,
        )
    candidate_pairs = map_batches(
        pivot_pairs, partial(_filter_pivot_pairs, min_collisions), "pairs binary"
    )
    edges = MaterializedFrame(
        verify_candidate_pairs(candidate_pairs, shingle_sets, threshold)
    ).rows

    tiles = MaterializedFrame(_build_tiles(postings, connected_components(edges)))
    task_id = pmod(xxhash64("list", "tile"), lit(tiles.size // POSTINGS_PER_TASK + 1))
    tile_postings = skew_join(
        tiles.rows, candidates.drop("lists", "text_hash"), "doc_id"
    ).withColumn("task", task_id)
    generate_pairs = partial(_generate_candidate_pairs, threshold, min_collisions)
    return edges.union(
        verify_candidate_pairs(
            map_groups(tile_postings, ["task"], generate_pairs, "pairs binary"),
            shingle_sets,
            threshold,
        )
    )


def _filter_pivot_pairs(
    min_collisions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    id_cols = ("doc_id", "pivot")
    for batch in batches:
        doc_sigs, pivot_sigs = (
            from_binary(batch[f"signature_of_{id_col}"], np.uint64).reshape(
                len(batch), -1
            )
            for id_col in id_cols
        )
        pairs = np.stack([batch[id_col].to_numpy() for id_col in id_cols], axis=1)
        yield {
            "pairs": [
                pairs[(doc_sigs == pivot_sigs).sum(axis=1) >= min_collisions].tobytes()
            ]
        }


def _build_tiles(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Split posting lists that still span multiple components into tiles.

    Each tile pairs a bounded block of probes (postings outside the pivot's component) with a bounded block of
    list members. A posting's `side` is null if it is connected to the pivot, and its component label otherwise.
    """
    labelled_df = skew_join(postings, labels.toDF("doc_id", "label"), "doc_id", "left")
    labelled_df = skew_join(
        labelled_df, labels.toDF("pivot", "pivot_label"), "pivot", "left"
    )
    side = nullif(coalesce("label", "doc_id"), coalesce("pivot_label", "pivot"))
    component_postings = labelled_df.select("list", "doc_id", side.alias("side"))
    grid_sizes = component_postings.groupBy("list").agg(
        ceil(F.count("side") / POSTINGS_PER_TILE).alias("rows"),
        ceil(F.count("*") / POSTINGS_PER_TILE).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row, column = (pmod(xxhash64("doc_id"), count) for count in (n_rows, n_columns))
    member_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    probe_tiles = when(
        isnotnull("side"), sequence(row * n_columns, (row + 1) * n_columns - 1)
    )
    return (
        skew_join(component_postings, grid_sizes.filter(n_rows > 0), "list")
        .select(
            "list",
            "doc_id",
            "side",
            posexplode(array(member_tiles, probe_tiles)).alias("probing", "tiles"),
        )
        .select("list", "doc_id", "side", "probing", explode("tiles").alias("tile"))
    )


def _generate_candidate_pairs(
    threshold: Fraction, min_collisions: int, postings: pa.Table
) -> Columns:
    """Pair each probe with the tile members that pass the collision count and set size filters.

    Members are sorted by component, and a probe is compared only with earlier components; later components are
    covered by their own probes. A pair that shares several posting lists is emitted only by the list with the
    lowest coordinate.
    """
    sort_keys = [(name, "ascending") for name in ("list", "tile", "side")] + [
        ("probing", "descending")
    ]
    postings = postings.sort_by(sort_keys, null_placement="at_start")
    list_ids, tile_ids, doc_ids, sizes, is_probe = (
        postings[name].to_numpy()
        for name in ("list", "tile", "doc_id", "n_shingles", "probing")
    )
    signatures = from_binary(postings["signature"], np.uint64).reshape(len(doc_ids), -1)
    is_indexed = from_binary(postings["posted"], bool).reshape(len(doc_ids), -1)
    members = np.flatnonzero(is_probe == 0)
    member_signatures = signatures[members]
    member_offsets = counts_to_offsets(1 - is_probe)
    tile_starts = np.maximum.accumulate(
        member_offsets * (run_start_mask(list_ids) | run_start_mask(tile_ids))
    )

    pairs = []
    for probe in np.flatnonzero((is_probe == 1) & (member_offsets > tile_starts)):
        preceding = slice(tile_starts[probe], member_offsets[probe])
        collisions = member_signatures[preceding] == signatures[probe]
        matches = np.flatnonzero(
            collisions.sum(axis=1, dtype=np.uint16) >= min_collisions
        )
        candidates = members[preceding][matches]
        shared_lists = collisions[matches] & is_indexed[candidates] & is_indexed[probe]
        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        max_sizes = np.maximum(sizes[candidates], sizes[probe])
        is_first_shared_list = (
            shared_lists.argmax(axis=1) == list_ids[probe] % signatures.shape[1]
        )
        candidates = candidates[
            is_first_shared_list & (min_sizes + 1 > max_sizes * float(threshold))
        ]
        if len(candidates):
            pairs.append(
                np.stack(
                    [np.full(len(candidates), doc_ids[probe]), doc_ids[candidates]],
                    axis=1,
                ).tobytes()
            )
    return {"pairs": pairs}
