"""Build word shingle sets and compute exact Jaccard similarity for candidate document pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from planwright.llm.arrays import (
    to_utf8_bytes,
    combine_hashes,
    from_binary,
    concat_ranges,
    run_start_mask,
    split_words,
    counts_to_offsets,
    to_binary,
)
from planwright.llm.batches import Columns, map_batches, map_cogroups, map_groups
from planwright.llm.storage import MaterializedFrame
from planwright.operators.joins import skew_join

SHINGLES_PER_CELL = 4 << 20
PAIRS_PER_CELL = 100_000


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct `width`-word shingles of each text as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with at least one word but fewer than
    `width` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = counts_to_offsets(words.counts + width)
    padded_hashes = np.zeros((words.counts + width).sum() + width, np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = padded_hashes[:-width]
    for offset in range(1, width):
        shingles = combine_hashes(shingles, padded_hashes[offset : offset - width])
    ends = starts + np.maximum(words.counts - width + 1, np.sign(words.counts))
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set. Equal sets have equal digests."""
    return xxhash.xxh3_128_digest(shingles)


def verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: MaterializedFrame, threshold: Fraction
) -> DataFrame:
    """Return enough edges (`source`, `target`) to connect all candidate pairs with Jaccard similarity >= `threshold`.

    Each row of `candidates` holds any number of `pairs` of 64-bit ids. Pairs are hash-partitioned on both ids
    into the cells of a square grid, so a shingle set is replicated to at most one grid row and one grid column,
    however many pairs it appears in. The grid is sized so that each cell's sets fit in memory.
    """
    pairs = MaterializedFrame(candidates, size=length("pairs"))
    n_pairs = pairs.totals["size"] // 16
    side_for_sets = 2 * shingle_sets.totals["shingles"] / SHINGLES_PER_CELL
    side_for_pairs = math.sqrt(side_for_sets * n_pairs / max(1, shingle_sets.size))
    side = (
        int(
            max(min(side_for_sets, side_for_pairs), math.sqrt(n_pairs / PAIRS_PER_CELL))
        )
        + 1
    )
    cell_pairs = MaterializedFrame(
        map_batches(
            pairs.rows, partial(_assign_pairs_to_cells, side), "cell long, pairs binary"
        )
    ).rows
    cell_doc_ids = map_groups(
        cell_pairs, ["cell"], _get_cell_doc_ids, "cell long, doc_id long"
    )
    cell_shingles = skew_join(
        cell_doc_ids, shingle_sets.rows.select("doc_id", "shingles"), "doc_id"
    )
    return map_cogroups(
        cell_pairs,
        cell_shingles,
        ["cell"],
        partial(_verify_cell_pairs, threshold),
        "source long, target long",
    )


def _assign_pairs_to_cells(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pairs = from_binary(batch["pairs"], np.uint64).reshape(-1, 2)
        grid_rows, grid_cols = (
            ((combine_hashes(pairs, pairs) >> 32) % side).astype(np.int64).T
        )
        cells = grid_rows * side + grid_cols
        unique_cells, counts = np.unique(cells, return_counts=True)
        yield {
            "cell": unique_cells,
            "pairs": to_binary(pairs[np.argsort(cells)], 2 * counts),
        }


def _get_cell_doc_ids(dealt: pa.Table) -> Columns:
    doc_ids = np.unique(from_binary(dealt["pairs"], np.int64))
    return {"cell": np.full(len(doc_ids), dealt["cell"][0].as_py()), "doc_id": doc_ids}


def _verify_cell_pairs(
    threshold: Fraction, dealt: pa.Table, delivered: pa.Table
) -> Columns:
    """Return the cell's pairs that meet `threshold`, using union-find to skip those already connected in the cell."""
    shingles = (
        np.frombuffer(row, np.uint64) for row in to_utf8_bytes(delivered["shingles"])
    )
    shingles_by_doc = dict(zip(delivered["doc_id"].to_pylist(), shingles))
    parents = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            parents[doc_id] = parents[parents[doc_id]]
            doc_id = parents[doc_id]
        return doc_id

    sources, targets = [], []
    for source, target in from_binary(dealt["pairs"], np.int64).reshape(-1, 2).tolist():
        if find_root(source) != find_root(target):
            merged = np.sort(
                np.concatenate([shingles_by_doc[source], shingles_by_doc[target]])
            )
            intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
            if (
                intersection_size * threshold.denominator
                >= (len(merged) - intersection_size) * threshold.numerator
            ):
                parents[find_root(source)] = find_root(target)
                sources.append(source)
                targets.append(target)
    return {"source": sources, "target": targets}
