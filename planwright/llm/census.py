"""Count 64-bit keys across a corpus and give each block the global totals of its own keys.

A block is one materialized row holding a few megabytes of the corpus. Each block pre-aggregates its keys and
range-partitions them into shards, so even the most frequent key adds only one entry per block to a shard.
Shards return totals in request order, which avoids shuffling the keys back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from planwright.llm.arrays import (
    from_binary,
    factorize_hashes,
    run_start_mask,
    to_binary,
)
from planwright.llm.batches import Columns, map_batches, map_cogroups, map_groups
from planwright.llm.storage import MaterializedFrame

Block = dict[str, Any]
# Returns a block's distinct keys, sorted ascending and uniformly distributed over 64 bits, and their counts.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]

KEYS_PER_SHARD = 1 << 20


def store_blocks(blocks: DataFrame, **metrics: str) -> MaterializedFrame:
    """Assign each block an id and materialize the result, so that ids are stable across reads."""
    return MaterializedFrame(
        blocks.withColumn("block", monotonically_increasing_id()), **metrics
    )


def count_keys(
    blocks: DataFrame, key_counter: KeyCounter, max_keys: int
) -> MaterializedFrame:
    """Compute the global totals of each block's keys. `max_keys` is an approximate upper bound across all blocks.

    The result's `distinct` metric is the number of distinct keys with a count above 0.
    """
    num_shards = max_keys // KEYS_PER_SHARD + 1

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(len(batch)):
                [block] = batch.slice(row_idx, 1).to_pylist()
                keys, counts = key_counter(block)
                shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
                starts = np.flatnonzero(run_start_mask(shard_ids))
                sizes = np.diff(starts, append=len(keys))
                yield {
                    "block": np.full(len(starts), block["block"]),
                    "shard": shard_ids[starts],
                    "keys": to_binary(keys, sizes),
                    "counts": to_binary(counts.astype(np.int32), sizes),
                }

    partial_counts = map_batches(
        blocks,
        emit_partial_counts,
        "block long, shard long, keys binary, counts binary",
    )
    totals = map_groups(
        partial_counts,
        ["shard"],
        _sum_shard_counts,
        "block long, shard long, totals binary, n_distinct long",
    )
    return MaterializedFrame(totals, distinct="n_distinct")


def map_with_totals(
    blocks: DataFrame,
    key_counts: Sequence[MaterializedFrame],
    func: Callable[[Block, list[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and the global totals of its keys, with one array per `count_keys` result."""
    tagged_totals = [
        frame.rows.select("block", "shard", "totals", lit(i).alias("census"))
        for i, frame in enumerate(key_counts)
    ]
    count_ids = range(len(key_counts))

    def process_block(block_rows: pa.Table, block_totals: pa.Table) -> Columns:
        [block] = block_rows.to_pylist()
        totals_per_count = (
            block_totals.filter(pc.equal(block_totals["census"], count_id)).sort_by(
                "shard"
            )
            for count_id in count_ids
        )
        return func(
            block,
            [from_binary(table["totals"], np.int64) for table in totals_per_count],
        )

    return map_cogroups(
        blocks, reduce(DataFrame.union, tagged_totals), ["block"], process_block, schema
    )


def _sum_shard_counts(questions: pa.Table) -> Columns:
    *_, inverse = factorize_hashes(from_binary(questions["keys"], np.uint64))
    totals = np.bincount(inverse, from_binary(questions["counts"], np.int32)).astype(
        np.int64
    )
    n_distinct = np.zeros(len(questions), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return {
        "block": questions["block"],
        "shard": questions["shard"],
        "totals": to_binary(
            totals[inverse], pc.binary_length(questions["keys"]).to_numpy() // 8
        ),
        "n_distinct": n_distinct,
    }
