"""An LSM-style index of suffix arrays that finds long repeats incrementally as a corpus arrives in batches.

Each batch gets its own suffix array, which is merge-scanned against the existing levels. Levels with the
same number of batches are merged, so there are only about log2(batches) levels.

Full suffix arrays would be many times the size of the corpus, so these are sparse. Every window of
`min_length` bytes selects one suffix that starts inside it, based only on its own content (a minimizer).
Identical windows therefore select suffixes that share their first `SORT_DEPTH` bytes and sort together, so
no repeat is missed. Adjacent windows usually select the same suffix, which keeps the arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from planwright.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    concat_ranges,
    run_start_mask,
    counts_to_offsets,
    to_binary,
)
from planwright.llm.batches import Columns, map_batches, map_chunks
from planwright.llm.storage import MaterializedFrame

SORT_DEPTH = 64
SUFFIXES_PER_TASK = 200_000
# Composite key that identifies a text.
TEXT_KEY = ["key_id", "text_hash"]

_WINDOWS_SCHEMA = "key_id long, text_hash long, first_window int, last_window int"
_CACHED_BYTES = 1 << 17


class IndexLevel(NamedTuple):
    suffixes: MaterializedFrame
    batches: int


class SuffixIndex:
    """Suffix arrays for all batches added so far. Each is a globally sorted table in the shared scratch directory."""

    def __init__(self) -> None:
        self.levels: list[IndexLevel] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch of `sample_suffixes` output, which should be cheap to re-read.

        Returns candidate window ranges from this batch and earlier ones. Across all calls, these include every
        window that occurs more than once, plus some false positives such as partial matches.
        """
        self._merge_equal_levels()
        new_suffixes = MaterializedFrame(_sort_suffixes([suffixes], suffixes.count()))
        self.levels.append(IndexLevel(new_suffixes, 1))
        suffix_arrays = [
            level.suffixes.rows.withColumn(
                "is_new", lit(level.suffixes is new_suffixes)
            )
            for level in self.levels
        ]
        merged = _sort_suffixes(
            suffix_arrays, sum(level.suffixes.size for level in self.levels)
        )
        return MaterializedFrame(
            map_batches(merged, _scan_neighbours, _WINDOWS_SCHEMA)
        ).rows

    def clear(self) -> None:
        """Drop all suffix arrays. DataFrames returned by `add` remain readable."""
        while self.levels:
            self.levels.pop().suffixes.drop()

    def _merge_equal_levels(self) -> None:
        """Merge levels with equal batch counts. Deferred to the next `add` to avoid a merge after the final batch."""
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            (newer, batches), (older, _) = self.levels[-1], self.levels[-2]
            merged = MaterializedFrame(
                _sort_suffixes([older.rows, newer.rows], older.size + newer.size)
            )
            self.levels[-2:] = [IndexLevel(merged, 2 * batches)]
            older.drop()
            newer.drop()


def sample_suffixes(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the `prefix` and window range of each minimizer suffix. `texts` needs `TEXT_KEY` and `text` columns."""
    if min_length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    sample_chunk = partial(_sample_chunk_suffixes, min_length)
    return map_chunks(
        texts.select(*TEXT_KEY, "text"),
        sample_chunk,
        f"prefix binary, {_WINDOWS_SCHEMA}",
        _CACHED_BYTES,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def _sample_chunk_suffixes(min_length: int, chunk: pa.RecordBatch) -> Columns:
    prefix_length = min(SORT_DEPTH, max(8, min_length // 2))
    sizes = pc.binary_length(chunk["text"]).to_numpy()
    data = np.concatenate(
        [from_binary(chunk["text"], np.uint8), np.zeros(min_length, np.uint8)]
    )
    text_starts = counts_to_offsets(sizes)
    window_starts = concat_ranges(text_starts, np.maximum(sizes - min_length + 1, 0))
    # Pack the hash into the high bits and the offset into the low bits, so the minimum is the leftmost smallest hash.
    packed_keys = (sliding_uint64(data) * GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
        len(data), dtype=np.uint64
    )
    minimizer_offsets = _sliding_minimum(
        packed_keys, min_length - prefix_length + 1
    ).astype(np.uint32)[window_starts]
    run_starts = np.flatnonzero(run_start_mask(minimizer_offsets))
    prefixes = sliding_window_view(data, prefix_length)[minimizer_offsets[run_starts]]
    row_indices = (
        np.searchsorted(text_starts, window_starts[run_starts], side="right") - 1
    )

    # Periodic text yields the same prefix in every period. Two are enough to detect the repeat, so extend the
    # second one's window range to cover the rest.
    same_as_previous = (row_indices[1:] == row_indices[:-1]) & (
        prefixes[1:] == prefixes[:-1]
    ).all(axis=1)
    keep_mask = np.ones(len(row_indices), bool)
    keep_mask[2:] = ~(same_as_previous[1:] & same_as_previous[:-1])
    run_starts, prefixes, row_indices = (
        run_starts[keep_mask],
        prefixes[keep_mask],
        row_indices[keep_mask],
    )
    run_ends = run_starts + np.diff(run_starts, append=len(window_starts)) - 1
    return {
        "prefix": to_binary(prefixes, np.full(len(row_indices), prefix_length)),
        **{name: chunk[name].take(row_indices) for name in TEXT_KEY},
        "first_window": window_starts[run_starts] - text_starts[row_indices],
        "last_window": window_starts[run_ends] - text_starts[row_indices],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sort_suffixes(suffix_arrays: Sequence[DataFrame], size: int) -> DataFrame:
    """Union and sort suffixes by prefix. Breaking ties by position spreads hot prefixes across partitions."""
    sort_cols = ["prefix", *TEXT_KEY, "first_window"]
    n_partitions = size // SUFFIXES_PER_TASK + 1
    return (
        reduce(DataFrame.union, suffix_arrays)
        .repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _scan_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield suffixes that share a prefix with an adjacent row. Pairs of old suffixes are skipped as already reported.

    The first and last rows of each record batch cannot be compared with both neighbours, so they are always emitted.
    """
    for batch in batches:
        prefixes = batch["prefix"]
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        is_new_match = pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        ) & (is_new[1:] | is_new[:-1])
        matches = batch.filter(
            np.append(True, is_new_match) | np.append(is_new_match, True)
        )
        yield dict(zip(matches.schema.names, matches.columns))
