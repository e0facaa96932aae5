"""Sequence packing for document pieces, by fitting packing patterns to the length histogram.

A pattern is a combination of lengths that fills a sequence exactly. Non-negative least squares finds a
repeat count for each pattern so that their combined length counts approximate the histogram (Krell et al.,
"Efficient sequence packing without cross-contamination"). The counts are rounded, and the remaining pieces
are packed with best-fit decreasing. The plan uses only the histogram, so its size depends on the sequence
length rather than the corpus size. Spark then assigns the pieces of each length to their slots.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from planwright.llm.arrays import counts_to_offsets
from planwright.llm.storage import MaterializedFrame
from planwright.operators.ordered import OrderedGroups

MAX_PATTERN_PIECES = 8
PATTERNS_PER_DEPTH = 12_000
FITTING_STEPS = 150


class SequenceLayout(NamedTuple):
    """The piece lengths in a sequence and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset`, contiguous from 0.

    Existing `sequence_id` and `offset` columns are replaced; other columns pass through. Every row gets its
    own position, even if its ID is null or duplicated. Empty input yields empty output. Raises ValueError if
    a length is null or not between 1 and `capacity`; `tokenize_into_pieces` never produces such lengths.
    """
    wrapped_df = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    materialized = MaterializedFrame(
        wrapped_df, unfit=when(col("length").between(1, capacity), 0).otherwise(1)
    )
    if materialized.totals["unfit"]:
        raise ValueError(
            f"{materialized.totals['unfit']} pieces do not have between 1 and {capacity} tokens."
        )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.rows.groupBy("length").count().collect():
        histogram[length] = count
    length_offsets = counts_to_offsets(histogram)
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _compute_slots(plan_layouts(histogram))
    )

    @pandas_udf("sequence_id long, offset long")
    def assign_slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first_pieces, first_sequences, offsets = broadcast_slots.value
        piece_index = length_offsets[length.to_numpy()] + rank.to_numpy()
        slot = np.searchsorted(first_pieces, piece_index, side="right") - 1
        sequence_id = first_sequences[slot] + piece_index - first_pieces[slot]
        return pd.DataFrame({"sequence_id": sequence_id, "offset": offsets[slot]})

    by_length = OrderedGroups(
        materialized.rows, ["length"], ["doc_id", "piece"], materialized.size
    )
    ranked_df = by_length.with_numbers(materialized.rows, "rank", start=0)
    return ranked_df.select(
        "row", assign_slots("length", "rank").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of each sequence's pieces, and list the pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_layouts(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts that hold exactly `histogram[n]` pieces of each length n. The last index is the capacity."""
    patterns = enumerate_patterns(histogram)
    layouts, remaining = _round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return layouts + _best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return combinations of observed lengths that sum to the capacity, one zero-padded pattern per row.

    Patterns of one or two pieces are enumerated exhaustively. Deeper patterns are too numerous, so a few are
    sampled per starting length and depth, with the other lengths drawn in proportion to their frequency.
    """
    capacity = len(histogram) - 1
    cumulative_counts = np.cumsum(histogram)
    observed_lengths = np.flatnonzero(histogram)
    first_lengths = np.tile(
        observed_lengths, PATTERNS_PER_DEPTH // max(1, len(observed_lengths)) + 1
    )
    rng = np.random.default_rng(0)
    patterns = np.zeros(
        (MAX_PATTERN_PIECES, len(first_lengths), MAX_PATTERN_PIECES), np.int64
    )
    for last_position, rows in enumerate(patterns):
        rows[:, 0] = first_lengths
        for position in range(1, last_position + 1):
            free_space = capacity - rows.sum(axis=1)
            sampled_lengths = np.searchsorted(
                cumulative_counts,
                np.ceil(rng.random(len(rows)) * cumulative_counts[free_space]),
            )
            rows[:, position] = (
                sampled_lengths
                if position < last_position
                else free_space * (histogram[free_space] > 0)
            )
    patterns = patterns.reshape(-1, MAX_PATTERN_PIECES)
    return np.unique(-np.sort(-patterns[patterns.sum(axis=1) == capacity]), axis=0)[
        ::-1
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the sum over all lengths of (used - count)² / count.

    Multiplicative updates (Lee and Seung) keep the counts non-negative and reduce the error at each iteration.
    """
    rows, positions = np.nonzero(patterns)
    lengths = patterns[rows, positions]
    depths = np.count_nonzero(patterns, axis=1)
    repeats = np.ones(len(patterns))
    for _ in range(FITTING_STEPS):
        usage_ratio = np.bincount(lengths, repeats[rows], len(histogram)) / np.maximum(
            histogram, 1
        )
        repeats *= depths / np.bincount(rows, usage_ratio[lengths], len(patterns))
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceLayout], list[int]]:
    """Round repeat counts to integers, and return the layouts and a histogram of the remaining pieces.

    Counts are capped by the available pieces. Fractional parts carry over to the next pattern.
    """
    rounded = np.diff(np.floor(np.cumsum(repeats)), prepend=0).astype(np.int64)
    layouts, remaining = [], histogram.tolist()
    for pattern, target_repeats in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        length_counts = Counter(filter(None, pattern))
        feasible_repeats = min(
            target_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
        if feasible_repeats:
            layouts.append(
                SequenceLayout(tuple(length_counts.elements()), feasible_repeats)
            )
            for length, count in length_counts.items():
                remaining[length] -= count * feasible_repeats
    return layouts, remaining


def _best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Pack pieces longest first into the fullest sequence that fits them, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space = [(capacity, SequenceLayout((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, layout = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(layout.repeats, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    SequenceLayout(layout.lengths + per_sequence * (length,), n_filled),
                ),
            )
            if n_filled < layout.repeats:
                insort(
                    by_free_space,
                    (
                        free_space,
                        SequenceLayout(layout.lengths, layout.repeats - n_filled),
                    ),
                )
            remaining -= per_sequence * n_filled
    return [layout for _, layout in by_free_space if layout.lengths]


def _compute_slots(
    layouts: list[SequenceLayout],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each layout slot's first piece index (with pieces sorted by length), first sequence ID and offset."""
    slots, sequence_id = [], 0
    for lengths, repeats in layouts:
        offset = 0
        for length in lengths:
            slots.append((length, repeats, sequence_id, offset))
            offset += length
        sequence_id += repeats
    _, repeats, sequence_ids, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return counts_to_offsets(repeats), sequence_ids, offsets
