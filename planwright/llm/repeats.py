"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

The suffix index finds candidate spans. Each sliding window in those spans is then hashed to 64 bits
by prefix doubling, which gives the exact byte boundaries of every repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from planwright.llm.arrays import (
    to_utf8_bytes,
    combine_hashes,
    factorize_hashes,
    concat_ranges,
    run_start_mask,
    counts_to_offsets,
)
from planwright.llm.batches import (
    Columns,
    iter_chunks,
    batch_by_size,
    select_id_and_text,
    map_batches,
    map_chunks,
)
from planwright.llm.census import Block, count_keys, map_with_totals, store_blocks
from planwright.llm.storage import MaterializedFrame
from planwright.llm.suffix_index import (
    TEXT_KEY,
    SuffixIndex,
    sliding_uint64,
    sample_suffixes,
)
from planwright.operators.joins import skew_join

BLOCK_BYTES = 1 << 20
# Window hashes are eight times the size of their text, so count them in several passes to limit disk usage.
COUNTING_PASSES = 3

_CACHED_WINDOWS = 1 << 14
_BLOCK_SCHEMA = "key_id array<long>, text_hash array<long>, starts array<int>, sizes array<int>, data binary, n_windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start int, end int>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 400, batches: int = 4
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once in `docs`.

    All occurrences are removed, even if they overlap or share a document; matches never cross document boundaries.
    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans (end-exclusive) and the `kept` bytes for
    each row. Spans may split a multi-byte character. Nothing is removed from null or short texts. Each row is a
    separate document even if its id is null or duplicated, so duplicate rows count as repeats. The result does
    not depend on `batches`.
    """
    texts = select_id_and_text(docs).withColumns(
        {"key_id": coalesce("doc_id", lit(0)), "text_hash": xxhash64("text")}
    )
    matches = _find_long_matches(texts, min_length, batches)
    candidates = matches.select(
        *TEXT_KEY,
        col("first_window").alias("start"),
        (col("last_window") + 1).alias("end"),
    )
    repeated_spans = _verify_repeated_spans(
        _with_spans(texts, candidates, "inner"), min_length
    )
    return map_chunks(
        _with_spans(texts, repeated_spans, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_long_matches(texts: DataFrame, min_length: int, batches: int) -> DataFrame:
    suffixes = MaterializedFrame(sample_suffixes(texts, min_length))
    index = SuffixIndex()
    batch_col = pmod(F.hash("key_id"), lit(batches))
    matches = [
        index.add(suffixes.rows.filter(batch_col == batch_id))
        for batch_id in range(batches)
    ]
    index.clear()
    suffixes.drop()
    return reduce(DataFrame.union, matches)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Add a sorted `spans` array of [start, end] pairs to each text. Its size is bounded by the text length."""
    spans_by_text = spans.groupBy(TEXT_KEY).agg(
        sort_array(collect_set(array("start", "end"))).alias("spans")
    )
    return skew_join(texts, spans_by_text, TEXT_KEY, how)


def _verify_repeated_spans(candidates: DataFrame, min_length: int) -> DataFrame:
    """Return the byte spans covered by candidate windows that actually occur more than once."""
    blocks = store_blocks(
        map_batches(candidates, partial(_build_span_blocks, min_length), _BLOCK_SCHEMA),
        windows="n_windows",
    )
    windows_per_pass = blocks.totals["windows"] // COUNTING_PASSES
    counts = [
        count_keys(
            blocks.rows,
            partial(_count_window_hashes, min_length, pass_id),
            windows_per_pass,
        )
        for pass_id in range(COUNTING_PASSES)
    ]
    schema = "key_id long, text_hash long, start int, end int"
    spans = MaterializedFrame(
        map_with_totals(
            blocks.rows, counts, partial(_find_covered_spans, min_length), schema
        )
    )
    for table in (blocks, *counts):
        table.drop()
    return spans.rows


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _build_span_blocks(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_segments() -> Iterator[tuple[int, int, int, bytes]]:
        for chunk in iter_chunks(batches):
            for row, text in zip(
                chunk.select([*TEXT_KEY, "spans"]).to_pylist(),
                to_utf8_bytes(chunk["text"]),
            ):
                for span_start, span_end in _merge_spans(row["spans"]):
                    for start in range(span_start, span_end, BLOCK_BYTES):
                        stop = min(span_end, start + BLOCK_BYTES) + min_length - 1
                        yield row["key_id"], row["text_hash"], start, text[start:stop]

    for block in batch_by_size(
        iter_segments(), lambda segment: len(segment[-1]), BLOCK_BYTES
    ):
        key_ids, text_hashes, starts, texts = zip(*block)
        data = b"".join(texts)
        yield {
            "key_id": [key_ids],
            "text_hash": [text_hashes],
            "starts": [starts],
            "sizes": [[len(text) for text in texts]],
            "data": [data],
            "n_windows": [len(data) - len(texts) * (min_length - 1)],
        }


def _hash_windows(min_length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each window in the block's data."""
    data = np.frombuffer(block["data"], np.uint8)
    sizes = np.array(block["sizes"])
    hash_chunks = []
    for start in range(0, len(data) - min_length + 1, _CACHED_WINDOWS):
        hashes = sliding_uint64(data[start : start + _CACHED_WINDOWS + min_length])
        prefix_length = 8
        while prefix_length < min_length:
            step = min(prefix_length, min_length - prefix_length)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            prefix_length = prefix_length + step
        hash_chunks.append(hashes[:_CACHED_WINDOWS])
    window_starts = concat_ranges(counts_to_offsets(sizes), sizes - min_length + 1)
    return window_starts, np.concatenate(hash_chunks)[window_starts]


def _count_window_hashes(
    min_length: int, wave: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    _, hashes = _hash_windows(min_length, block)
    return np.unique(hashes[hashes % COUNTING_PASSES == wave], return_counts=True)


def _find_covered_spans(
    min_length: int, block: Block, totals: list[np.ndarray]
) -> Columns:
    window_starts, hashes = _hash_windows(min_length, block)
    pass_ids = hashes % COUNTING_PASSES
    is_repeated = np.zeros(len(hashes), bool)
    for pass_id, counts in enumerate(totals):
        window_indices = np.flatnonzero(pass_ids == pass_id)
        is_repeated[window_indices] = (counts > 1)[
            factorize_hashes(hashes[window_indices])[-1]
        ]
    window_starts = window_starts[is_repeated]
    run_starts = np.flatnonzero(
        run_start_mask(window_starts - np.arange(len(window_starts)))
    )
    offsets = counts_to_offsets(np.array(block["sizes"]))
    segment_indices = (
        np.searchsorted(offsets, window_starts[run_starts], side="right") - 1
    )
    span_starts = (
        window_starts[run_starts] + (block["starts"] - offsets)[segment_indices]
    )
    return {
        **{name: np.array(block[name])[segment_indices] for name in TEXT_KEY},
        "start": span_starts,
        "end": span_starts
        + np.diff(run_starts, append=len(window_starts))
        + min_length
        - 1,
    }


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(chunk["text"])
    removed_spans = [_merge_spans(spans or ()) for spans in chunk["spans"].to_pylist()]
    deduped_texts = []
    for text, spans in zip(texts, removed_spans):
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        deduped_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "n_removed": [
            len(text) - len(deduped) for text, deduped in zip(texts, deduped_texts)
        ],
        "removed": removed_spans,
        "kept": deduped_texts,
    }
