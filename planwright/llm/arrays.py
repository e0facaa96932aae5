"""Executor-side NumPy helpers for tokenization, hashing, ragged ranges and integer compression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Odd multipliers with well-distributed bits, as in the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, as a flat array of indices into `vocabulary`, with the word count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def to_utf8_bytes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of UTF-8 `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-sensitive 64-bit hashes."""
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO_64
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique hashes, an index of each and the inverse indices, like `np.unique` with index and inverse.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its hash. The few
    hashes that differ only in those bits are reordered afterwards.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        order = order[corrected_order]
        sorted_hashes = sorted_hashes[corrected_order]
    is_first = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], order[is_first], inverse


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Wrap `values` as a binary column without copying, with `counts[i]` consecutive values in row `i`."""
    offsets = (
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all rows of a binary column into one flat array of `dtype`."""
    return np.frombuffer(b"".join(to_utf8_bytes(column)), dtype)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes (byte shuffle)."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(values)
    )
    parts = [bytes([byte_width])]
    for plane_idx in range(byte_width):
        parts += [
            compressor.compress(planes[:, plane_idx].tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def decompress_ints(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `compress_ints`. `dtype` must be a 64-bit type."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for plane_idx, plane in enumerate(planes):
        values[:, plane_idx] = plane
    return values.view(dtype).ravel()
