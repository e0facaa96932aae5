"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from planwright.llm.arrays import (
    concat_ranges,
    split_words,
    counts_to_offsets,
    to_binary,
)
from planwright.llm.batches import Columns, select_id_and_text, map_chunks

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORD_CACHE_SIZE = 550_000

_LETTERS = [
    letter
    for letter in map(chr, (*range(0x41, 0x7B), *range(0xC0, 0x100)))
    if letter.isalpha()
]
_PLAIN_WORD_PATTERN = re.compile(f"([{''.join(_LETTERS)}]+)([!#$%&*,.:;?]*)")
_PROBE_TEXT = f" It's  One,\ttwo!!\r\n3 4 ÉTÉ. - xY$%& {''.join(_LETTERS)}?\n"


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    eos_token_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the result into `max_length`-token pieces if it is longer.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text yields only the EOS token. Every row gets its own pieces,
    even if its id is null or duplicated. `tokenizer_file` must be readable on every executor and defaults to
    `DEFAULT_TOKENIZER` in the directory given by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        token_ids, token_counts = _get_encoder(tokenizer_file).encode(chunk["text"])
        piece_counts = token_counts // max_length + 1
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] + 1 - piece_indices * max_length, max_length
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_binary(
                np.insert(token_ids, np.cumsum(token_counts), eos_token_id).astype(
                    "<u4", copy=False
                ),
                lengths,
            ),
        }

    return map_chunks(
        select_id_and_text(docs),
        tokenize_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _WordIdCache(dict):
    """A lazily populated cache mapping words to token ids.

    Normalisation and pre-tokenization take most of a tokenizer's time. Words of Latin letters with optional
    trailing punctuation skip both: each letter is mapped to its precomputed normalised form and the result goes
    straight to the model. Only the lowercase stem is cached, since all case and punctuation variants share it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): _normalize_and_pretokenize(tokenizer, letter)
            for letter in _LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            token_ids = _encode_full_text(self._tokenizer, word)
        elif (stem := match[1].lower()) != word:
            return self[stem] + self[match[2]]
        else:
            token_ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spelling))],
            ).tobytes()
        if len(self) < WORD_CACHE_SIZE and len(word) < 32:
            self[word] = token_ids
        return token_ids


class _Encoder:
    """A tokenizer wrapper that encodes word by word if that matches full-text encoding on a probe of edge cases."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._words = _WordIdCache(self._tokenizer)
        self._by_word = b"".join(
            self._words[word] for word in _PROBE_TEXT.split()
        ) == _encode_full_text(self._tokenizer, _PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return _flatten_token_ids(
                [_encode_full_text(self._tokenizer, text) for text in texts.to_pylist()]
            )
        words = split_words(texts)
        token_ids, vocab_token_counts = _flatten_token_ids(
            [
                self._words[word]
                for word in words.vocabulary.to_numpy(zero_copy_only=False)
            ]
        )
        word_token_counts = vocab_token_counts[words.ids]
        text_ends = np.append(0, np.cumsum(word_token_counts))[np.cumsum(words.counts)]
        return token_ids[
            concat_ranges(
                counts_to_offsets(vocab_token_counts)[words.ids], word_token_counts
            )
        ], np.diff(text_ends, prepend=0)


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _normalize_and_pretokenize(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> _Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return _Encoder(tokenizer_file)


def _flatten_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    token_ids = np.frombuffer(b"".join(encoded), np.uint32)
    return (
        token_ids,
        np.fromiter(map(len, encoded), np.int64, len(encoded)) // token_ids.itemsize,
    )
