"""Text scoring with an n-gram language model of the corpus, implemented as a weighted backoff automaton.

Every n-gram seen in training is an arc, and those shorter than the model's order are also states. A
state's failure arc backs off to the same history without its oldest word. A text is scored in a single
left-to-right pass that sums the log-probabilities of the arcs taken.

The model is not pruned, so it grows with the corpus and is never collected in one place. Each block of
texts fetches the corpus-wide counts of its own n-grams, which are enough to build the part of the automaton
that it can reach.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-sequence (EOS) token appended.
Tokens and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from planwright.llm.arrays import (
    combine_hashes,
    hash_strings,
    factorize_hashes,
    compress_ints,
    concat_ranges,
    split_words,
    counts_to_offsets,
    decompress_ints,
)
from planwright.llm.batches import Columns, map_chunks
from planwright.llm.census import Block, count_keys, map_with_totals, store_blocks

BLOCK_BYTES = 4 << 20
LANE_TOKENS = 64

_EOS_TOKEN = 0
_ROOT_STATE = 0
_BLOCK_SCHEMA = "doc_ids array<long>, training binary, lengths binary, vocabulary binary, tokens binary"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Smoothing(NamedTuple):
    """Parameters that control how much probability mass a state reserves for backoff.

    A history seen c times gets a pseudo-count of `strength * c ** growth` (see `imagined`), distributed according
    to the lower-order model. This is Witten-Bell interpolation with the number of distinct continuations estimated
    by Heaps' law. Unigrams use additive smoothing: `unigram_prior` is added to each word's count and to a single
    entry shared by all out-of-vocabulary words.
    """

    strength: float = 8.0
    growth: float = 0.75
    unigram_prior: float = 0.5

    def imagined(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows where `training` is true, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's
    log10 probability under the unigram model (`base_score`) and the full model (`score`). A null or empty text
    is a single EOS token. Every row is counted and scored, even if its id is null or duplicated. If there are
    no training rows, all scores are 0.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    encoded_df = map_chunks(
        texts,
        _encode_block,
        f"{_BLOCK_SCHEMA}, n_tokens long, n_training long",
        BLOCK_BYTES,
    )
    blocks = store_blocks(encoded_df, tokens="n_tokens", training="n_training")
    counts = [
        count_keys(blocks.rows, partial(_count_ngrams, n), blocks.totals["tokens"])
        for n in range(1, order + 1)
    ]
    score_block = partial(
        _score_block, smoothing, blocks.totals["training"], counts[0].totals["distinct"]
    )
    return map_with_totals(blocks.rows, counts, score_block, _SCORES_SCHEMA)


@dataclass(frozen=True)
class Automaton:
    """A weighted automaton with arcs indexed by (state, token) and one failure (backoff) arc per state."""

    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, backing off until an arc matches. Return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(
                _arc_keys(states[pending], tokens[pending])
            )
            matched = pending[arc_indices >= 0]
            matched_arcs = arc_indices[arc_indices >= 0]
            pending = pending[arc_indices < 0]
            weights[matched] += self.arc_weights[matched_arcs]
            states[matched] = self.arc_targets[matched_arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each token in a concatenation of EOS-terminated texts.

        The tokens are split into lanes for vectorised processing. A state depends only on the last `context_size`
        tokens, so starting from the root that many tokens early gives each lane the same initial state as a
        sequential scan would.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        step_weights = [
            self.step(states, tokens.take(lane_starts + offset, mode="wrap"))
            for offset in range(-context_size, LANE_TOKENS)
        ]
        return np.stack(step_weights[context_size:], axis=1).ravel()[: len(tokens)]


class _Ngrams(NamedTuple):
    """The distinct n-grams of a block and their occurrences.

    For each distinct n-gram, `keys` holds its hash and `examples` the end position of one occurrence.
    For each occurrence, `ends` holds its end position and `numbers` its index into `keys`.
    """

    keys: np.ndarray
    examples: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray


class _TokenBlock:
    """The concatenated tokens of a block's texts.

    Each text's history starts with the preceding EOS token. The first text wraps around to the block's last one.
    """

    def __init__(self, block: Block):
        self.ids = decompress_ints(block["tokens"])
        self.lengths = decompress_ints(block["lengths"])
        self.training = np.frombuffer(block["training"], bool)
        self.vocabulary = np.frombuffer(block["vocabulary"], np.uint64)

    def ngrams(self, order: int) -> _Ngrams:
        keys = token_hashes = self.vocabulary[self.ids]
        for _ in range(order - 1):
            keys = combine_hashes(np.roll(keys, 1), token_hashes)
        ends = concat_ranges(
            counts_to_offsets(self.lengths) + order - 2,
            np.maximum(self.lengths - order + 2, 0),
        )
        distinct_keys, example_indices, ngram_ids = factorize_hashes(keys[ends])
        return _Ngrams(distinct_keys, ends[example_indices], ends, ngram_ids)


def _encode_block(texts: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(texts["text"]))
    vocabulary, _, vocabulary_ids = factorize_hashes(
        np.append(hash_strings(words.vocabulary), np.uint64(_EOS_TOKEN))
    )
    lengths = words.counts + 1
    is_training = texts["training"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": [texts["doc_id"].to_pylist()],
        "training": [is_training.tobytes()],
        "lengths": [compress_ints(lengths)],
        "vocabulary": [vocabulary.tobytes()],
        "tokens": [
            compress_ints(
                np.insert(
                    vocabulary_ids[words.ids], np.cumsum(words.counts), _EOS_TOKEN
                )
            )
        ],
        "n_tokens": [lengths.sum()],
        "n_training": [lengths[is_training].sum()],
    }


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenBlock(block)
    keys = tokens.vocabulary
    ngram_ids = tokens.ids
    is_training = np.repeat(tokens.training, tokens.lengths)
    if order > 1:
        keys, _, ends, ngram_ids = tokens.ngrams(order)
        is_training = is_training[ends]
    return keys, np.bincount(ngram_ids[is_training], minlength=len(keys))


def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return tokens << 32 | states


def _build_automaton(
    tokens: _TokenBlock,
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> Automaton:
    """Build the part of the model that the block can reach. States are numbered from the root, by n-gram order."""
    state_counts = np.concatenate([[0], *counts[:-1]])
    pseudo_counts = smoothing.imagined(state_counts)
    word_ids = np.arange(len(unigram_probs))
    # Per state: the probability of its n-gram, the target of that n-gram's arc, and its failure target.
    state_probs = np.ones(len(state_counts))
    state_targets = np.arange(len(state_counts))
    failure_targets = np.full(len(state_counts), _ROOT_STATE)
    arcs = [
        (
            _arc_keys(_ROOT_STATE, word_ids),
            unigram_probs,
            word_ids + 1 if len(counts) > 1 else np.full(len(word_ids), _ROOT_STATE),
        )
    ]
    state_by_position = tokens.ids + 1
    order_slice = slice(1, 1 + len(word_ids))
    state_probs[order_slice] = unigram_probs[: len(state_counts) - 1]
    for order, ngram_counts in enumerate(counts[1:], 2):
        ngrams = tokens.ngrams(order)
        order_slice = slice(order_slice.stop, order_slice.stop + len(ngram_counts))
        arc_labels = tokens.ids[ngrams.examples]
        history_states = state_by_position[ngrams.examples - 1]
        suffix_states = state_by_position[ngrams.examples]
        backoff_counts = pseudo_counts[history_states]
        arc_probs = (ngram_counts + backoff_counts * state_probs[suffix_states]) / (
            state_counts[history_states] + backoff_counts
        )
        # Highest-order n-grams are not states, and the history resets at each EOS token.
        arc_targets = state_targets[suffix_states]
        if order < len(counts):
            arc_targets = np.where(
                arc_labels == _EOS_TOKEN, arc_targets, state_targets[order_slice]
            )
            (
                state_probs[order_slice],
                state_targets[order_slice],
                failure_targets[order_slice],
            ) = (arc_probs, arc_targets, suffix_states)
            state_by_position[ngrams.ends] = order_slice.start + ngrams.numbers
        observed = np.flatnonzero(ngram_counts)
        arcs.append(
            (
                _arc_keys(history_states, arc_labels)[observed],
                arc_probs[observed],
                arc_targets[observed],
            )
        )
    keys, arc_probs, arc_targets = map(np.concatenate, zip(*arcs))
    return Automaton(
        pd.Index(keys),
        np.log10(arc_probs),
        arc_targets,
        np.log10(pseudo_counts / (state_counts + pseudo_counts)),
        failure_targets,
    )


def _score_block(
    smoothing: Smoothing,
    train_tokens: int,
    known_words: int,
    block: Block,
    counts: list[np.ndarray],
) -> Columns:
    tokens = _TokenBlock(block)
    prior = smoothing.unigram_prior
    unigram_probs = (counts[0] + prior) / (train_tokens + prior * (known_words + 1))
    weights = _build_automaton(tokens, counts, unigram_probs, smoothing).traverse(
        tokens.ids, len(counts) - 1
    )
    sum_per_text = partial(np.add.reduceat, indices=counts_to_offsets(tokens.lengths))
    return {
        "doc_id": block["doc_ids"],
        "held_out": ~tokens.training,
        "n_tokens": tokens.lengths,
        "n_known": sum_per_text(np.sign(counts[0])[tokens.ids]),
        "train_tokens": np.full(len(tokens.lengths), train_tokens),
        "base_score": sum_per_text(np.log10(unigram_probs)[tokens.ids]),
        "score": sum_per_text(weights),
    }
