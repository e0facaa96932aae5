"""Tests that tokenization matches the reference tokenizer and that sequence packing round-trips exactly."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from planwright.llm.packing import (
    assemble_sequences,
    enumerate_patterns,
    fit_repeats,
    pack_pieces,
    plan_layouts,
)
from planwright.llm.tokens import tokenize_into_pieces
from planwright.operators.ordered import MAX_UNSLICED_ROWS_CONF
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted, settings

CAPACITY, END = 256, 1
ROWS = [
    *[(i, generate_text(i, i % 47)) for i in range(150)],
    (200, "It's <|endoftext|>x é ́ ΟΔΟΣ 12 b\x1cc"),
    (201, "a " * (CAPACITY - 1)),
    (202, "a " * CAPACITY),
    *EDGE_CASE_ROWS,
]


def compute_expected_chunks(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for chunk_index, start in enumerate(range(0, len(token_ids), CAPACITY)):
            chunk = token_ids[start : start + CAPACITY]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    chunks_df = tokenize_into_pieces(
        documents(spark, ROWS), CAPACITY, END, tokenizer_file
    )
    assert Counter(collect_sorted(chunks_df)) == Counter(
        compute_expected_chunks(tokenizer_file)
    )


def test_packed_chunks_round_trip_by_sequence_and_offset(spark):
    chunks_df = with_conflicting_columns(
        tokenize_into_pieces(documents(spark, ROWS), CAPACITY, END)
    )
    with settings(spark, {MAX_UNSLICED_ROWS_CONF: "0"}):
        packed_df = pack_pieces(chunks_df, CAPACITY)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert collect_sorted(packed_df, "doc_id", "piece", "ids") == collect_sorted(
        chunks_df, "doc_id", "piece", "ids"
    )
    sequences = {}
    for sequence_id, offset, token_bytes in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert len(sequences.setdefault(sequence_id, b"")) == 4 * offset
        sequences[sequence_id] += token_bytes
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert (
        dict(collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


@pytest.mark.parametrize(
    "pieces, typical",
    [(1, 600), (300, 600), (20_000, 40), (20_000, 700), (3_000_000, 700)],
)
def test_layouts_cover_all_chunks_with_near_optimal_sequence_count(pieces, typical):
    lengths = (
        np.random.default_rng(1)
        .lognormal(math.log(typical), 1, pieces)
        .clip(1, 4096)
        .astype(int)
    )
    layouts = plan_layouts(np.bincount(lengths, minlength=4097))
    packed_counts = np.zeros(4097, int)
    for layout in layouts:
        assert sum(layout.lengths) <= 4096
        np.add.at(packed_counts, list(layout.lengths), layout.repeats)
    assert (packed_counts == np.bincount(lengths, minlength=4097)).all()
    assert sum(layout.repeats for layout in layouts) <= 1 + 1.002 * math.ceil(
        lengths.sum() / 4096
    )


def test_fit_repeats_finds_perfect_packing():
    histogram = np.bincount([7] * 50 + [3] * 90 + [4] * 20 + [10] * 5)
    patterns = enumerate_patterns(histogram)
    repeats = dict(
        zip(
            map(tuple, patterns[:, :3].tolist()),
            fit_repeats(patterns, histogram).round(),
        )
    )
    assert repeats == {(10, 0, 0): 5, (7, 3, 0): 50, (4, 3, 3): 20}


@pytest.mark.parametrize("length", [None, CAPACITY + 1])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 256"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            CAPACITY,
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_sorted(
            pack_pieces(
                tokenize_into_pieces(documents(spark, []), CAPACITY, END), CAPACITY
            )
        )
        == []
    )
