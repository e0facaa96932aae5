"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter

from pyspark.sql.functions import xxhash64

from planwright.llm import suffix_index
from planwright.llm.repeats import remove_repeated_substrings
from planwright.llm.suffix_index import SuffixIndex, sample_suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted


def find_repeats_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, len(text), len(text) - len(retained), tuple(
            run.span() for run in re.finditer(b"x+", mask)
        ), retained


def found(result_df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


def test_removes_repeated_substrings_at_exact_byte_offsets(spark, monkeypatch):
    monkeypatch.setattr(suffix_index, "SUFFIXES_PER_TASK", 400)
    letters = "".join(random.Random(1).choices("abcdefgh", k=3000))
    rows = [
        (1, f"1{letters[:399]}1"),
        (2, f"2{letters[:399]}2"),
        (3, f"3{letters[500:900]}3"),
        (4, letters[500:900]),
        (5, f"{letters[1000:1450]} twice in one text {letters[1000:1450]}"),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "before " + "ab " * 300 + "after"),
        (9, letters[2000:2300]),
        (10, letters[2300:2600]),
        (11, letters[2000:2600]),
        *[
            (
                100 + n,
                f"{generate_text(n, n)} {generate_text(7, 80)} {generate_text(50 + n, 60)}",
            )
            for n in range(30)
        ],
        *EDGE_CASE_ROWS,
    ]
    expected = Counter(find_repeats_brute_force(rows, 400))
    assert {
        doc_id: removed
        for doc_id, _, removed, *_ in expected
        if doc_id in range(12) and removed
    } == {3: 400, 4: 400, 5: 900, 7: 401, 8: 902}
    assert found(remove_repeated_substrings(documents(spark, rows))) == expected


def test_removes_dense_overlapping_repeats_with_small_alphabet(spark):
    rng = random.Random(2)
    rows = [
        (i % 50, "".join(rng.choices("aab", k=rng.randrange(200)))) for i in range(60)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_length=19, batches=1
    )
    assert found(result_df) == Counter(find_repeats_brute_force(rows, 19))


def test_equal_size_index_levels_merge_and_stay_sorted(spark):
    index, level_sizes = SuffixIndex(), []
    for i in range(3):
        batch_df = documents(
            spark, [(i, generate_text(i, 300))], "key_id long, text string"
        )
        index.add(
            sample_suffixes(batch_df.withColumn("text_hash", xxhash64("text")), 100)
        )
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1]]
    prefixes = index.levels[0].suffixes.rows.toArrow()["prefix"].to_pylist()
    assert prefixes == sorted(prefixes)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(remove_repeated_substrings(documents(spark, []), batches=1))
        == []
    )
